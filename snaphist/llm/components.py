"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaphist.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id of its component, for every node of ``edges`` (``a``, ``b``).

    Each round gives every node the smallest root among its neighbours and then the
    root of that root, so that long chains shrink by half. Sums and minima are made in
    each task before rows move, and each round is stored, so that a node with very many
    neighbours does no harm and a lost executor repeats one round only.
    """
    # Each node keeps its link to its smallest neighbour; its others are passed on to that
    # neighbour, where those of many nodes coincide.
    low = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    low = low.withColumn("first", F.min("low").over(Window.partitionBy("high")))
    links = low.select(F.col("first").alias("a"), F.when(F.col("low") == F.col("first"), F.col("high")).otherwise(F.col("low")).alias("b")).distinct()
    both = stored(links.union(links.select("b", "a")), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")), "roots")
    while True:
        around = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(around, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = stored(lower.join(jump, "root", "left").select("node", "old", F.least("root", "next").alias("root")), "roots")
        if new.where("old <> root").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")
