"""Poll bodies are parsed once, in tasks that do not grow with the table."""

import os
import re

from pyspark.sql import functions as F
from snaphist.plans import jobs
from snaphist.plans import queries as q
from snaphist.sources.polls import BODIES_PER_TASK, CHANGING_NUMBER, parse_bodies, read_polls, spread_for_parsing


def test_tasks_keep_their_size(spark, scratch):
    path = os.path.join(scratch, "polls.parquet")
    count = BODIES_PER_TASK * spark.sparkContext.defaultParallelism * 3
    spark.range(count).coalesce(1).write.parquet(path)
    sizes = read_polls(spark, path).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == count and max(sizes) < 1.5 * BODIES_PER_TASK


def test_numbers_keep_their_text(spark):
    # Made-up bodies: a coordinate as a JSON number, in forms that Spark would write otherwise.
    texts = ["-13.219852", "12.50", "0.0001", "-0.5", "1e2", "12345678.5", "7", "-0", "3.0", "1.123456789012345678"]
    polls = spark.createDataFrame([(i, f'[{{"latitud_inicio_seccion" : {t} }}]') for i, t in enumerate(texts)], "poll_id long, body string")
    rows = parse_bodies(polls.selectExpr("*", "200 as http_status")).orderBy("poll_id").collect()
    assert [r.records[0].latitud_inicio_seccion for r in rows] == texts
    as_parsed = polls.filter(~F.col("body").rlike(CHANGING_NUMBER)).orderBy("poll_id").collect()
    assert [texts[r.poll_id] for r in as_parsed] == ["-13.219852", "3.0"]


def test_records_are_not_shuffled_to_find_redelivered_polls(spark, data_dir):
    landed = jobs.land_polls(q.table(spark, str(data_dir / "odd"), "polls"))
    records, _ = jobs.usable_records(landed)
    assert "Exchange hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_neither_sorted_nor_gathered_to_spread_them(spark, scratch):
    path = os.path.join(scratch, "polls.parquet")
    spark.range(BODIES_PER_TASK * 201).selectExpr("id as poll_id", "'[]' as body").coalesce(1).write.parquet(path)
    for polls in read_polls(spark, path), spread_for_parsing(spark.read.parquet(path)):
        assert "hashpartitioning(poll_id" in polls._jdf.queryExecution().executedPlan().toString()
    assert read_polls(spark, path).rdd.getNumPartitions() == 200
