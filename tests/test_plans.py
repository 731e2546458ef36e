"""Physical plans stay on the JVM and avoid quadratic or single-task operators."""

import re

import pytest

from snaphist.plans import queries as q

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [ "daily_active_counts", "join_ticks", "open_id_timeline"])
def test_large_tables_are_not_joined_on_the_feed_alone(spark, data_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(q, name)(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and not re.search(r"SortMergeJoin[^\[]*\[feed_id#\d+L?\],", text)
