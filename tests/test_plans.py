"""Plan checks: pruned scans, one parse per payload, map-side aggregation, small sides broadcast."""

from __future__ import annotations

from pvstream import jobs
from tests.conftest import data_dir


def _final_plan(df) -> str:
    """The plan as it was executed, after all adaptive changes."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.split("== Initial Plan ==")[0]


def test_daily_totals_read_one_column_and_combine_map_side(spark):
    df = jobs.daily_pv(spark, data_dir("sf0.01"))
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<value:string>" in formatted
    plan = _final_plan(df)
    assert plan.count("from_json(") == 1
    assert "partial_count" in plan
    # A number is never a valid time, so the step that keeps a number's own text is not needed.
    assert "regexp_replace" not in plan


def test_lateness_joins_the_small_window_table_by_broadcast(spark):
    plan = _final_plan(jobs.late_event_drop(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # The events are hashed, not sorted; only the few that arrived as a window closed are compared in full.
    closing = [part for part in plan.split("SortAggregate")[1:] if "from_json(" in part.split("BroadcastExchange")[0]]
    assert not closing or plan.count("LeftSemi") > 0


def test_firings_come_from_counts_not_events(spark):
    plan = _final_plan(jobs.count_triggered_pv(spark, data_dir("sf0.01")))
    assert "partial_count" in plan
    assert "MapInPandas" not in plan and "Window [row_number" not in plan
