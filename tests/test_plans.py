"""Plan shape: pruned scans, map-side top-n, broadcast semi joins, no Python in batch plans."""

import os

from clickpath.plans import ads, categories, pages
from clickpath.plans.common import load_actions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_sessions_uses_group_limit_and_broadcast(spark, data_dir):
    df = categories.category_top10_sessions(load_actions(spark, os.path.join(data_dir, "sf0.001")))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_feed_scan_reads_only_needed_columns(spark, data_dir):
    df = ads.ad_daily_city_counts_batch_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<line:string,src_partition:int,src_offset:bigint>" in plan


def test_time_bounds_reach_the_scan(spark, data_dir):
    df = pages.page_avg_dwell_job(spark, os.path.join(data_dir, "sf0.001"), "2026-03-08", "2026-03-14")
    assert "GreaterThanOrEqual(action_time,2026-03-08 00:00:00)" in _plan(df)


def test_session_plans_stay_in_the_jvm(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for df in (pages.page_avg_dwell_job(spark, base), pages.page_flow_conversion(load_actions(spark, base)),
               pages.page_flow_funnel_job(spark, base)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
