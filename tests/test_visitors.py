"""Search reports on hand-made rows, and the nightly run over the stored tables."""

import os

from clickpath.plans import categories, nightly, visitors
from clickpath.plans.common import load_actions
from clickpath.sources import read_tasks, scan_actions
from oracle_compare import normalize


def test_search_report(spark):
    """Made-up searches: the same word in four spellings, with clicks before, between and after."""
    rows = [("s", 10, "Café", -1, 1), ("s", 20, None, 5, 1), ("s", 30, " cafe\u0301 ", -1, 1), ("s", 40, "ＣＡＦÉ", -1, 1), ("s", 40, None, 6, 1),
            ("t", 5, None, 7, 2), ("t", 6, "tea  pot", -1, 2), ("t", 7, "  ", -1, 2)]
    actions = spark.createDataFrame(rows, "session_id string, at int, search_keyword string, click_category_id long, user_id long").selectExpr(
        "*", "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, at) action_ts",
        "string(null) order_category_ids", "string(null) pay_category_ids")
    got = {tuple(r) for r in visitors.search_keyword_report(actions).collect()}
    assert got == {("café", 3, 1, 2, 2 / 3), ("tea pot", 1, 1, 0, 0.0)}


def test_nightly_run_appends_and_reports(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    first = nightly.nightly_analysis_run_job(spark, base, "nightly_test").collect()
    again = nightly.nightly_analysis_run_job(spark, base, "nightly_test").collect()
    assert normalize(first) == normalize(again)
    assert len(first) == 4 * read_tasks(spark, base).count()
    for name, (analysis, table) in nightly.ANALYSES.items():
        rows = sum(r["rows_written"] for r in first if r["analysis"] == name)
        assert 0 < rows and spark.table(f"nightly_test.{table}").count() == 2 * rows
        assert all(r["rows_written"] == 0 for r in first if r["status"] == "skipped")
    clean = scan_actions(spark, "user_visit_action_clean", "nightly_test")
    task_table = read_tasks(spark, base)
    for name in ("category_top10", "page_flow_conversion"):
        analysis = nightly.ANALYSES[name][0]
        assert normalize(analysis(clean, task_table).collect()) == normalize(analysis(load_actions(spark, base), task_table).collect())


def test_each_run_adds_its_rows_to_the_result_table(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    runs = [categories.category_top10_job(spark, base, k=k, task_id=f"run-{k}", database="runs_test") for k in (3, 5)]
    assert [r.count() for r in runs] == [3, 5]
    assert spark.table("runs_test.category_top10").groupBy("task_id").count().count() == 2
