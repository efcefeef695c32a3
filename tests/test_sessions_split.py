"""Session order with repeated moments, over midnight, and through long flows."""

import datetime as dt
import os

from clickpath.operators.sessions import session_moments, session_moves, with_session_seq
from clickpath.plans import pages
from clickpath.plans.common import load_actions

# Made-up actions: a burst on one page, midnight, and a day without actions.
ROWS = [("s", "2026-01-01 23:59:58", 5)] * 3 + [
    ("s", "2026-01-01 23:59:58", 6), ("s", "2026-01-02 00:00:01", 5), ("s", "2026-01-04 10:00:00", 7), ("t", "2026-01-02 08:00:00", 1)]


def _frame(spark, rows=ROWS):
    return spark.createDataFrame([(s, dt.datetime.fromisoformat(t), p) for s, t, p in rows],
                                 "session_id string, action_ts timestamp_ntz, page_id bigint")


def test_moves(spark):
    got = {(r["session_id"], r["page_id"], r["action_ts"].day, r["next_page_id"], r["times"]) for r in session_moves(_frame(spark)).collect()}
    assert got == {("s", 5, 1, 5, 2), ("s", 5, 1, 6, 1), ("s", 6, 1, 5, 1), ("s", 5, 2, 7, 1), ("s", 7, 4, None, 1), ("t", 1, 2, None, 1)}


def test_sequence_runs_over_days(spark):
    got = sorted((r["session_id"], r["seq"], r["page_id"]) for r in with_session_seq(_frame(spark)).collect())
    assert got == [("s", 1, 5), ("s", 2, 5), ("s", 3, 5), ("s", 4, 6), ("s", 5, 5), ("s", 6, 7), ("t", 1, 1)]


def test_a_burst_is_one_row(spark):
    """9,000 actions of a made-up crawler in one second."""
    burst = spark.range(9000).selectExpr("'c' session_id", "timestamp_ntz'2026-01-01 00:00:00' action_ts", "id % 3 page_id")
    assert session_moments(burst).count() == 3
    assert {r["page_id"]: (r["samples"], r["avg_dwell_ms"]) for r in pages.page_avg_dwell(burst).collect()} == {0: (3000, 0), 1: (3000, 0), 2: (2999, 0)}


def test_funnel_follows_a_long_flow(spark):
    """One made-up session walks 70 pages, another leaves after 2."""
    walk = [("a", f"2026-01-01 10:{i // 60:02}:{i % 60:02}", i % 35) for i in range(70)]
    out = pages.page_flow_funnel(_frame(spark, walk + [("b", "2026-01-01 10:00:00", 0), ("b", "2026-01-01 10:00:01", 1)]),
                                 [i % 35 for i in range(70)])
    assert [r["sessions"] for r in out.orderBy("step").collect()] == [2, 2] + [1] * 68


def test_funnel_never_rises(spark, data_dir):
    actions = load_actions(spark, os.path.join(data_dir, "sf0.001"))
    counts = [r["sessions"] for r in pages.page_flow_funnel(actions).orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True)
