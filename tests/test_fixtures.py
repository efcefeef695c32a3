"""Exact answers on the hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from clickpath.operators.actions import valid_actions
from clickpath.operators.clicks import valid_clicks
from clickpath.plans import ads, categories, pages
from fixtures import action_frame, feed_frame


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_category_top10(spark):
    top = categories.category_top10(valid_actions(action_frame(spark)), task_id="t")
    assert rows(top, "rank", "category_id", "click_count", "order_count", "pay_count") == [
        (1, "1", 3, 1, 1), (2, "2", 2, 3, 1), (3, "3", 1, 0, 1)]
    assert set(rows(top, "task_id")) == {("t",)}


def test_category_top_sessions(spark):
    out = categories.category_top10_sessions(valid_actions(action_frame(spark)))
    assert rows(out, "category_id", "session_id", "click_count") == [
        ("1", "s1", 2), ("1", "s2", 1), ("2", "s2", 1), ("2", "s4", 1), ("3", "s3", 1)]


def test_page_flow_conversion_both_directions(spark):
    actions = valid_actions(action_frame(spark))
    fwd = pages.page_flow_conversion(actions, "1,2,3")
    assert rows(fwd, "from_page", "to_page", "transitions", "visits", "rate_pct") == [
        (1, 2, 2, 4, 50.0), (2, 3, 2, 4, 50.0)]
    rev = pages.page_flow_conversion(actions, "1,2,3", reverse=True)
    assert rows(rev, "from_page", "to_page", "transitions", "visits", "rate_pct") == [(1, 2, 1, 4, 25.0)]


def test_page_avg_dwell(spark):
    out = pages.page_avg_dwell(valid_actions(action_frame(spark)))
    assert rows(out, "page_id", "avg_dwell_ms", "samples") == [
        (1, 7500, 2), (2, 8750, 4), (3, 20000, 1), (9, 3000, 1)]


def test_transitions_equal_actions_minus_sessions(spark):
    actions = valid_actions(action_frame(spark))
    moves = pages.page_transition_counts(actions).agg(F.sum("transitions")).first()[0]
    assert moves == actions.count() - actions.select("session_id").distinct().count()


def test_time_bounds(spark):
    from clickpath.operators.actions import filter_time_range
    actions = valid_actions(action_frame(spark))
    assert filter_time_range(actions, "2018-01-01", "2018-01-01").count() == 8
    assert filter_time_range(actions, "2018-01-01", "2018-01-02", whole_end_day=False).count() == 8
    assert filter_time_range(actions, " ", "").count() == 12
    assert filter_time_range(actions, "2018-01-01 11:00:05", "2018-01-02 09:00:00").count() == 4


def test_dirty_lists_and_times(spark):
    extra = [(13, "s5", "2018-01-03 10:00:00", 4, -1, " 5,,6, ", None),
             (14, "s5", "2018-01-03T10:00:01", 4, 7, None, None),
             (15, "s5", "2018-02-30 10:00:00", 4, 7, None, None),
             (16, "s5", "2018-01-03 10:00:02", 4, -1, "", "9")]
    actions = valid_actions(action_frame(spark, extra))
    counts = categories.category_funnel_counts(actions)
    got = dict((r["category_id"], (r["click_count"], r["order_count"], r["pay_count"])) for r in counts.collect())
    assert got["5"] == (0, 1, 0) and got["6"] == (0, 1, 0)
    assert "9" not in got and "7" not in got


def test_blacklist_feedback(spark):
    clicks = valid_clicks(feed_frame(spark))
    assert rows(ads.ad_blacklist(clicks, threshold=3), "userid") == [("1",)]
    accepted = ads.ad_blacklist_accepted_counts(clicks, threshold=3)
    assert accepted.agg(F.sum("click_count")).first()[0] == 11
    got = dict(((r["day"], r["userid"], r["adid"]), r["click_count"]) for r in accepted.collect())
    assert got[(dt.date(2018, 1, 1), "1", "1")] == 4
    assert (dt.date(2018, 1, 1), "1", "2") not in got
    assert rows(ads.ad_blacklist_running(clicks, threshold=3), "userid") == [("1",)]
    crossings = ads.ad_blacklist_crossings(clicks, threshold=3)
    assert rows(crossings, "userid", "adid", "click_count") == [("1", "1", 4)]


def test_daily_counts_and_top3(spark):
    clicks = valid_clicks(feed_frame(spark))
    city = ads.ad_daily_city_counts(clicks)
    assert city.count() == 8
    got = dict(((r["area"], r["city"], r["adid"]), r["click_count"]) for r in city.collect()
               if r["day"] == dt.date(2018, 1, 1))
    assert got[("north", "a", "1")] == 4 and got[("north", "b", "1")] == 2
    top = ads.ad_area_top3_json(clicks)
    js = {(r["day"], r["area"]): r["ads_json"] for r in top.collect()}
    assert js[(dt.date(2018, 1, 1), "north")] == '{"1":6,"2":2,"3":1}'
    assert ads.ad_area_top3(clicks).count() == 5


def test_buckets_and_trend(spark):
    clicks = valid_clicks(feed_frame(spark))
    buckets = rows(ads.ad_bucket_counts(clicks), "bucket_start", "click_count")
    assert [c for _, c in buckets] == [4, 4, 3, 1]
    trend = ads.ad_click_trend(clicks)
    assert trend.count() == 24
    assert sorted(set(r["label"] for r in trend.collect())) == ["00:00", "00:10", "00:20"]


def test_malformed_lines(spark):
    # Made-up feed lines covering each malformed shape.
    lines = [["1514764801000 north a 1 1\r", "1514764802000  north a 1 1", "NaN north a 1 1",
              "1514764803.5 north a 1 1", "1514764804000 north a 1", "", "1514764805000 north a 1 1 v2 x=1"]]
    feed = feed_frame(spark, lines)
    from clickpath.operators.clicks import ad_click_rejects
    assert rows(ad_click_rejects(feed), "reason") == [
        ("fields",), ("fields",), ("fields",), ("timestamp",), ("timestamp",)]
    assert valid_clicks(feed).count() == 2


def test_running_top3_per_batch(spark):
    clicks = valid_clicks(feed_frame(spark))
    out = ads.ad_running_top3_per_batch(clicks)
    last = [r for r in out.collect() if r["area"] == "north" and r["day"] == dt.date(2018, 1, 1)]
    final_batch = max(r["batch_id"] for r in last)
    final = sorted((r["rank"], r["adid"], r["click_count"]) for r in last if r["batch_id"] == final_batch)
    assert final == [(1, "1", 6), (2, "2", 2), (3, "3", 1)]


def test_funnel_counts(spark):
    out = pages.page_flow_funnel(valid_actions(action_frame(spark)), "1,2,3")
    assert rows(out, "step", "page_id", "sessions") == [(1, 1, 3), (2, 2, 2), (3, 3, 1)]
