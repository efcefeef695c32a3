"""Streams over a feed table that is a folder of files, stored out of arrival order."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath import scratch_path
from clickpath.operators.clicks import parse_ad_clicks, reject_reason
from clickpath.functions.times import parse_strict_time
from clickpath.plans import ads
from clickpath.sinks.batch_stores import BatchDeltas, KeyedSnapshots
from clickpath.streaming import jobs
from clickpath.streaming.feed import read_feed_files
from clickpath.streaming.runner import run_until_done
from oracle_compare import normalize


@pytest.fixture(scope="module")
def shuffled(spark, data_dir):
    """The feed in four files, the latest arrivals first."""
    base = scratch_path(spark, "shuffled-feed")
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ad_click_log.parquet"))
    for i in (3, 1, 2, 0):
        part = F.ntile(4).over(Window.orderBy("arrival_ts"))
        feed.withColumn("p", part).where(F.col("p") == i + 1).drop("p").coalesce(1).write.mode("append").parquet(f"{base}/ad_click_log.parquet")
    return base


@pytest.mark.parametrize("stream,table", [
    (jobs.parse_ad_clicks_job, ads.parse_ad_clicks_batch_job), (jobs.ad_daily_city_counts_job, ads.ad_daily_city_counts_batch_job),
    (jobs.ad_blacklist_job, ads.ad_blacklist_batch_job)])
def test_stream_equals_table(spark, shuffled, stream, table):
    expected = table(spark, shuffled)
    assert normalize(stream(spark, shuffled).select(expected.columns).collect()) == normalize(expected.collect())


def test_files_taken_one_by_one_lose_no_click(spark, shuffled, scratch):
    feed = read_feed_files(spark, f"{shuffled}/ad_click_log.parquet", max_files_per_trigger=1)
    _, sink = jobs.run_daily_city_counts(spark, feed, scratch, f"{scratch}/_checkpoint")
    assert normalize(sink.current().collect()) == normalize(ads.ad_daily_city_counts_batch_job(spark, shuffled).collect())


def test_live_trend_equals_table(spark, shuffled, scratch):
    store = KeyedSnapshots(spark, f"{scratch}/trend", "window_end timestamp, bucket_start timestamp, label string, click_count long")
    feed = read_feed_files(spark, f"{shuffled}/ad_click_log.parquet", max_files_per_trigger=2)
    run_until_done(jobs.trend_stream(feed), lambda df, e: store.write(df, e), f"{scratch}/_checkpoint", "update")
    expected = ads.ad_click_trend_job(spark, shuffled)
    assert normalize(store.current(["window_end", "bucket_start"]).select(expected.columns).collect()) == normalize(expected.collect())


def test_empty_replay_clears_the_batch(spark, scratch):
    store = BatchDeltas(spark, f"{scratch}/replayed", "n long")
    store.write(spark.range(3).toDF("n"), 0)
    store.write(spark.range(2).toDF("n"), 1)
    store.write(spark.range(0).toDF("n"), 1)
    assert sorted(r.n for r in store.increments().collect()) == [0, 1, 2]


def test_odd_times(spark):
    """Made-up lines: a number no timestamp holds, and a time with a line break behind it."""
    lines = spark.createDataFrame([("9999999999999999999 a b 1 2",), ("9223372036854775807 a b 1 2",), ("1772323200000 a b 1 2",)], "line string")
    assert [r[0] for r in lines.select(reject_reason(F.col("line"))).collect()] == ["timestamp", "timestamp", None]
    feed = lines.selectExpr("line", "timestamp'2026-03-01 00:00:00' AS arrival_ts", "0 AS src_partition", "1L AS src_offset")
    assert len(parse_ad_clicks(feed).collect()) == 1
    times = spark.createDataFrame([("2026-03-01 00:00:00\n",), ("2026-03-01 00:00:00",)], "t string")
    assert [r[0] is None for r in times.select(parse_strict_time("t")).collect()] == [True, False]
