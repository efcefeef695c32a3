"""What live jobs keep between batches: state by day, and the positions of handled records."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from clickpath.operators.clicks import valid_clicks
from clickpath.plans import ads
from clickpath.schemas import AD_FEED
from clickpath.sinks.day_store import DayStore, replaced, summed
from clickpath.streaming.feed import parsed_feed, read_feed_files
from clickpath.streaming.jobs import AreaTopJsonSink, BoundedDailyCountSink, CityCountSink, run_on_feed
from clickpath.streaming.positions import OncePerRecord, offset_ranges
from oracle_compare import normalize

DAYS = [datetime.date(2026, 3, d) for d in range(1, 5)]
SCHEMA = "day date, k string, n long"


@pytest.mark.parametrize("merge_every", [1, 2, 3, 20])
def test_day_store_sums_and_replaces(spark, scratch, merge_every):
    """Made-up changes over seven batches, the fifth of which is written twice, as in a replay."""
    counts = DayStore(spark, f"{scratch}/sum", SCHEMA, summed(["day", "k"], "n"), merge_every)
    fields = DayStore(spark, f"{scratch}/last", SCHEMA, replaced(["day", "k"], "n"), merge_every)
    rows = [[(DAYS[e % 3], k, e + i) for i, k in enumerate("ab")] if e != 3 else [] for e in range(7)]

    def expected(before):
        total, last = {}, {}
        for day, k, n in sum(rows[:before], []):
            total[day, k], last[day, k] = total.get((day, k), 0) + n, n
        return total, last

    def values(store, before=None):
        return {(r.day, r.k): r.n for r in store.state(before=before).collect()}

    for epoch in [0, 1, 2, 3, 4, 4, 5, 6]:
        assert (values(counts, epoch), values(fields, epoch)) == expected(epoch)
        for store in (counts, fields):
            store.write(spark.createDataFrame(rows[epoch], SCHEMA), epoch)
    assert (values(counts), values(fields)) == expected(7)
    assert {r.day for r in counts.state([DAYS[2]]).collect()} == {DAYS[2]}
    assert counts.state([DAYS[3]]).count() == 0


def test_closed_days_leave_the_state(spark, scratch):
    store = DayStore(spark, f"{scratch}/closing", SCHEMA, summed(["day", "k"], "n"), merge_every=2)
    for epoch, day in enumerate([DAYS[0], DAYS[1], DAYS[2], DAYS[2]]):
        store.write(spark.createDataFrame([(day, "a", 1)], SCHEMA), epoch, closed_before=day)
    assert {r.day for r in store.state().collect()} == {DAYS[2]}
    assert {r.day: r.n for r in store.state(closed=True).collect()} == {DAYS[0]: 1, DAYS[1]: 1, DAYS[2]: 2}


def test_each_record_is_handled_once(spark, scratch):
    """Made-up positions that come late, twice in a batch, and again in later batches."""
    seen = []
    once = OncePerRecord(spark, f"{scratch}/positions", lambda batch, epoch: seen.append(sorted((r.src_partition, r.src_offset) for r in batch.collect())))
    batches = [[(0, 1), (0, 2), (0, 2), (1, 7)], [(0, 2), (0, 5), (0, 6), (1, 8)], [], [(0, 3), (0, 4), (0, 6), (1, 1), (1, 7)]]
    for epoch, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, "src_partition int, src_offset long")
        once(frame, epoch)
        once(frame, epoch)  # a replay hands over the same records
    assert seen[::2] == seen[1::2] == [[(0, 1), (0, 2), (1, 7)], [(0, 5), (0, 6), (1, 8)], [], [(0, 3), (0, 4), (1, 1)]]
    assert sorted(map(tuple, once.ranges(3).collect())) == [(0, 1, 6), (1, 1, 1), (1, 7, 8)]


def test_ranges_join_across_blocks(spark):
    rows = spark.range(100).where("id NOT IN (40, 41)").selectExpr("0 AS src_partition", "id AS src_offset")
    assert sorted(map(tuple, offset_ranges(rows, block=7).collect())) == [(0, 0, 39), (0, 42, 99)]


def test_area_json_after_every_batch(spark, data_dir, scratch):
    """The stored ranking equals the table query over all that has arrived, batch after batch."""
    feed = spark.read.schema(AD_FEED).parquet(os.path.join(data_dir, "sf0.001", "ad_click_log.parquet")).where("src_offset % 3 = 0")
    sink = AreaTopJsonSink(spark, scratch, merge_every=2)
    part = F.pmod(F.xxhash64("src_offset"), F.lit(3))
    for epoch in range(3):
        sink(parsed_feed(feed.where(part == epoch).dropDuplicates(["src_partition", "src_offset"])), epoch)
        expected = ads.ad_area_top3_json(valid_clicks(feed.where(part <= epoch)))
        assert normalize(sink.current().collect()) == normalize(expected.collect())


def test_a_failed_batch_runs_again(spark, data_dir, scratch):
    """The job dies after a batch wrote its counts, and before that batch was committed."""
    feed = spark.read.schema(AD_FEED).parquet(os.path.join(data_dir, "sf0.001", "ad_click_log.parquet"))
    sink, root, checkpoint = CityCountSink(spark, f"{scratch}/store", merge_every=2), f"{scratch}/store", f"{scratch}/checkpoint"

    def dies(batch, epoch):
        sink(batch, epoch)
        if epoch == 1:
            raise RuntimeError("made to fail")

    for i in range(3):
        feed.where(F.pmod("src_offset", F.lit(3)) == i).write.parquet(f"{scratch}/feed/{i}")
        stream = read_feed_files(spark, f"{scratch}/feed/*")
        if i == 1:
            with pytest.raises(Exception, match="made to fail"):
                run_on_feed(spark, stream, dies, root, checkpoint)
        run_on_feed(spark, stream, sink, root, checkpoint)
    assert normalize(sink.current().collect()) == normalize(ads.ad_daily_city_counts(valid_clicks(feed)).collect())


def test_bounded_counts_keep_open_days_only(spark, data_dir, scratch):
    feed = spark.read.schema(AD_FEED).parquet(os.path.join(data_dir, "sf0.001", "ad_click_log.parquet"))
    sink = BoundedDailyCountSink(spark, scratch, merge_every=1)
    days = [r[0] for r in feed.select(F.to_date("arrival_ts").alias("d")).distinct().orderBy("d").collect()]
    halves = [F.to_date("arrival_ts") <= days[len(days) // 2], F.to_date("arrival_ts") > days[len(days) // 2]]
    for epoch, half in enumerate(halves):
        sink(parsed_feed(feed.where(half).dropDuplicates(["src_partition", "src_offset"])), epoch)
    state = {r[0] for r in sink.counts.state().select("day").distinct().collect()}
    assert state and min(state) >= sink.first_open_day() > days[0]
    assert normalize(sink.result().collect()) == normalize(ads.late_click_daily_counts_bounded(valid_clicks(feed)).collect())
