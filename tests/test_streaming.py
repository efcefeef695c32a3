"""Stream forms equal table forms, and survive a stop, a replayed batch and a restart."""

import os

from pyspark.sql import functions as F

from clickpath.operators.clicks import valid_clicks
from clickpath.plans import ads
from clickpath.schemas import AD_FEED
from clickpath.streaming.feed import read_feed_files
from clickpath.streaming.jobs import run_blacklist, run_click_parser, run_daily_city_counts
from fixtures import feed_rows
from oracle_compare import normalize


def _stage(spark, folder, rows_by_batch):
    for i, rows in enumerate(rows_by_batch):
        spark.createDataFrame(rows, AD_FEED).coalesce(1).write.parquet(os.path.join(folder, f"{i:04d}"))


def _batches():
    rows = feed_rows()
    return [rows[0:4], rows[4:8], rows[8:12]]


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # As if the job died after its sink write but before the commit.
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_blacklist_stream_equals_table_with_restart(spark, scratch):
    feed_dir, root, ckpt = (os.path.join(scratch, p) for p in ("feed", "store", "ckpt"))
    batches = _batches()
    _stage(spark, feed_dir, batches[:2])
    run_blacklist(spark, read_feed_files(spark, os.path.join(feed_dir, "*"), 1), root, ckpt, threshold=3)
    _drop_last_commit(ckpt)
    spark.createDataFrame(batches[2], AD_FEED).coalesce(1).write.parquet(os.path.join(feed_dir, "0002"))
    _, gate = run_blacklist(spark, read_feed_files(spark, os.path.join(feed_dir, "*"), 1), root, ckpt,
                            threshold=3)
    clicks = valid_clicks(spark.createDataFrame(feed_rows(), AD_FEED))
    assert normalize(gate.blacklist().collect()) == normalize(ads.ad_blacklist(clicks, 3).collect())
    assert normalize(gate.accepted_counts().collect()) == normalize(
        ads.ad_blacklist_accepted_counts(clicks, 3).collect())
    assert gate.accepted_counts().agg(F.sum("click_count")).first()[0] == 11


def test_city_counts_stream_equals_table_with_restart(spark, scratch):
    feed_dir, root, ckpt = (os.path.join(scratch, p) for p in ("feed", "store", "ckpt"))
    batches = _batches()
    # The second batch repeats a record of the first: a redelivery.
    batches[1] = batches[1] + [batches[0][0]]
    _stage(spark, feed_dir, batches[:2])
    run_daily_city_counts(spark, read_feed_files(spark, os.path.join(feed_dir, "*"), 1), root, ckpt)
    _drop_last_commit(ckpt)
    spark.createDataFrame(batches[2], AD_FEED).coalesce(1).write.parquet(os.path.join(feed_dir, "0002"))
    _, sink = run_daily_city_counts(spark, read_feed_files(spark, os.path.join(feed_dir, "*"), 1), root, ckpt)
    clicks = valid_clicks(spark.createDataFrame(feed_rows(), AD_FEED))
    assert normalize(sink.current().collect()) == normalize(ads.ad_daily_city_counts(clicks).collect())


def test_parser_stream_writes_rejects(spark, scratch):
    # Made-up lines: one good click and one short line.
    rows = [("1514764801000 north a 1 1", feed_rows()[0][1], 0, 0), ("1514764801000 north a", feed_rows()[0][1], 0, 1)]
    feed_dir = os.path.join(scratch, "feed")
    _stage(spark, feed_dir, [rows])
    _, parser = run_click_parser(spark, read_feed_files(spark, os.path.join(feed_dir, "*")),
                                 os.path.join(scratch, "store"), os.path.join(scratch, "ckpt"))
    assert parser.clicks.increments().count() == 1
    assert [r["reason"] for r in parser.rejects.increments().collect()] == ["fields"]


def _stage_table(spark, data_dir, folder, chunks=4):
    """The sf0.001 feed as ``chunks`` files in arrival order, one per micro-batch."""
    from clickpath.sources import read_ad_feed
    feed = read_ad_feed(spark, os.path.join(data_dir, "sf0.001"))
    ms = F.unix_millis("arrival_ts")
    lo, hi = feed.agg(F.min(ms), F.max(ms)).first()
    width = (hi - lo + chunks) // chunks
    tagged = feed.withColumn("_c", F.floor((ms - F.lit(lo)) / F.lit(width)).cast("int"))
    for i in range(chunks):
        tagged.filter(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(os.path.join(folder, f"{i:04d}"))
    return valid_clicks(feed)


def test_running_sinks_equal_table_forms(spark, data_dir, scratch):
    from clickpath.streaming.jobs import RunningCountSink, RunningTopSink
    from clickpath.streaming.feed import dedupe_records, parsed_feed
    from clickpath.streaming.runner import run_until_done
    feed_dir = os.path.join(scratch, "feed")
    clicks = _stage_table(spark, data_dir, feed_dir)
    stream = parsed_feed(dedupe_records(read_feed_files(spark, os.path.join(feed_dir, "*"), 1)))
    counts = RunningCountSink(spark, os.path.join(scratch, "counts"))
    top = RunningTopSink(spark, os.path.join(scratch, "top"))
    run_until_done(stream, counts, os.path.join(scratch, "ckpt_counts"))
    run_until_done(stream, top, os.path.join(scratch, "ckpt_top"))
    assert normalize(counts.result().collect()) == normalize(ads.ad_running_counts_updates(clicks).collect())
    assert normalize(top.result().collect()) == normalize(ads.ad_running_top3_per_batch(clicks).collect())


def test_bounded_lateness_stream_drops_closed_days(spark, scratch):
    from clickpath.streaming.jobs import BoundedDailyCountSink
    # Made-up clicks: day 1, then day 2 far enough ahead to close day 1, then a
    # late day-1 click (dropped) and a day-2 click older than the watermark (kept).
    batches = [["1514764801000 north a 1 1"], ["1514862000000 north a 1 1"],
               ["1514764802000 north a 1 1", "1514851300000 north a 1 1"]]
    feed_dir = os.path.join(scratch, "feed")
    _stage(spark, feed_dir, [feed_rows(batches)[0:1], feed_rows(batches)[1:2], feed_rows(batches)[2:4]])
    sink = BoundedDailyCountSink(spark, os.path.join(scratch, "store"))
    from clickpath.streaming.feed import dedupe_records, parsed_feed
    from clickpath.streaming.runner import run_until_done
    run_until_done(parsed_feed(dedupe_records(read_feed_files(spark, os.path.join(feed_dir, "*"), 1))),
                   sink, os.path.join(scratch, "ckpt"))
    got = {(r["day"].isoformat(), r["click_count"]) for r in sink.result().collect()}
    clicks = valid_clicks(spark.createDataFrame(feed_rows(batches), AD_FEED))
    want = {(r["day"].isoformat(), r["click_count"]) for r in ads.late_click_daily_counts_bounded(clicks).collect()}
    assert got == want == {("2018-01-01", 1), ("2018-01-02", 2)}
    assert {r["day"].isoformat() for r in sink.open_counts().collect()} == {"2018-01-02"}


def test_compacted_stores_give_the_same_answers(spark, data_dir, scratch):
    from clickpath.streaming.jobs import BlacklistGate, BoundedDailyCountSink, RunningTopSink
    from clickpath.streaming.feed import dedupe_records, parsed_feed
    from clickpath.streaming.runner import run_until_done
    feed_dir = os.path.join(scratch, "feed")
    clicks = _stage_table(spark, data_dir, feed_dir, chunks=5)
    stream = parsed_feed(dedupe_records(read_feed_files(spark, os.path.join(feed_dir, "*"), 1)))
    gate = BlacklistGate(spark, os.path.join(scratch, "gate"), threshold=3, merge_every=2)
    top = RunningTopSink(spark, os.path.join(scratch, "top"), merge_every=1)
    late = BoundedDailyCountSink(spark, os.path.join(scratch, "late"), compact_every=2, merge_every=2)
    for name, sink in (("gate", gate), ("top", top), ("late", late)):
        run_until_done(stream, sink, os.path.join(scratch, "ckpt_" + name))
    assert os.path.isdir(f"{gate.deltas.path}/merged/through=3")
    assert normalize(gate.accepted_counts().collect()) == normalize(
        ads.ad_blacklist_accepted_counts(clicks, 3).collect())
    assert normalize(gate.blacklist().collect()) == normalize(ads.ad_blacklist(clicks, 3).collect())
    assert normalize(top.result().collect()) == normalize(ads.ad_running_top3_per_batch(clicks).collect())
    assert normalize(late.result().collect()) == normalize(ads.late_click_daily_counts_bounded(clicks).collect())


def test_a_feed_batch_in_two_parts_has_one_watermark(spark, scratch):
    """Made-up clicks: both arrive within five seconds, the first two days ahead of the second."""
    from clickpath.streaming.jobs import BoundedDailyCountSink
    arrival = "timestamp_millis(1514900000000)"
    parts = [spark.sql(f"SELECT {arrival} arrival_ts, timestamp_millis({ms}) click_ts, date'{day}' day, 'a' area, 'c' city, '1' adid, "
                       "'u' userid, 0 src_partition, 0L src_offset, string(null) reason")
             for ms, day in ((1514900000000, "2018-01-02"), (1514700000000, "2017-12-31"))]
    sink = BoundedDailyCountSink(spark, os.path.join(scratch, "parts"))
    for epoch, part in enumerate(parts):
        sink(part, epoch)
    assert sink.result().count() == 2
