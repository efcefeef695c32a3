"""The live ad-feed jobs.

Each ``run_*`` function takes a feed stream (files or Kafka, see
``streaming.feed``), a store folder and a checkpoint folder, and runs the
job; with ``available_now`` it processes what is there and returns, and a
later call with the same folders resumes where it stopped.  The ``*_job``
functions run a job over a stored feed table read as a stream and return
the final stored result.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions import floor_ms, mmss_label
from clickpath.operators import blacklist as bl
from clickpath.schemas import CLICK_COLUMNS
from clickpath.session import scratch_path
from clickpath.sinks import BatchDeltas, DayStore
from clickpath.sinks.day_store import MERGE_EVERY, days_of, replaced, summed
from clickpath.sources import read_blocklist, table_path
from clickpath.streaming.feed import dedupe_records, parsed_feed, read_feed_files
from clickpath.streaming.positions import OncePerRecord
from clickpath.streaming.runner import run_until_done, start_stream

CLICK_SCHEMA = ("src_partition int, src_offset long, arrival_ts timestamp, click_ts timestamp, day date, "
                "area string, city string, userid string, adid string")
# The feed batches' latest click times are summed up every this many micro-batches.
COMPACT_EVERY = 50
REJECT_SCHEMA = "src_partition int, src_offset long, arrival_ts timestamp, line string, reason string"
DELTA_SCHEMA = "batch_id long, day date, userid string, adid string, click_count long"
LISTED_SCHEMA = "day date, userid string, listed_batch long"
CITY_COUNT_SCHEMA = "day date, area string, city string, adid string, click_count long"


def _clicks_of(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("reason").isNull()).select(*CLICK_COLUMNS)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append"):
    if available_now:
        run_until_done(stream, handler, checkpoint, output_mode)
        return None
    return start_stream(stream, handler, checkpoint, output_mode=output_mode)


def run_on_feed(spark: SparkSession, feed: DataFrame, handler, root: str, checkpoint: str, available_now: bool = True):
    """Hand every record of the feed, parsed, to ``handler`` once, however often it is delivered."""
    return _run(parsed_feed(feed), OncePerRecord(spark, os.path.join(root, "positions"), handler), checkpoint, available_now)


# ---------------------------------------------------------------- parsing

class ClickParser:
    """Writes each batch's valid clicks, and its rejects beside them."""

    def __init__(self, spark: SparkSession, root: str):
        self.clicks = BatchDeltas(spark, os.path.join(root, "clicks"), CLICK_SCHEMA)
        self.rejects = BatchDeltas(spark, os.path.join(root, "rejects"), REJECT_SCHEMA)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        self.clicks.write(_clicks_of(batch), epoch)
        self.rejects.write(batch.filter(F.col("reason").isNotNull())
                           .select("src_partition", "src_offset", "arrival_ts", "line", "reason"), epoch)
        batch.unpersist()


def run_click_parser(spark, feed: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    parser = ClickParser(spark, root)
    return run_on_feed(spark, feed, parser, root, checkpoint, available_now), parser


# ---------------------------------------------------------------- running counts

class CityCountSink:
    """Keeps the running (day, area, city, ad) totals."""

    KEYS = ["day", "area", "city", "adid"]

    def __init__(self, spark: SparkSession, root: str, merge_every: int = MERGE_EVERY):
        self.store = DayStore(spark, os.path.join(root, "city_counts"), CITY_COUNT_SCHEMA, summed(self.KEYS, "click_count"), merge_every)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.store.write(_clicks_of(batch).groupBy(*self.KEYS).agg(F.count(F.lit(1)).alias("click_count")), epoch)

    def current(self) -> DataFrame:
        return self.store.state()


def run_daily_city_counts(spark, feed: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    sink = CityCountSink(spark, root)
    return run_on_feed(spark, feed, sink, root, checkpoint, available_now), sink


class AreaTopJsonSink:
    """After every micro-batch, replaces the JSON ranking of each (day, area) that it touched."""

    KEYS = ["day", "area", "adid"]

    def __init__(self, spark: SparkSession, root: str, k: int = 3, merge_every: int = MERGE_EVERY):
        self.k = k
        self.counts = DayStore(spark, os.path.join(root, "area_counts"), "day date, area string, adid string, click_count long",
                               summed(self.KEYS, "click_count"), merge_every)
        self.fields = DayStore(spark, os.path.join(root, "area_json"), "day date, area string, ads_json string",
                               replaced(["day", "area"], "ads_json"), merge_every)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        from clickpath.plans.ads import rank_areas, rankings_json
        new = _clicks_of(batch).groupBy(*self.KEYS).agg(F.count(F.lit(1)).alias("click_count")).persist()
        self.counts.write(new, epoch)
        touched = new.select("day", "area").distinct()
        totals = self.counts.state(days_of(new), before=epoch + 1).join(touched, ["day", "area"], "left_semi")
        self.fields.write(rankings_json(rank_areas(totals, self.k)).select("day", "area", "ads_json"), epoch)
        new.unpersist()

    def current(self) -> DataFrame:
        """hash_key, day, area and ads_json of every (day, area) so far."""
        from clickpath.plans.ads import top_hash_key
        return self.fields.state().select(top_hash_key(), "day", "area", "ads_json")


class DistinctUserSink:
    """Keeps a sketch of the clicking users of every (day, area)."""

    def __init__(self, spark: SparkSession, root: str):
        from clickpath.plans.ads import merged_user_sketches
        self.store = DayStore(spark, os.path.join(root, "user_sketches"), "day date, area string, users binary", merged_user_sketches)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        from clickpath.plans.ads import user_sketches
        self.store.write(user_sketches(_clicks_of(batch)), epoch)

    def current(self) -> DataFrame:
        return self.store.state().select("day", "area", F.hll_sketch_estimate("users").alias("distinct_users"))


def trend_stream(feed: DataFrame, length: str = "60 seconds", slide: str = "10 seconds",
                 bucket_ms: int = 10_000) -> DataFrame:
    """Clicks per bucket within each sliding window of click time, however late they arrive."""
    clicks = _clicks_of(parsed_feed(dedupe_records(feed)))
    b = floor_ms(F.unix_millis("click_ts"), bucket_ms)
    return (clicks.withColumn("bucket_ms", b)
            .groupBy(F.window("click_ts", length, slide), "bucket_ms")
            .agg(F.count(F.lit(1)).alias("click_count"))
            .select(F.col("window.end").alias("window_end"), F.timestamp_millis("bucket_ms").alias("bucket_start"),
                    mmss_label(F.col("bucket_ms")).alias("label"), "click_count"))


def sort_trend(trend: DataFrame) -> DataFrame:
    """A batch of trend rows newest first: by window end, then bucket start, descending."""
    return trend.orderBy(F.desc("window_end"), F.desc("bucket_start"))


class ProcessingTimeTrendSink:
    """The trend as first written: every click of a batch lands in the bucket
    of the wall clock when the batch runs, not of its click time."""

    def __init__(self, spark: SparkSession, root: str, bucket_ms: int = 10_000):
        self.bucket_ms, self.counts = bucket_ms, BatchDeltas(spark, os.path.join(root, "trend"), "bucket_ms long, click_count long")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        now = floor_ms(F.unix_millis(F.current_timestamp()), self.bucket_ms)
        self.counts.write(_clicks_of(batch).groupBy(now.alias("bucket_ms")).agg(F.count(F.lit(1)).alias("click_count")), epoch)

    def result(self) -> DataFrame:
        total = self.counts.increments().groupBy("bucket_ms").agg(F.sum("click_count").cast("long").alias("click_count"))
        return total.select(F.timestamp_millis(F.col("bucket_ms") + F.lit(self.bucket_ms)).alias("window_end"),
                            F.timestamp_millis("bucket_ms").alias("bucket_start"), mmss_label(F.col("bucket_ms")).alias("label"), "click_count")


# ---------------------------------------------------------------- blacklist gate

def first_listed(rows: DataFrame) -> DataFrame:
    """Merges listed users: each once, with the feed batch that listed them first."""
    return rows.groupBy("day", "userid").agg(F.min("listed_batch").alias("listed_batch"), F.max("epoch").alias("epoch"))


class BlacklistGate:
    """The feedback blacklist, one micro-batch at a time.

    State lives in two replay-safe stores by day: accepted click increments per
    (batch, day, user, ad), and listed users with the feed batch that listed
    them.  A micro-batch reads its own days' totals as they stood before it, counts its
    clicks per feed batch, drops clicks of users listed in an earlier feed
    batch, and lists users whose totals reach the threshold; a feed batch
    split over two micro-batches still counts in full for the user it lists.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: int = 100, batch_ms: int = 5_000,
                 merge_every: int = MERGE_EVERY):
        self.threshold, self.batch_ms = threshold, batch_ms
        self.deltas = DayStore(spark, os.path.join(root, "counter_deltas"), DELTA_SCHEMA, summed(bl.KEY, "click_count"), merge_every)
        self.listed = DayStore(spark, os.path.join(root, "blacklist"), LISTED_SCHEMA, first_listed, merge_every)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        counts = bl.batch_counts(_clicks_of(batch), bl.KEY, self.batch_ms).persist()
        listed = self.listed.state(before=epoch).drop("day")
        prior = self.deltas.state(days_of(counts), before=epoch).withColumnRenamed("click_count", "prior")
        tagged = counts.join(listed, "userid", "left")
        kept_old = (tagged.filter(F.col("listed_batch").isNotNull()
                                  & (F.col("batch_id") <= F.col("listed_batch")))
                    .drop("listed_batch"))
        fresh = tagged.filter(F.col("listed_batch").isNull()).drop("listed_batch")
        running = (bl.running_counts(fresh).join(prior, bl.KEY, "left")
                   .withColumn("running_count", F.col("running_count") + F.coalesce("prior", F.lit(0))))
        crossings = bl.first_crossings(running, self.threshold).persist()
        accepted = kept_old.unionByName(bl.accepted_batch_counts(fresh, crossings))
        self.deltas.write(accepted.select("batch_id", "day", "userid", "adid", "click_count"), epoch)
        on = F.timestamp_millis(F.col("listed_batch") * self.batch_ms).cast("date")
        self.listed.write(crossings.select(on.alias("day"), "userid", "listed_batch"), epoch)
        crossings.unpersist()
        counts.unpersist()

    def blacklist(self) -> DataFrame:
        return read_blacklist(self.listed)

    def accepted_counts(self) -> DataFrame:
        return self.deltas.state()

    def increments(self) -> DataFrame:
        return (self.deltas.changes().groupBy("batch_id", *bl.KEY)
                .agg(F.sum("click_count").cast("long").alias("click_count")))


def run_blacklist(spark, feed: DataFrame, root: str, checkpoint: str, threshold: int = 100,
                  available_now: bool = True):
    gate = BlacklistGate(spark, root, threshold)
    return run_on_feed(spark, feed, gate, root, checkpoint, available_now), gate


class RunningCountSink:
    """Per micro-batch, the running totals of the (day, user, ad) keys it touched.

    Increments are stored per micro-batch; a batch's running totals are its
    own cumulative counts per feed batch plus the totals stored before it.
    """

    def __init__(self, spark: SparkSession, root: str, batch_ms: int = 5_000, merge_every: int = MERGE_EVERY):
        self.batch_ms = batch_ms
        self.increments = DayStore(spark, os.path.join(root, "increments"), DELTA_SCHEMA, summed(bl.KEY, "click_count"), merge_every)
        self.updates = BatchDeltas(spark, os.path.join(root, "updates"),
                                   "batch_id long, day date, userid string, adid string, running_count long")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        counts = bl.batch_counts(_clicks_of(batch), bl.KEY, self.batch_ms).persist()
        prior = (self.increments.state(days_of(counts), before=epoch)
                 .join(counts.select(*bl.KEY).distinct(), bl.KEY, "left_semi")
                 .withColumnRenamed("click_count", "prior"))
        running = (bl.running_counts(counts).join(prior, bl.KEY, "left")
                   .select("batch_id", *bl.KEY,
                           (F.col("running_count") + F.coalesce("prior", F.lit(0))).alias("running_count")))
        self.updates.write(running, epoch)
        self.increments.write(counts.select("batch_id", *bl.KEY, "click_count"), epoch)
        counts.unpersist()

    def result(self) -> DataFrame:
        return (self.updates.increments().groupBy("batch_id", *bl.KEY)
                .agg(F.max("running_count").alias("running_count")))


class RunningTopSink:
    """Per micro-batch, merges (day, area, ad) counts into the stored totals and
    re-ranks the top k ads of every (day, area) the batch touched, once per
    feed batch."""

    KEYS = ["day", "area", "adid"]

    def __init__(self, spark: SparkSession, root: str, k: int = 3, batch_ms: int = 5_000,
                 merge_every: int = MERGE_EVERY):
        self.k, self.batch_ms = k, batch_ms
        self.increments = DayStore(spark, os.path.join(root, "area_increments"),
                                   "batch_id long, day date, area string, adid string, click_count long",
                                   summed(self.KEYS, "click_count"), merge_every)
        self.rankings = BatchDeltas(spark, os.path.join(root, "rankings"),
                                    "batch_id long, day date, area string, rank int, adid string, click_count long")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        from clickpath.plans.ads import rank_batches
        counts = bl.batch_counts(_clicks_of(batch), self.KEYS, self.batch_ms).persist()
        seed = (self.increments.state(days_of(counts), before=epoch)
                .join(counts.select("day", "area").distinct(), ["day", "area"], "left_semi"))
        self.rankings.write(rank_batches(counts, self.k, seed), epoch)
        self.increments.write(counts.select("batch_id", *self.KEYS, "click_count"), epoch)
        counts.unpersist()

    def result(self) -> DataFrame:
        # A feed batch split over two micro-batches is ranked again by the
        # later one, whose totals include the earlier part; keep that ranking.
        latest = self.rankings.increments()
        w = Window.partitionBy("batch_id", "day", "area")
        return (latest.withColumn("_last", F.max("epoch").over(w)).filter(F.col("epoch") == F.col("_last"))
                .select("batch_id", "day", "area", "rank", "adid", "click_count"))


class BoundedDailyCountSink:
    """Daily (day, area, city, ad) counts that refuse clicks of days the
    watermark has closed, applied per feed batch and seeded from the stores.

    Days whose end is at or before the watermark are closed: their counts are final
    and leave the state, which holds only the days still open.
    """

    KEYS = ["day", "area", "city", "adid"]

    def __init__(self, spark: SparkSession, root: str, lateness_seconds: int = 7200,
                 compact_every: int = COMPACT_EVERY, merge_every: int = MERGE_EVERY):
        self.lateness = lateness_seconds
        self.counts = DayStore(spark, os.path.join(root, "bounded_counts"), "day date, area string, city string, adid string, click_count long",
                               summed(self.KEYS, "click_count"), merge_every)
        self.maxima = BatchDeltas(spark, os.path.join(root, "batch_maxima"), "batch_id long, max_ms long",
                                  compact_every)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        from clickpath.plans.ads import bounded_batch_counts
        clicks = _clicks_of(batch).persist()
        kept, latest = bounded_batch_counts(clicks, self.lateness,
                                            self.maxima.totals(["batch_id"], "max_ms", epoch, how="max"))
        self.maxima.write(latest, epoch)
        self.maxima.maybe_compact(["batch_id"], "max_ms", epoch, how="max")
        self.counts.write(kept.groupBy(*self.KEYS).agg(F.sum("n").alias("click_count")), epoch, closed_before=self.first_open_day(epoch + 1))
        clicks.unpersist()

    def first_open_day(self, before: int | None = None) -> datetime.date | None:
        """The day in which the watermark lies: all days before it are closed."""
        top = self.maxima.totals(["batch_id"], "max_ms", before, how="max").agg(F.max("max_ms")).first()[0]
        return None if top is None else (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=top // 1_000 - self.lateness)).date()

    def result(self) -> DataFrame:
        return self.counts.state(closed=True)

    def open_counts(self) -> DataFrame:
        """The counts of the days still open."""
        return self.counts.state().filter(F.col("day") >= F.lit(self.first_open_day()))


class LiveTrendSink:
    """After every micro-batch, publishes the whole trend of each slide that the batch adds to."""

    KEYS = ["arrival_ms", "bucket_ms"]

    def __init__(self, spark: SparkSession, root: str):
        self.arrivals = DayStore(spark, os.path.join(root, "arrivals"), "day date, arrival_ms long, bucket_ms long, click_count long",
                                 summed(["day", *self.KEYS], "click_count"))
        self.published = BatchDeltas(spark, os.path.join(root, "trend"), "slide_end timestamp, rank int, "
                                     "bucket_start timestamp, label string, click_count long")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        from clickpath.plans.ads import arrival_counts, live_trend
        new = arrival_counts(_clicks_of(batch)).withColumn("day", F.timestamp_millis("arrival_ms").cast("date")).persist()
        self.arrivals.write(new, epoch)
        first = new.agg(F.min("arrival_ms")).first()[0]
        # A slide covers a minute, so nothing that arrived a minute before this batch can share one with it.
        days = {day + datetime.timedelta(days=n) for day in days_of(new) for n in (-1, 0, 1)}
        recent = self.arrivals.state(days, before=epoch + 1).filter(F.col("arrival_ms") > (first or 0) - 60_000)
        touched = live_trend(new).select("slide_end").distinct()
        self.published.write(live_trend(recent).join(touched, "slide_end", "left_semi").orderBy("slide_end", "rank"), epoch)
        new.unpersist()

    def result(self) -> DataFrame:
        """Each slide as last published."""
        latest = F.max("epoch").over(Window.partitionBy("slide_end"))
        return self.published.increments().withColumn("latest", latest).filter("epoch = latest").drop("epoch", "latest")


def read_blacklist(store: DayStore) -> DataFrame:
    """The users currently on a stored blacklist."""
    return store.state().select("userid").distinct()


class ManualBlockFilter:
    """Drops clicks of users on the hand-kept list, re-reading the list every batch."""

    def __init__(self, spark: SparkSession, root: str, read_list):
        self.read_list = read_list
        self.kept = BatchDeltas(spark, os.path.join(root, "kept_clicks"), CLICK_SCHEMA)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        from clickpath.plans.ads import drop_manual_blocked_clicks
        self.kept.write(drop_manual_blocked_clicks(_clicks_of(batch), self.read_list()), epoch)


# ---------------------------------------------------------------- jobs over a stored feed

def _feed(spark: SparkSession, base: str) -> DataFrame:
    # A stream takes a folder or a pattern, not a file; this pattern fits the table in either form.
    return read_feed_files(spark, table_path(base, "ad_click_log")[:-1] + "[t]")


def parse_ad_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "parse_ad_clicks")
    _, parser = run_click_parser(spark, _feed(spark, base), root, os.path.join(root, "_checkpoint"))
    return parser.clicks.increments().drop("epoch")


def ad_click_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """The records that the click parser wrote beside the clicks."""
    root = scratch_path(spark, "ad_click_rejects")
    _, parser = run_click_parser(spark, _feed(spark, base), root, os.path.join(root, "_checkpoint"))
    return parser.rejects.increments().drop("epoch")


def ad_daily_city_counts_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "ad_daily_city_counts")
    _, sink = run_daily_city_counts(spark, _feed(spark, base), root, os.path.join(root, "_checkpoint"))
    return sink.current()


def ad_blacklist_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    root = scratch_path(spark, "ad_blacklist")
    _, gate = run_blacklist(spark, _feed(spark, base), root, os.path.join(root, "_checkpoint"), threshold)
    return gate.blacklist()


def ad_blacklist_accepted_counts_stream_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    root = scratch_path(spark, "ad_blacklist_accepted_counts")
    _, gate = run_blacklist(spark, _feed(spark, base), root, os.path.join(root, "_checkpoint"), threshold)
    return gate.accepted_counts()


def ad_counter_deltas_stream_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    root = scratch_path(spark, "ad_counter_deltas")
    _, gate = run_blacklist(spark, _feed(spark, base), root, os.path.join(root, "_checkpoint"), threshold)
    return gate.increments()


def ad_distinct_users_by_area_approx_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "ad_distinct_users")
    sink = DistinctUserSink(spark, root)
    run_on_feed(spark, _feed(spark, base), sink, root, os.path.join(root, "_checkpoint"))
    return sink.current()


def ad_area_top3_json_stream_job(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    root = scratch_path(spark, "ad_area_top3_json")
    sink = AreaTopJsonSink(spark, root, k)
    run_on_feed(spark, _feed(spark, base), sink, root, os.path.join(root, "_checkpoint"))
    return sink.current()


def ad_click_trend_processing_time_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "ad_click_trend_processing_time")
    sink = ProcessingTimeTrendSink(spark, root)
    run_on_feed(spark, _feed(spark, base), sink, root, os.path.join(root, "_checkpoint"))
    return sink.result()


def ad_running_counts_updates_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "ad_running_counts_updates")
    sink = RunningCountSink(spark, root)
    run_on_feed(spark, _feed(spark, base), sink, root, os.path.join(root, "_checkpoint"))
    return sink.result()


def ad_running_top3_per_batch_stream_job(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    root = scratch_path(spark, "ad_running_top3_per_batch")
    sink = RunningTopSink(spark, root, k)
    run_on_feed(spark, _feed(spark, base), sink, root, os.path.join(root, "_checkpoint"))
    return sink.result()


def late_click_daily_counts_bounded_stream_job(spark: SparkSession, base: str,
                                               lateness_seconds: int = 7200) -> DataFrame:
    root = scratch_path(spark, "late_click_daily_counts_bounded")
    sink = BoundedDailyCountSink(spark, root, lateness_seconds)
    run_on_feed(spark, _feed(spark, base), sink, root, os.path.join(root, "_checkpoint"))
    return sink.result()


def drop_manual_blocked_clicks_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "drop_manual_blocked_clicks")
    filt = ManualBlockFilter(spark, root, lambda: read_blocklist(spark, base))
    run_on_feed(spark, _feed(spark, base), filt, root, os.path.join(root, "_checkpoint"))
    return filt.kept.increments().drop("epoch")


def ad_click_trend_live_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "ad_click_trend_live")
    sink = LiveTrendSink(spark, root)
    run_on_feed(spark, _feed(spark, base), sink, root, os.path.join(root, "_checkpoint"))
    return sink.result()
