"""Ad-click analyses over the stored feed (the table form of the live jobs).

The streaming jobs in ``clickpath.streaming`` produce the same results
batch by batch; these table forms are also their expected answers in tests.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions import floor_ms, mmss_label, ranking_to_json, to_key_value
from clickpath.operators import blacklist as bl
from clickpath.operators.clicks import (
    BATCH_MS,
    ad_click_rejects,
    distinct_records,
    to_feed_lines,
    valid_clicks,
    with_batch_id,
    with_period,
)
from clickpath.operators.ranking import count_by_key, top_n_per_group
from clickpath.sources import read_ad_feed, read_blocklist

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def ad_daily_user_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, user, ad), no blacklist."""
    return count_by_key(clicks, ["day", "userid", "adid"], "click_count")


def ad_daily_city_counts(clicks: DataFrame, grain: str = "day") -> DataFrame:
    """Clicks per (UTC day, area, city, ad); late clicks count in their own day.

    With grain 'second', a ``second`` of click time takes the day's place.
    """
    return count_by_key(with_period(clicks, grain), [grain, "area", "city", "adid"], "click_count")


def ad_daily_area_counts(city_counts: DataFrame) -> DataFrame:
    """Daily city counts summed over cities."""
    return (city_counts.groupBy("day", "area", "adid")
            .agg(F.sum("click_count").cast("long").alias("click_count")))


def rank_areas(area_counts: DataFrame, k: int = 3) -> DataFrame:
    """Per (day, area) the k ads with the most clicks, ties by ad id as text."""
    ranked = top_n_per_group(area_counts, ["day", "area"], [F.desc("click_count"), F.asc("adid")], k)
    return ranked.select("day", "area", "rank", "adid", "click_count")


def ad_area_top3(clicks: DataFrame, k: int = 3) -> DataFrame:
    """Per (day, area) the k most-clicked ads, ties by ad id as text."""
    return rank_areas(ad_daily_area_counts(ad_daily_city_counts(clicks)), k)


def top_hash_key():
    """The key under which a day's rankings are published."""
    return F.concat(F.lit("top3_ads_per_day:"), F.col("day").cast("string")).alias("hash_key")


def rankings_json(ranked: DataFrame) -> DataFrame:
    """Each (day, area) ranking as one compact JSON object of ad to clicks."""
    grouped = ranked.groupBy("day", "area").agg(
        F.collect_list(F.struct("rank", F.col("adid").alias("key"), F.col("click_count").alias("value")))
        .alias("ranked"))
    return grouped.select(top_hash_key(), "day", "area", ranking_to_json(F.col("ranked")).alias("ads_json"))


def ad_area_top3_json(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The k most-clicked ads of each (day, area) as JSON."""
    return rankings_json(ad_area_top3(clicks, k))


def ad_bucket_counts(clicks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per tumbling bucket of click time, aligned to UTC multiples of the width."""
    width = bucket_seconds * SECOND_MS
    start = F.timestamp_millis(floor_ms(F.unix_millis("click_ts"), width))
    return count_by_key(clicks.select(start.alias("bucket_start")), ["bucket_start"], "click_count")


def ad_hourly_counts_by_ad(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC hour and ad."""
    hour = F.timestamp_millis(floor_ms(F.unix_millis("click_ts"), HOUR_MS))
    return count_by_key(clicks.select(hour.alias("hour_start"), "adid"), ["hour_start", "adid"], "click_count")


def _bucket_ms_counts(clicks: DataFrame, width_ms: int) -> DataFrame:
    b = floor_ms(F.unix_millis("click_ts"), width_ms)
    return count_by_key(clicks.select(b.alias("b")), ["b"], "click_count")


def ad_sliding_window_counts(clicks: DataFrame, length_seconds: int = 60,
                             slide_seconds: int = 10) -> DataFrame:
    """Clicks per sliding window [start, start + length), starts at UTC multiples of the slide.

    Clicks are first counted in buckets of gcd(length, slide); each bucket
    then feeds the length/gcd windows that contain it, so the fan-out
    applies to bucket counts, not raw clicks.
    """
    length, slide = length_seconds * SECOND_MS, slide_seconds * SECOND_MS
    g = math.gcd(length, slide)
    buckets = _bucket_ms_counts(clicks, g)
    first = F.ceil((F.col("b") + F.lit(g - length)) / F.lit(slide)) * F.lit(slide)
    last = F.floor(F.col("b") / F.lit(slide)) * F.lit(slide)
    starts = buckets.select(F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(slide).cast("long")))
                            .alias("ws"), "click_count")
    return (starts.groupBy("ws").agg(F.sum("click_count").cast("long").alias("click_count"))
            .select(F.timestamp_millis("ws").alias("window_start"),
                    F.timestamp_millis(F.col("ws") + F.lit(length)).alias("window_end"), "click_count"))


def ad_click_trend(clicks: DataFrame, length_seconds: int = 60, slide_seconds: int = 10,
                   bucket_seconds: int = 10) -> DataFrame:
    """On every slide, clicks per bucket inside the trailing window [end - length, end)."""
    length, slide, bucket = length_seconds * SECOND_MS, slide_seconds * SECOND_MS, bucket_seconds * SECOND_MS
    if length % bucket or slide % bucket:
        raise ValueError("window length and slide must be multiples of the bucket")
    buckets = _bucket_ms_counts(clicks, bucket)
    first = F.ceil((F.col("b") + F.lit(bucket)) / F.lit(slide)) * F.lit(slide)
    last = F.floor((F.col("b") + F.lit(length)) / F.lit(slide)) * F.lit(slide)
    ends = buckets.select("b", "click_count", F.explode(
        F.sequence(first.cast("long"), last.cast("long"), F.lit(slide).cast("long"))).alias("we"))
    return ends.select(F.timestamp_millis("we").alias("window_end"),
                       F.timestamp_millis("b").alias("bucket_start"),
                       mmss_label(F.col("b")).alias("label"), "click_count")


def user_sketches(clicks: DataFrame) -> DataFrame:
    """A sketch of the distinct users of each (day, area), with a standard error of 0.6 %."""
    return clicks.groupBy("day", "area").agg(F.hll_sketch_agg("userid", F.lit(15)).alias("users"))


def merged_user_sketches(rows: DataFrame) -> DataFrame:
    """One sketch for each (day, area) from those of several batches."""
    return rows.groupBy("day", "area").agg(F.hll_union_agg("users").alias("users"), F.max("epoch").alias("epoch"))


def ad_distinct_users_by_area_approx(clicks: DataFrame) -> DataFrame:
    """Approximate distinct clicking users per (day, area)."""
    merged = merged_user_sketches(user_sketches(clicks).withColumn("epoch", F.lit(0)))
    return merged.select("day", "area", F.hll_sketch_estimate("users").alias("distinct_users"))


def ad_click_burst_peaks(clicks: DataFrame, window_minutes: int = 90) -> DataFrame:
    """Per (user, ad), the most clicks in any window of ``window_minutes`` whole UTC
    minutes, with the earliest such window; evidence for blacklist decisions.

    Clicks are first counted per minute, so each (user, ad) window runs over
    at most one row per minute of the feed's span, however many clicks it holds.
    """
    minute = F.floor(F.unix_millis("click_ts") / F.lit(60_000)).cast("long")
    per_minute = clicks.groupBy("userid", "adid", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    span = Window.partitionBy("userid", "adid").orderBy("minute").rangeBetween(-(window_minutes - 1), 0)
    rolling = per_minute.withColumn("peak_clicks", F.sum("n").over(span).cast("long"))
    best = Window.partitionBy("userid", "adid").orderBy(F.desc("peak_clicks"), F.asc("minute"))
    top = rolling.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
    return top.select("userid", "adid", "peak_clicks",
                      F.timestamp_millis((F.col("minute") - F.lit(window_minutes - 1)) * F.lit(60_000)).alias("window_start"),
                      F.timestamp_millis((F.col("minute") + F.lit(1)) * F.lit(60_000)).alias("window_end"))


# ---------------------------------------------------------------- blacklist

def ad_blacklist(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users listed by the feedback blacklist."""
    _, crossings, _ = bl.blacklist_tables(clicks, threshold)
    return crossings.select("userid")


def ad_blacklist_accepted_counts(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Accepted clicks per (day, user, ad) after the blacklist's drops."""
    _, _, accepted = bl.blacklist_tables(clicks, threshold)
    return (accepted.groupBy("day", "userid", "adid")
            .agg(F.sum("click_count").cast("long").alias("click_count")))


def ad_counter_deltas(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Accepted clicks per batch and (day, user, ad): the counter sink's increments."""
    _, _, accepted = bl.blacklist_tables(clicks, threshold)
    return accepted.select("batch_id", "day", "userid", "adid", "click_count")


def ad_blacklist_crossings(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """For each listed user, the (day, ad) totals that reached the threshold in the listing batch."""
    running, crossings, _ = bl.blacklist_tables(clicks, threshold)
    hits = running.join(crossings, "userid").filter(
        (F.col("batch_id") == F.col("listed_batch")) & (F.col("running_count") >= F.lit(threshold)))
    return hits.select("userid", "day", "adid", "batch_id", F.col("running_count").alias("click_count"))


def ad_blacklist_running(clicks: DataFrame, threshold: int = 100, grain: str = "day") -> DataFrame:
    """Users with some count per day (or second) and ad strictly above the threshold; nothing dropped."""
    return bl.running_blacklist(clicks, threshold, grain)


def ad_running_counts_updates(clicks: DataFrame) -> DataFrame:
    """After each batch, the running totals of the (day, user, ad) keys it touched."""
    running = bl.running_counts(bl.batch_counts(clicks))
    return running.select("batch_id", "day", "userid", "adid", "running_count")


def manual_block_times(blocklist: DataFrame) -> DataFrame:
    """Per trimmed, non-empty user id, the earliest time it was listed by hand."""
    uid = F.trim("userid")
    return (blocklist.filter(uid != F.lit("")).groupBy(uid.alias("userid"))
            .agg(F.min("added_at").alias("blocked_at")))


def merge_manual_blacklist(clicks: DataFrame, blocklist: DataFrame, threshold: int = 100) -> DataFrame:
    """Hand-kept blocklist plus the threshold-listed users, each once."""
    manual = manual_block_times(blocklist).select("userid")
    return bl.merge_blacklist(manual, ad_blacklist(clicks, threshold))


def drop_manual_blocked_clicks(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Clicks that arrived before their user was put on the hand-kept list (or never listed)."""
    joined = clicks.join(manual_block_times(blocklist), "userid", "left")
    kept = joined.filter(F.col("blocked_at").isNull() | (F.col("arrival_ts") < F.col("blocked_at")))
    return kept.select("src_partition", "src_offset", "arrival_ts", "click_ts", "day",
                       "area", "city", "userid", "adid")


def ad_counter_key_values(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Both click counters in (hash key, field, value) export form."""
    users = ad_blacklist_accepted_counts(clicks, threshold).select(
        F.lit("date:user:ad:clickcount").alias("hash_key"),
        to_key_value(F.col("day").cast("string"), "userid", "adid").alias("field"),
        F.col("click_count").alias("value"))
    cities = ad_daily_city_counts(clicks).select(
        F.lit("data:area:city:ads").alias("hash_key"),
        to_key_value(F.col("day").cast("string"), "area", "city", "adid").alias("field"),
        F.col("click_count").alias("value"))
    return users.unionByName(cities)


# ---------------------------------------------------------------- per-batch rankings

TOP_PER_BATCH_SCHEMA = "batch_id long, day date, area string, rank int, adid string, click_count long"


def _rank_batches(k: int):
    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        # Running totals only grow, so the top k after a batch lies within the
        # previous top k plus the ads this batch touched.  Rows with a negative
        # batch id carry totals stored before this run: they seed, not emit.
        pdf = pdf.sort_values(["batch_id", "adid"], kind="stable")
        batches = pdf["batch_id"].tolist()
        ads_ = pdf["adid"].tolist()
        counts = pdf["click_count"].tolist()
        day, area = pdf["day"].iloc[0], pdf["area"].iloc[0]
        totals: dict[str, int] = {}
        top: list[str] = []
        out = []
        i, n = 0, len(batches)
        while i < n:
            batch_id, touched = batches[i], []
            while i < n and batches[i] == batch_id:
                totals[ads_[i]] = totals.get(ads_[i], 0) + int(counts[i])
                touched.append(ads_[i])
                i += 1
            top = sorted(set(top).union(touched), key=lambda a: (-totals[a], a))[:k]
            if batch_id >= 0:
                out.extend((int(batch_id), day, area, r, ad, totals[ad]) for r, ad in enumerate(top, start=1))
        return pd.DataFrame(out, columns=["batch_id", "day", "area", "rank", "adid", "click_count"])
    return rank


def rank_batches(counts: DataFrame, k: int = 3, seed: DataFrame | None = None) -> DataFrame:
    """Top k ads per (day, area) after each batch, from (batch_id, day, area, adid,
    click_count) increments; ``seed`` holds totals stored before these batches.

    Every hour of batches is ranked on its own, from each ad's total before it.
    """
    hourly = counts.withColumn("hour", F.floor(F.col("batch_id") * BATCH_MS / HOUR_MS))
    totals = hourly.groupBy("day", "area", "adid", "hour").agg(F.sum("click_count").alias("click_count"))
    if seed is not None:
        totals = totals.unionByName(seed.select("day", "area", "adid", F.lit(-1).cast("long").alias("hour"), "click_count"))
    hours = hourly.groupBy("day", "area").agg(F.collect_set("hour").alias("hours"))
    before = (totals.join(hours, ["day", "area"])
              .select("day", "area", "adid", "click_count", F.explode(F.filter("hours", lambda h: h > F.col("hour"))).alias("later"))
              .groupBy("day", "area", "adid", F.col("later").alias("hour")).agg(F.sum("click_count").cast("long").alias("click_count"))
              .withColumn("batch_id", F.lit(-1).cast("long")))
    rows = hourly.select("batch_id", "day", "area", "hour", "adid", "click_count").unionByName(before)
    return rows.groupBy("day", "area", "hour").applyInPandas(_rank_batches(k), TOP_PER_BATCH_SCHEMA)


def ad_running_top3_per_batch(clicks: DataFrame, k: int = 3) -> DataFrame:
    """After each batch, the top k ads by running totals of every (day, area) it touched.

    Clicks are pre-aggregated to (batch, day, area, ad) counts; each hour of a (day,
    area) is then ranked batch after batch.  A group holds at most one row
    per batch of that hour and ad, whatever the click volume.
    """
    return rank_batches(bl.batch_counts(clicks, ["day", "area", "adid"]), k)


def earlier_maxima(maxima: DataFrame) -> DataFrame:
    """Per feed batch, the latest click time of all smaller batches (null for the first).

    Batches are ordered within a day; only one row per day meets in one task.
    """
    dated = maxima.withColumn("on", F.floor(F.col("batch_id") * BATCH_MS / DAY_MS))
    before = (Window.unboundedPreceding, -1)
    days = dated.groupBy("on").agg(F.max("max_ms").alias("day_max")).select(
        "on", F.max("day_max").over(Window.orderBy("on").rowsBetween(*before)).alias("earlier_days"))
    in_day = F.max("max_ms").over(Window.partitionBy("on").orderBy("batch_id").rowsBetween(*before))
    return dated.withColumn("in_day", in_day).join(days, "on").select(
        "batch_id", F.greatest("in_day", "earlier_days").alias("seen_ms"))


def bounded_batch_counts(clicks: DataFrame, lateness_seconds: int = 7200,
                         stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-batch (day, area, city, ad) counts of the clicks a bounded-lateness job keeps.

    The watermark of a batch is the latest click time of all smaller batches,
    those in ``stored`` (batch_id, max_ms) included, minus the lateness; a click
    is dropped when its day ends at or before it.  A batch that arrives in parts
    never meets its own maximum.  Returns the kept counts and the latest click
    time per batch, one small row each.
    """
    batched = with_batch_id(clicks).withColumn("ms", F.unix_millis("click_ts"))
    latest = batched.groupBy("batch_id").agg(F.max("ms").alias("max_ms"))
    known = latest if stored is None else latest.unionByName(stored).groupBy("batch_id").agg(F.max("max_ms").alias("max_ms"))
    marks = earlier_maxima(known).select("batch_id", (F.col("seen_ms") - lateness_seconds * SECOND_MS).alias("watermark_ms"))
    counts = batched.groupBy("batch_id", "day", "area", "city", "adid").agg(F.count(F.lit(1)).alias("n"))
    day_end = (F.unix_date("day").cast("long") + F.lit(1)) * F.lit(DAY_MS)
    kept = counts.join(marks, "batch_id", "left").filter(
        F.col("watermark_ms").isNull() | (day_end > F.col("watermark_ms"))).drop("watermark_ms")
    return kept, latest


def late_click_daily_counts_bounded(clicks: DataFrame, lateness_seconds: int = 7200) -> DataFrame:
    """Daily area-city-ad counts that drop clicks for days the watermark has closed."""
    kept, _ = bounded_batch_counts(clicks, lateness_seconds)
    return (kept.groupBy("day", "area", "city", "adid")
            .agg(F.sum("n").cast("long").alias("click_count")))


def arrival_counts(clicks: DataFrame, slide_ms: int = 10_000) -> DataFrame:
    """Clicks per slide of arrival time and bucket of click time, both of ``slide_ms``."""
    return count_by_key(clicks.select(floor_ms(F.unix_millis("arrival_ts"), slide_ms).alias("arrival_ms"),
                                floor_ms(F.unix_millis("click_ts"), slide_ms).alias("bucket_ms")), ["arrival_ms", "bucket_ms"], "click_count")


def live_trend(arrivals: DataFrame, slide_ms: int = 10_000, slides: int = 6) -> DataFrame:
    """For every slide, the clicks that arrived in the last ``slides`` of them, per bucket of click time, newest first."""
    ends = F.sequence(F.col("arrival_ms") + slide_ms, F.col("arrival_ms") + slides * slide_ms, F.lit(slide_ms))
    counts = (arrivals.select(F.explode(ends).alias("end_ms"), "bucket_ms", "click_count")
              .groupBy("end_ms", "bucket_ms").agg(F.sum("click_count").alias("click_count")))
    newest = Window.partitionBy("end_ms").orderBy(F.desc("bucket_ms"))
    return counts.select(F.timestamp_millis("end_ms").alias("slide_end"), F.row_number().over(newest).alias("rank"),
                         F.timestamp_millis("bucket_ms").alias("bucket_start"), mmss_label("bucket_ms").alias("label"), "click_count")


# ---------------------------------------------------------------- jobs

def _clicks(spark: SparkSession, base: str, keep_epoch: bool = False) -> DataFrame:
    return valid_clicks(read_ad_feed(spark, base), keep_epoch)


def ad_click_rejects_table_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_click_rejects(distinct_records(read_ad_feed(spark, base)))


def parse_ad_clicks_batch_job(spark: SparkSession, base: str) -> DataFrame:
    return _clicks(spark, base)


def publish_ad_clicks_lines(spark: SparkSession, base: str) -> DataFrame:
    return to_feed_lines(_clicks(spark, base, keep_epoch=True))


def ad_daily_user_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_daily_user_counts(_clicks(spark, base))


def ad_daily_city_counts_batch_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_daily_city_counts(_clicks(spark, base))


def ad_daily_area_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_daily_area_counts(ad_daily_city_counts(_clicks(spark, base)))


def ad_area_top3_job(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return ad_area_top3(_clicks(spark, base), k)


def ad_area_top3_json_job(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return ad_area_top3_json(_clicks(spark, base), k)


def ad_bucket_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_bucket_counts(_clicks(spark, base))


def ad_hourly_counts_by_ad_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_hourly_counts_by_ad(_clicks(spark, base))


def ad_sliding_window_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_sliding_window_counts(_clicks(spark, base))


def ad_click_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_click_trend(_clicks(spark, base))


def ad_distinct_users_by_area_approx_batch_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_distinct_users_by_area_approx(_clicks(spark, base))


def ad_blacklist_batch_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    return ad_blacklist(_clicks(spark, base), threshold)


def ad_blacklist_accepted_counts_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    return ad_blacklist_accepted_counts(_clicks(spark, base), threshold)


def ad_counter_deltas_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    return ad_counter_deltas(_clicks(spark, base), threshold)


def ad_click_burst_peaks_job(spark: SparkSession, base: str, window_minutes: int = 90) -> DataFrame:
    return ad_click_burst_peaks(_clicks(spark, base), window_minutes)


def ad_blacklist_crossings_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    return ad_blacklist_crossings(_clicks(spark, base), threshold)


def ad_blacklist_running_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    """List the offenders into a set store; adding them again changes nothing."""
    import os
    from clickpath.session import scratch_path
    from clickpath.sinks import MemberSet
    members = MemberSet(spark, os.path.join(scratch_path(spark, "ad_blacklist_running"), "blacklist"),
                        "userid string")
    offenders = ad_blacklist_running(_clicks(spark, base), threshold)
    members.add(offenders, "userid", 0)
    members.add(offenders, "userid", 1)
    return members.members().select("userid")


def ad_running_counts_updates_job(spark: SparkSession, base: str) -> DataFrame:
    return ad_running_counts_updates(_clicks(spark, base))


def ad_running_top3_per_batch_job(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return ad_running_top3_per_batch(_clicks(spark, base), k)


def late_click_daily_counts_bounded_job(spark: SparkSession, base: str,
                                        lateness_seconds: int = 7200) -> DataFrame:
    return late_click_daily_counts_bounded(_clicks(spark, base), lateness_seconds)


def merge_blacklist_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    """Store the hand-kept list, then add the threshold offenders to the same set store."""
    import os
    from clickpath.session import scratch_path
    from clickpath.sinks import MemberSet
    members = MemberSet(spark, os.path.join(scratch_path(spark, "merge_blacklist"), "blacklist"), "userid string")
    members.add(manual_block_times(read_blocklist(spark, base)).select("userid"), "userid", 0)
    members.add(ad_blacklist(_clicks(spark, base), threshold), "userid", 1)
    return members.members().select("userid")


def drop_manual_blocked_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    return drop_manual_blocked_clicks(_clicks(spark, base), read_blocklist(spark, base))


def ad_counter_key_values_job(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    return ad_counter_key_values(_clicks(spark, base), threshold)


def publish_ad_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the valid clicks as a keyless text feed and read the lines back."""
    from clickpath.session import scratch_path
    from clickpath.sinks import publish_lines
    path = scratch_path(spark, "publish_ad_clicks")
    publish_lines(publish_ad_clicks_lines(spark, base), path=path)
    return spark.read.text(path).withColumnRenamed("value", "line")
