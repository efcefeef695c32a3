"""The click-threshold blacklist as table operations.

The live job counts accepted clicks per (day, user, ad) batch by batch,
lists a user at the end of the first batch in which one of their totals
reaches the threshold, and drops all of that user's later clicks.  Nothing
is dropped before a user's first crossing, so the crossing batch is found
from running totals over *all* of the user's clicks, and the accepted
clicks are exactly those up to and including it.  No recursion is needed.

Counts are pre-aggregated per (batch, day, user, ad) before any window or
join, so a user with a large share of all clicks contributes at most one
row per batch and key; a running-total window holds at most one row per
batch of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.clicks import BATCH_MS, with_batch_id, with_period

KEY = ["day", "userid", "adid"]


def batch_counts(clicks: DataFrame, keys: list[str] = KEY, batch_ms: int = BATCH_MS) -> DataFrame:
    """Clicks per (batch_id, *keys)."""
    return (with_batch_id(clicks, batch_ms).groupBy("batch_id", *keys)
            .agg(F.count(F.lit(1)).alias("click_count")))


def running_counts(counts: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Adds ``running_count``: the key's clicks in this and all earlier batches."""
    w = Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("running_count", F.sum("click_count").over(w).cast("long"))


def first_crossings(running: DataFrame, threshold: int) -> DataFrame:
    """Per listed user, the first batch at whose end some total reaches ``threshold``."""
    return (running.filter(F.col("running_count") >= F.lit(threshold))
            .groupBy("userid").agg(F.min("batch_id").alias("listed_batch")))


def accepted_batch_counts(counts: DataFrame, crossings: DataFrame) -> DataFrame:
    """Batch counts the gate lets through: all of an unlisted user's, and a
    listed user's up to and including the batch that listed them."""
    joined = counts.join(crossings, "userid", "left")
    keep = F.col("listed_batch").isNull() | (F.col("batch_id") <= F.col("listed_batch"))
    return joined.filter(keep).drop("listed_batch")


def blacklist_tables(clicks: DataFrame, threshold: int = 100, batch_ms: int = BATCH_MS):
    """(running counts, first crossings, accepted batch counts) of the feedback blacklist."""
    counts = batch_counts(clicks, KEY, batch_ms)
    running = running_counts(counts)
    crossings = first_crossings(running, threshold)
    accepted = accepted_batch_counts(counts, crossings)
    return running, crossings, accepted


def running_blacklist(clicks: DataFrame, threshold: int = 100, grain: str = "day") -> DataFrame:
    """Users with some count per day (or 'second') and ad strictly above ``threshold``, with no feedback."""
    counts = with_period(clicks, grain).groupBy(grain, "userid", "adid").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > F.lit(threshold)).select("userid").distinct()


def merge_blacklist(current: DataFrame, offenders: DataFrame) -> DataFrame:
    """Distinct union of listed users and new offenders."""
    return current.select("userid").unionByName(offenders.select("userid")).distinct()


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the list."""
    return clicks.join(blacklist.select("userid").distinct(), "userid", "left_anti")
