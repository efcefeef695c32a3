"""Parsing of the ad-click feed.

A feed record's ``line`` is ``<epoch ms> <area> <city> <userid> <adid>``
joined by single spaces.  After trailing white space is removed the line
must split on single spaces into at least five fields, the first five
non-empty and the first all digits; extra fields are ignored.  Fields are
kept as exact text.  Records delivered twice share (partition, offset) and
count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions import epoch_ms_to_ts, utc_day_of_ms
from clickpath.functions.times import MAX_EPOCH_MS
from clickpath.schemas import CLICK_COLUMNS

FEED_KEYS = ["src_partition", "src_offset"]
BATCH_MS = 5_000


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"\s+$", ""), " ", -1)


def _epoch_ms(digits: Column) -> Column:
    """The number, or null when it lies outside the range of timestamps."""
    ms = digits.try_cast("long")
    return F.when(ms <= MAX_EPOCH_MS, ms)


def reject_reason(line: Column) -> Column:
    """'fields' when fewer than five fields or an empty one among them,
    'timestamp' when the first is not all digits or no timestamp can hold it, else null."""
    parts = _fields(line)
    short = (F.size(parts) < 5) | F.exists(F.slice(parts, 1, 5), lambda f: f == F.lit(""))
    first = F.get(parts, 0)
    bad_ts = ~first.rlike(r"^\d+\z") | _epoch_ms(first).isNull()
    return F.when(line.isNull() | short, F.lit("fields")).when(bad_ts, F.lit("timestamp"))


def parse_fields(feed: DataFrame) -> DataFrame:
    """Adds ``reason`` and, for good lines, the typed click fields."""
    parts = _fields(F.col("line"))
    ms = F.when(F.get(parts, 0).rlike(r"^\d+\z"), _epoch_ms(F.get(parts, 0)))
    return feed.withColumns({
        "reason": reject_reason(F.col("line")),
        "epoch_ms": ms,
        "ms_text": F.get(parts, 0),
        "area": F.get(parts, 1),
        "city": F.get(parts, 2),
        "userid": F.get(parts, 3),
        "adid": F.get(parts, 4),
    })


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per feed position; a redelivered record is an exact copy."""
    return feed.dropDuplicates(FEED_KEYS)


def parse_ad_clicks(feed: DataFrame, keep_epoch: bool = False, strict: bool = False) -> DataFrame:
    """Valid clicks with ``click_ts`` (UTC instant) and ``day`` (UTC date).

    ``keep_epoch`` also keeps ``epoch_ms`` and the original digits ``ms_text``.
    With ``strict``, a line that is no click fails the job instead of being left out.
    """
    fails = F.raise_error(F.concat(F.lit("not a click: "), F.coalesce("line", F.lit("null")))).cast("boolean")
    is_click = F.col("reason").isNull()
    parsed = parse_fields(feed).filter(F.when(is_click, F.lit(True)).otherwise(fails) if strict else is_click)
    out = parsed.withColumns({
        "click_ts": epoch_ms_to_ts(F.col("epoch_ms")),
        "day": utc_day_of_ms(F.col("epoch_ms")),
    })
    cols = CLICK_COLUMNS + (["epoch_ms", "ms_text"] if keep_epoch else [])
    return out.select(*cols)


def ad_click_rejects(feed: DataFrame) -> DataFrame:
    """Records whose line fails the click format, with the reason."""
    return (parse_fields(feed).filter(F.col("reason").isNotNull())
            .select("src_partition", "src_offset", "arrival_ts", "line", "reason"))


def valid_clicks(feed: DataFrame, keep_epoch: bool = False) -> DataFrame:
    """Distinct feed records parsed into valid clicks."""
    return parse_ad_clicks(distinct_records(feed), keep_epoch)


def with_batch_id(clicks: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """The feed batch of a record: its arrival time in epoch ms, floored to ``batch_ms``."""
    return clicks.withColumn("batch_id", F.floor(F.unix_millis("arrival_ts") / F.lit(batch_ms)).cast("long"))


def with_period(clicks: DataFrame, grain: str) -> DataFrame:
    """Clicks with a column named ``grain``: their 'day', which they have, or the 'second' of the click."""
    if grain not in ("day", "second"):
        raise ValueError(f"grain must be 'day' or 'second', not {grain!r}")
    return clicks if grain == "day" else clicks.withColumn("second", F.date_trunc("second", "click_ts"))


def to_feed_lines(clicks: DataFrame) -> DataFrame:
    """Clicks back in feed form: epoch digits, area, city, userid, adid joined by single spaces."""
    digits = F.col("ms_text") if "ms_text" in clicks.columns else F.col("epoch_ms").cast("string")
    return clicks.select(F.concat_ws(" ", digits, "area", "city", "userid", "adid").alias("line"))
