"""Validation, classification and filtering of user actions.

A *valid action* is a distinct row of the raw log (exact repeats count once)
whose ``action_time`` is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time.
Valid actions carry the parsed zone-less ``action_ts`` next to the 13 stored
columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions import nullif_sentinel, parse_strict_time, split_ids
from clickpath.schemas import ACTION_COLUMNS

CLICK, ORDER, PAY, NONE = "click", "order", "pay", "none"
# What ``action_kind`` looks at.
KIND_COLUMNS = ["click_category_id", "order_category_ids", "pay_category_ids"]

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}\Z")
_DATETIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\Z")


def valid_actions(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with a well-formed action time, plus ``action_ts``.

    The time is parsed once and malformed rows are dropped before the
    distinct, so they never reach the shuffle; the parsed time is a function
    of the stored text, so it does not change which rows are repeats.
    """
    return (raw.select(*ACTION_COLUMNS)
            .withColumn("action_ts", parse_strict_time("action_time"))
            .filter(F.col("action_ts").isNotNull())
            .distinct())


def valid_actions_by_day(raw: DataFrame, parts: int = 64) -> DataFrame:
    """Valid actions, without the text of their time, in at most ``parts`` places for each ``date``.

    The log travels once: repeats are found where the rows will be written from.  An hour of
    a session stays together, so what its actions have in common is sent and stored compressed.
    """
    times = raw.withColumn("action_ts", parse_strict_time("action_time")).filter(F.col("action_ts").isNotNull())
    part = F.pmod(F.xxhash64("session_id", F.substring("action_time", 1, 13)), F.lit(parts))
    return (times.select(*[c for c in ACTION_COLUMNS if c != "action_time"], "action_ts", part.alias("part"))
            .repartition("date", "part").distinct().drop("part"))


def session_actions(raw: DataFrame, *more: str) -> DataFrame:
    """Valid actions for analyses of sessions: session, day, time and page, and the columns ``more``.

    The log travels once, without the columns that nobody asked for, and each day of a
    session arrives in one place (``operators.sessions`` goes on from there).  Repeats are
    found there too: among the actions of one session, second and page, those alike in a
    64-bit hash of all other columns are one.
    """
    others = [c for c in ACTION_COLUMNS if c not in ("session_id", "page_id", "action_time")]
    # A null leaves a hash as it was, so where the nulls are is hashed as well.
    rest = F.xxhash64(*others, *[F.isnull(c) for c in others])
    times = raw.withColumn("action_ts", parse_strict_time("action_time")).filter(F.col("action_ts").isNotNull())
    narrow = times.select("session_id", F.to_date("action_ts").alias("day"), "action_ts", "page_id", *more, rest.alias("rest"))
    return narrow.repartition("session_id", "day").distinct().drop("rest")


def rejected_actions(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose action time is not a valid ``yyyy-MM-dd HH:mm:ss`` time."""
    return (raw.select(*ACTION_COLUMNS)
            .filter(parse_strict_time("action_time").isNull())
            .distinct())


def is_click() -> Column:
    """True if the click category is set (not null, not -1)."""
    return F.coalesce(F.col("click_category_id"), F.lit(-1)) != F.lit(-1)


def action_kind() -> Column:
    """Click if the click category is set (not null, not -1), else order if the
    order list is non-null (even empty), else pay likewise, else none."""
    return (F.when(is_click(), F.lit(CLICK))
            .when(F.col("order_category_ids").isNotNull(), F.lit(ORDER))
            .when(F.col("pay_category_ids").isNotNull(), F.lit(PAY))
            .otherwise(F.lit(NONE)))


def classify_actions(actions: DataFrame) -> DataFrame:
    """Adds ``action_kind`` ('click', 'order', 'pay' or 'none')."""
    return actions.withColumn("action_kind", action_kind())


def touched_categories() -> Column:
    """The category ids (text) an action touches, by its kind; repeats kept."""
    kind = action_kind()
    return (F.when(kind == CLICK, F.array(F.col("click_category_id").cast("string")))
            .when(kind == ORDER, split_ids("order_category_ids"))
            .when(kind == PAY, split_ids("pay_category_ids"))
            .otherwise(F.array().cast("array<string>")))


def touched_products() -> Column:
    """The product ids (text) an action touches: a click's product when set,
    or each item of the order or payment product list."""
    kind = action_kind()
    product = nullif_sentinel("click_product_id").cast("string")
    return (F.when(kind == CLICK, F.when(product.isNotNull(), F.array(product))
                   .otherwise(F.array().cast("array<string>")))
            .when(kind == ORDER, F.coalesce(split_ids("order_product_ids"), F.array().cast("array<string>")))
            .when(kind == PAY, F.coalesce(split_ids("pay_product_ids"), F.array().cast("array<string>")))
            .otherwise(F.array().cast("array<string>")))


def explode_categories(actions: DataFrame, keep: tuple[str, ...] = ("session_id", "action_time")) -> DataFrame:
    """One row per category an action touches, with its ``action_kind``."""
    return actions.select(*keep, action_kind().alias("action_kind"),
                          F.explode(touched_categories()).alias("category_id"))


def filter_clicks(actions: DataFrame) -> DataFrame:
    """Click actions, with the -1 product sentinel turned into null."""
    return (actions.filter(is_click())
            .withColumn("click_product_id", nullif_sentinel("click_product_id")))


def filter_pages(actions: DataFrame, pages) -> DataFrame:
    """Actions on the listed pages (a comma list or a sequence of ids)."""
    return actions.filter(F.col("page_id").isin(parse_page_list(pages)))


def parse_page_list(pages) -> list[int]:
    """A page list as ints: comma text with items trimmed and empties dropped."""
    if isinstance(pages, str):
        items = [p.strip() for p in pages.split(",")]
        return [int(p) for p in items if p]
    return [int(p) for p in pages]


# ---------------------------------------------------------------- time bounds

def resolve_bounds(start: str | None, end: str | None, whole_end_day: bool = True):
    """Turn optional text bounds into (low, high, high_inclusive) time texts.

    A null or blank bound means no bound.  A date-only start begins at
    00:00:00.  A date-only end covers its whole day (``high`` is the next
    midnight, exclusive); with ``whole_end_day=False`` it stops before the
    end day's midnight instead.  A date-time end is inclusive.
    """
    import datetime as dt

    def clean(v):
        return v.strip() if isinstance(v, str) and v.strip() else None

    start, end = clean(start), clean(end)
    low = high = None
    inclusive = False
    if start is not None:
        if _DATE_RE.match(start):
            dt.date.fromisoformat(start)
            low = f"{start} 00:00:00"
        elif _DATETIME_RE.match(start):
            dt.datetime.strptime(start, "%Y-%m-%d %H:%M:%S")
            low = start
        else:
            raise ValueError(f"start bound is neither a date nor a date-time: {start!r}")
    if end is not None:
        if _DATE_RE.match(end):
            day = dt.date.fromisoformat(end)
            if whole_end_day:
                day = day + dt.timedelta(days=1)
            high = f"{day.isoformat()} 00:00:00"
        elif _DATETIME_RE.match(end):
            dt.datetime.strptime(end, "%Y-%m-%d %H:%M:%S")
            high, inclusive = end, True
        else:
            raise ValueError(f"end bound is neither a date nor a date-time: {end!r}")
    return low, high, inclusive


def filter_time_range(actions: DataFrame, start: str | None = None, end: str | None = None,
                      whole_end_day: bool = True) -> DataFrame:
    """Valid actions within optional inclusive bounds (see ``resolve_bounds``).

    A valid ``action_time`` sorts as text just as it does in time, so bounds test
    the stored text and reach the Parquet scan; rows of the cleaned log have only
    the parsed time.  The stored ``date`` text is written by the logger and can
    disagree with the time, so it is not used to prune.
    """
    low, high, inclusive = resolve_bounds(start, end, whole_end_day)
    stored = "action_time" in actions.columns
    time = F.col("action_time" if stored else "action_ts")
    bound = lambda text: F.lit(text) if stored else F.lit(text).cast("timestamp_ntz")
    if low is not None:
        actions = actions.filter(time >= bound(low))
    if high is not None:
        actions = actions.filter(time <= bound(high) if inclusive else time < bound(high))
    return actions
