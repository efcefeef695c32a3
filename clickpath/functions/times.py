"""Strict time parsing and epoch-millisecond arithmetic.

Action times are zone-less wall-clock text and become ``TIMESTAMP_NTZ``;
ad-click times are UTC epoch milliseconds.  None of the helpers depends on
the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of an action time: yyyy-MM-dd HH:mm:ss.
DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY_MS = 86_400_000


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_strict_time(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, as TIMESTAMP_NTZ.

    Anything else (a ``T`` separator, slashes, missing seconds, a fraction,
    an impossible date such as February 30, empty text) gives null.
    """
    c = _c(col)

    # The pattern fixes every field's position, so plain substrings suffice.
    def part(pos, length):
        return F.substring(c, pos, length).try_cast("int")

    return F.when(
        c.rlike(DATETIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def parse_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real date, as a DATE; else null."""
    c = _c(col)

    def part(pos, length):
        return F.substring(c, pos, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(DATE_PATTERN), F.to_date(ts))


def date_only(col: Column | str) -> Column:
    """True when a bound is a bare date rather than a date-time."""
    return _c(col).rlike(DATE_PATTERN)


def parse_bound(col: Column | str) -> Column:
    """A time bound (date or date-time text) as TIMESTAMP_NTZ at its start; null if malformed."""
    c = _c(col)
    return F.coalesce(parse_strict_time(c), parse_date(c).cast("timestamp_ntz"))


def ntz_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _c(col))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end`` (zone-less or instant timestamps)."""
    return F.timestamp_diff("MILLISECOND", _c(start), _c(end))


# The largest epoch-millisecond value whose microseconds fit a timestamp.
MAX_EPOCH_MS = (2**63 - 1) // 1000


def epoch_ms_to_ts(col: Column | str) -> Column:
    """UTC epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(_c(col))


def floor_ms(col: Column | str, width_ms: int) -> Column:
    """Floor epoch milliseconds to a multiple of ``width_ms`` (buckets aligned to the epoch)."""
    c = _c(col)
    return c - F.pmod(c, F.lit(width_ms))


def utc_day_of_ms(col: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_c(col) / F.lit(_DAY_MS)).cast("int"))


def mmss_label(col: Column | str) -> Column:
    """``mm:ss`` of an epoch-millisecond instant in UTC, used as a display label."""
    c = _c(col)
    minutes = F.floor(F.pmod(c, F.lit(3_600_000)) / F.lit(60_000)).cast("int")
    seconds = F.floor(F.pmod(c, F.lit(60_000)) / F.lit(1_000)).cast("int")
    return F.concat(F.lpad(minutes.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(seconds.cast("string"), 2, "0"))
