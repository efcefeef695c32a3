"""Helpers that shape results for export to key-value stores and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den as an unrounded double; null when den is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(F.lit(100.0) * n.cast("double"), d.cast("double"))


def with_task_id(df, task_id: str | None = None):
    """Stamp every row of a run with one task id (a fresh UUID when none is given).

    The id is a literal, so all rows carry the same value, unlike ``uuid()``
    which differs per row.
    """
    import uuid
    return df.withColumn("task_id", F.lit(task_id or str(uuid.uuid4())))


def to_key_value(*fields: Column | str) -> Column:
    """Join fields with ``_`` into one export key.  Export only: names may
    themselves hold ``_``, so such keys are never split back for grouping."""
    return F.concat_ws("_", *[F.col(f) if isinstance(f, str) else f for f in fields])


def ranking_to_json(ranked: Column) -> Column:
    """Compact JSON object of key to count from an array of (rank, key, value) structs.

    The array is sorted by rank first, so the object's keys appear in rank
    order, e.g. ``{"17":150,"42":9}``.
    """
    ordered = F.array_sort(ranked)
    return F.to_json(F.map_from_entries(F.transform(ordered, lambda s: F.struct(s["key"], s["value"]))))
