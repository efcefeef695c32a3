"""Rankings: global top-k and top-n per group, with ties broken by explicit keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a map-side top-k (TakeOrderedAndProject),
    so only k rows per task travel; the rank is then numbered over those k.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n; ties are cut, not shared.

    The ``row_number() <= n`` filter plans as WindowGroupLimit, applied before
    the shuffle as well as after, so a group with many rows sends at most n
    rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= F.lit(n))


def count_by_key(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Count of rows per key, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
