"""Small DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.session import scratch_path
from clickpath.sources.tables import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    This cuts lineage with files that outlive any executor, runs the plan above
    it once, and gives the planner the true size for its join choices.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """What runs inside sends rows to Python in batches of at most ``rows``: whole texts take much room on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``groups``, an aggregate by the same whole-number ``keys``.

    A join straight on the keys would reuse the aggregate's partitioning, and
    adaptive execution cannot split a key that very many rows share in it.  With
    their bits turned over, the keys get an exchange of their own, which it can split.
    """
    turned = {f"{k}_turned": F.bitwise_not(F.col(k)) for k in keys}
    return rows.withColumns(turned).join(groups.withColumns(turned).drop(*keys), list(turned), how).drop(*turned)


def fold(id_col: str, modulus: int):
    """The remainder of crc32 over the id's decimal text, which deals rows to folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, so that a worker holds few texts and results at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


_HELD: dict = {}


def held(key: Hashable, build: Callable):
    """What ``build`` makes, kept in this Python worker for later tasks that ask for the same key.

    A worker serves many operators in turn and holds one such object at a time.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = build()
    return _HELD[key]


def free_held() -> None:
    """Give back what an earlier operator keeps in this worker; for tasks that need the memory themselves."""
    _HELD.clear()
