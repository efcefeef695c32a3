"""Keyed state of a live job, kept by day.

A batch writes only its changes.  Every few batches, the days that changed since are
merged into new files, and a list of versions points to the current files of every day.
The list's place follows from the batch number, so a batch finds its state without
listing what all batches before it wrote, and reads only the days that it asks for.
A replayed batch writes the same files again.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 20


def summed(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    """Merges counters: a key's value is the sum of its changes."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).cast("long").alias(value), F.max("epoch").alias("epoch"))


def replaced(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    """Merges fields: a key's value is the one that its latest batch wrote."""
    return lambda rows: rows.groupBy(*keys).agg(F.max_by(value, "epoch").alias(value), F.max("epoch").alias("epoch"))


class DayStore:
    """Rows with a ``day`` and keys; ``merge`` turns the rows of several batches into one row for each key.

    Batches are numbered from 0 without gaps, as Structured Streaming numbers them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.merge, self.merge_every = spark, path, merge, merge_every
        self.schema = f"{schema}, epoch long"

    def write(self, changes: DataFrame, epoch: int, closed_before: datetime.date | None = None) -> None:
        """Keep a batch's changes.  Days before ``closed_before`` are final, and leave the state when it is next merged."""
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/epoch={int(epoch)}")
        if (int(epoch) + 1) % self.merge_every == 0:
            self._merge_days(int(epoch), closed_before)

    def changes(self) -> DataFrame:
        """What every batch wrote, with its ``epoch``."""
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/changes")
        except AnalysisException:  # nothing was ever written
            return self.spark.createDataFrame([], self.schema)

    def state(self, days: Iterable[datetime.date] | None = None, before: int | None = None, closed: bool = False) -> DataFrame:
        """One row per key as of batch ``before``, or of now, for the given days or all that are open (with ``closed``, also the others)."""
        if before is None:
            before = (self.changes().agg(F.max("epoch")).first()[0] or 0) + 1
        return self._state(None if days is None else set(days), before // self.merge_every * self.merge_every - 1, before, closed).drop("epoch")

    def _versions(self, through: int) -> dict[datetime.date, tuple[int, bool]]:
        """The batch that last merged each day, and whether the day is closed: a row for each day on the calendar."""
        if through < 0:
            return {}
        rows = self.spark.read.schema("day date, through long, closed boolean").parquet(f"{self.path}/versions/{through}").collect()
        return {r["day"]: (r["through"], r["closed"]) for r in rows}

    def _read(self, folder: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        names = [field.split()[0] for field in self.schema.split(", ")]
        base = f"{self.path}/{folder}"
        return self.spark.read.schema(self.schema).option("basePath", base).parquet(*[f"{base}/{p}" for p in paths]).select(names)

    def _state(self, days: set | None, through: int, before: int, closed: bool) -> DataFrame:
        old = self._read("merged", [f"through={t}/day={day}" for day, (t, is_closed) in self._versions(through).items()
                                    if (days is None or day in days) and (closed or not is_closed)])
        new = self._read("changes", [f"epoch={e}" for e in range(through + 1, before)])
        return self.merge(old.unionByName(new if days is None else new.where(F.col("day").isin(list(days)))))

    def _merge_days(self, epoch: int, closed_before: datetime.date | None) -> None:
        last = epoch - self.merge_every
        changed = self._read("changes", [f"epoch={e}" for e in range(last + 1, epoch + 1)]).select("day").distinct().collect()
        days = {r["day"] for r in changed}
        merged = self._state(days, last, epoch + 1, closed=True).hint("rebalance", F.col("day"))
        merged.write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/merged/through={epoch}")
        versions = self._versions(last) | {day: (epoch, False) for day in days}
        rows = [(day, t, is_closed or (closed_before is not None and day < closed_before)) for day, (t, is_closed) in versions.items()]
        self.spark.createDataFrame(rows, "day date, through long, closed boolean").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/{epoch}")


def days_of(rows: DataFrame) -> list[datetime.date]:
    """The distinct days of a batch: today and those of late records."""
    return [r["day"] for r in rows.select("day").distinct().collect()]
