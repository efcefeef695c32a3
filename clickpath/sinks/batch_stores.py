"""Stores written once per micro-batch and safe to replay.

Each store is a Parquet folder partitioned by ``epoch`` (the streaming
batch id).  A batch overwrites only its own partition, so a replayed batch
replaces what its first attempt wrote; readers of batch ``e`` look only at
partitions before ``e``.  This gives the counter (increment), keyed
(replace value) and set (add member) semantics of a key-value store on
plain files in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "epoch"


class _EpochStore:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _write(self, df: DataFrame, epoch: int) -> None:
        # The batch's own folder is written even without rows, so an empty replay leaves nothing of the first attempt.
        df.write.mode("overwrite").parquet(f"{self.path}/{EPOCH}={int(epoch)}")

    def _read(self, before: int | None = None) -> DataFrame:
        try:
            df = self.spark.read.schema(f"{self.schema}, {EPOCH} long").parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{self.schema}, {EPOCH} long")
        return df if before is None else df.filter(F.col(EPOCH) < F.lit(int(before)))


class BatchDeltas(_EpochStore):
    """Counter store: each batch writes its increments; totals are sums.

    With ``compact_every`` set, ``maybe_compact`` writes the totals of all
    batches through a batch to a snapshot every that many batches, and
    ``totals`` reads the latest snapshot before the asked batch plus the
    increments after it, so the cost of a read stops growing with history.
    A snapshot is a pure function of the increments it covers, so a replayed
    batch rewrites it identically.  Increments are kept; readers only skip them.
    """

    THROUGH = "through"

    def __init__(self, spark: SparkSession, path: str, schema: str, compact_every: int | None = None):
        super().__init__(spark, path, schema)
        self.compact_every = compact_every
        self.snapshot_path = path.rstrip("/") + "__totals"

    def write(self, increments: DataFrame, epoch: int) -> None:
        self._write(increments, epoch)

    def increments(self, before: int | None = None) -> DataFrame:
        return self._read(before)

    def _snapshot(self, keys: list[str], value: str, before: int | None):
        """(snapshot totals, epoch they run through), or (None, None) when there is none."""
        try:
            snaps = self.spark.read.schema(self._typed(keys, value) + f", {self.THROUGH} long") \
                .parquet(self.snapshot_path)
        except AnalysisException:
            return None, None
        if before is not None:
            snaps = snaps.filter(F.col(self.THROUGH) < F.lit(int(before)))
        through = snaps.agg(F.max(self.THROUGH)).first()[0]
        if through is None:
            return None, None
        return snaps.filter(F.col(self.THROUGH) == F.lit(through)).drop(self.THROUGH), through

    def _typed(self, keys: list[str], value: str) -> str:
        fields = dict(part.strip().split(" ", 1) for part in self.schema.split(","))
        return ", ".join(f"{c} {fields[c]}" for c in [*keys, value])

    def totals(self, keys: list[str], value: str, before: int | None = None, how: str = "sum") -> DataFrame:
        agg = F.sum if how == "sum" else F.max
        recent = self._read(before)
        parts = recent.select(*keys, value)
        if self.compact_every:
            snap, through = self._snapshot(keys, value, before)
            if snap is not None:
                parts = recent.filter(F.col(EPOCH) > F.lit(through)).select(*keys, value).unionByName(snap)
        return parts.groupBy(*keys).agg(agg(value).cast("long").alias(value))

    def maybe_compact(self, keys: list[str], value: str, epoch: int, how: str = "sum") -> None:
        """After batch ``epoch``, snapshot the totals through it every ``compact_every`` batches."""
        if not self.compact_every or (int(epoch) + 1) % self.compact_every:
            return
        totals = self.totals(keys, value, before=int(epoch) + 1, how=how)
        (totals.withColumn(self.THROUGH, F.lit(int(epoch)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.THROUGH).parquet(self.snapshot_path))


class KeyedSnapshots(_EpochStore):
    """Keyed store: each batch writes the new values of the keys it changed;
    the current value of a key is the one from its latest batch."""

    def write(self, updates: DataFrame, epoch: int) -> None:
        self._write(updates, epoch)

    def current(self, keys: list[str], before: int | None = None) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.desc(EPOCH))
        return (self._read(before).withColumn("_r", F.row_number().over(w))
                .filter(F.col("_r") == 1).drop("_r", EPOCH))


class MemberSet(_EpochStore):
    """Set store: each batch adds the members not stored by earlier batches."""

    def add(self, members: DataFrame, key: str, epoch: int) -> None:
        existing = self._read(before=epoch).select(key)
        self._write(members.join(existing, key, "left_anti").distinct(), epoch)

    def members(self, before: int | None = None) -> DataFrame:
        return self._read(before).drop(EPOCH)
