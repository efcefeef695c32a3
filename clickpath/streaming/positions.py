"""Which records of a feed have been handled.

A feed delivers some records twice.  Within a feed partition, offsets follow each other, so
what has been handled is a few ranges of them, however long the feed runs; a new
range opens only where a record is missing or late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.operators.clicks import FEED_KEYS

RANGES = "src_partition int, first long, last long"


def offset_ranges(records: DataFrame, block: int = 1 << 20) -> DataFrame:
    """The ranges of consecutive offsets in each feed partition, as src_partition, first and last.

    Offsets are ordered in blocks, so that a large partition does not meet in one task.
    """
    offsets = records.select(*FEED_KEYS).distinct().withColumn("block", F.floor(F.col("src_offset") / block))
    place = F.row_number().over(Window.partitionBy("src_partition", "block").orderBy("src_offset"))
    return joined_ranges(offsets.withColumn("run", F.col("src_offset") - place).groupBy("src_partition", "block", "run").agg(
        F.min("src_offset").alias("first"), F.max("src_offset").alias("last")))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of one partition that touch or overlap, as one."""
    order = Window.partitionBy("src_partition").orderBy("first")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("long")
    return (ranges.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
            .groupBy("src_partition", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number"))


class OncePerRecord:
    """Hands every feed record to ``handle_batch`` once, in the batch that brings it first."""

    def __init__(self, spark: SparkSession, path: str, handle_batch: Callable[[DataFrame, int], None]):
        self.spark, self.path, self.handle_batch = spark, path, handle_batch

    def ranges(self, epoch: int) -> DataFrame:
        """What had been handled when batch ``epoch`` was done."""
        return self.spark.read.schema(RANGES).parquet(f"{self.path}/{epoch}")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        known = self.ranges(epoch - 1) if epoch else self.spark.createDataFrame([], RANGES)
        seen = (F.col("b.src_partition") == F.col("k.src_partition")) & F.col("b.src_offset").between(F.col("k.first"), F.col("k.last"))
        new = batch.dropDuplicates(FEED_KEYS).alias("b").join(known.alias("k"), seen, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        self.handle_batch(new, epoch)
        joined_ranges(known.unionByName(offset_ranges(new))).write.mode("overwrite").parquet(f"{self.path}/{epoch}")
        new.unpersist()
