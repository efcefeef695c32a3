"""Streaming sources of the ad-click feed and the shared click pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.clicks import FEED_KEYS, parse_fields
from clickpath.schemas import AD_FEED


def read_feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream over Parquet files holding (line, arrival_ts,
    src_partition, src_offset); ``path`` is a folder or a pattern of files or folders."""
    reader = spark.readStream.schema(AD_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_feed_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                    starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """The feed as a Kafka subscription, shaped like the stored feed records."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .options(**(options or {}))
           .load())
    return raw.select(F.col("value").cast("string").alias("line"),
                      F.col("timestamp").alias("arrival_ts"),
                      F.col("partition").alias("src_partition"),
                      F.col("offset").alias("src_offset"))


def dedupe_records(feed: DataFrame) -> DataFrame:
    """Drop redelivered records (same partition and offset).

    There is no watermark, because it would also drop the records of a feed
    partition that lags behind the others.  The state keeps a position for each
    record, on disk in the RocksDB store.
    """
    return feed.dropDuplicates(FEED_KEYS)


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Records with ``reason`` (null for a valid click) and typed click fields."""
    from clickpath.functions import epoch_ms_to_ts, utc_day_of_ms
    parsed = parse_fields(feed)
    return parsed.withColumns({
        "click_ts": epoch_ms_to_ts(F.col("epoch_ms")),
        "day": utc_day_of_ms(F.col("epoch_ms")),
    })
