"""Orders that wait for their payment, from the till's feed of order events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schemas import ORDER_EVENTS
from clickpath.session import scratch_path
from clickpath.sinks.day_store import DayStore
from clickpath.sources import table_path
from clickpath.streaming.runner import run_until_done, start_stream

EVENT_COLUMNS = [f.name for f in ORDER_EVENTS.fields]
EVENT_SCHEMA = "day date, order_id long, user_id long, event string, event_ts timestamp, amount_cents long"


def unpaid_orders(events: DataFrame, wait: str = "30 minutes") -> DataFrame:
    """Orders neither cancelled nor fully paid by their deadline, ``wait`` after they were placed.

    ``events`` are distinct.  They count by their own time, so a payment that
    arrives late still settles its order, and one that stands before its order does
    too.  Deadlines after the latest event have not come yet.
    """
    kind = F.lower(F.btrim("event", F.lit(" \t\n\x0b\x0c\r")))
    typed = events.select("order_id", "user_id", "event_ts", kind.alias("kind"), F.coalesce("amount_cents", F.lit(0)).alias("cents"))
    first = F.min(F.struct("event_ts", (-F.col("cents")).alias("owed"), "user_id"))
    placed = (typed.filter("kind = 'placed'").groupBy("order_id").agg(first.alias("first"))
              .select("order_id", F.col("first.user_id").alias("user_id"), F.col("first.event_ts").alias("placed_at"),
                      (-F.col("first.owed")).alias("amount_cents"), (F.col("first.event_ts") + F.expr(f"INTERVAL {wait}")).alias("deadline"))
              .filter(F.col("deadline") <= events.agg(F.max("event_ts")).scalar()))
    settling = typed.filter("kind IN ('paid', 'cancelled')").select("order_id", "event_ts", "kind", "cents")
    in_time = F.col("event_ts") <= F.col("deadline")
    order = ["order_id", "user_id", "placed_at", "amount_cents"]
    return (placed.join(settling, "order_id", "left").groupBy(*order)
            .agg(F.coalesce(F.sum(F.when(in_time & (F.col("kind") == "paid"), F.col("cents"))), F.lit(0)).alias("paid_cents"),
                 F.count_if(in_time & (F.col("kind") == "cancelled")).alias("cancelled"))
            .filter("cancelled = 0 AND paid_cents < amount_cents").drop("cancelled"))


def _once(rows: DataFrame) -> DataFrame:
    """Merges events: those that were delivered again count once."""
    return rows.groupBy("day", *EVENT_COLUMNS).agg(F.max("epoch").alias("epoch"))


class OrderEventSink:
    """Keeps the order events of every micro-batch by day; ``unpaid`` lists who must be reminded now."""

    def __init__(self, spark: SparkSession, root: str, wait: str = "30 minutes"):
        self.wait, self.events = wait, DayStore(spark, os.path.join(root, "order_events"), EVENT_SCHEMA, _once)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.events.write(batch.select(F.to_date("event_ts").alias("day"), *EVENT_COLUMNS).distinct(), epoch)

    def unpaid(self) -> DataFrame:
        return unpaid_orders(self.events.state(), self.wait)


def run_order_events(spark: SparkSession, path: str, root: str, checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int = 1000, wait: str = "30 minutes") -> OrderEventSink:
    """Take in the order events that arrive as Parquet files under ``path`` (a folder or a pattern)."""
    stream = spark.readStream.schema(ORDER_EVENTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    sink = OrderEventSink(spark, root, wait)
    (run_until_done if available_now else start_stream)(stream, sink, checkpoint)
    return sink


def unpaid_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """The unpaid orders once all stored events have been streamed in."""
    root = scratch_path(spark, "unpaid_orders")
    # A stream takes a folder or a pattern, not a file; this pattern fits the table in either form.
    return run_order_events(spark, table_path(base, "order_event")[:-1] + "[t]", root, os.path.join(root, "_checkpoint")).unpaid()
