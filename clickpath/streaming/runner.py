"""Starting and running streaming queries."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(df: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
                 interval: str | None = "5 seconds", available_now: bool = False,
                 output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Run ``handle_batch(batch_df, batch_id)`` on every micro-batch.

    ``interval`` is the processing-time trigger of a live job;
    ``available_now`` instead processes what is there and stops.
    """
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle_batch))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_until_done(df: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append") -> None:
    """Process everything available, then stop; resumes from ``checkpoint`` if it exists."""
    query = start_stream(df, handle_batch, checkpoint, available_now=True, output_mode=output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
