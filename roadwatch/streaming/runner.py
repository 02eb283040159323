"""Run a streaming query to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, sink_path: str, checkpoint_path: str, mode: str = "append",
                  fmt: str = "parquet", options: dict | None = None) -> None:
    """Process everything available, then stop; the file sink and checkpoint make it exactly once.

    Re-running with the same checkpoint resumes after the last committed
    micro-batch, so a stopped or failed run neither loses nor repeats rows.
    """
    writer = (stream.writeStream.format(fmt).outputMode(mode)
              .option("checkpointLocation", checkpoint_path).trigger(availableNow=True))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    query = writer.start(sink_path)
    query.awaitTermination()


def run_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_path: str,
                   mode: str = "update") -> None:
    """Process everything available with ``handler(batch_df, batch_id)`` per micro-batch, then stop.

    The handler must be idempotent per batch id: after a restart the last
    uncommitted batch is delivered again with the same id.
    """
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_path)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()
