"""Continuous ingest of landed feed files.

The source delivers every file whole within one micro-batch, so each batch is
validated with the batch ingest operators: files holding a malformed line go
to the quarantine with all their lines, accepted lines are appended to the
typed reports table.  Both writes replace the batch's own folder, so a batch
replayed after a restart is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadwatch.operators import feed
from roadwatch.streaming.runner import run_each_batch


def ingest_stream(lines: DataFrame, reports_path: str, quarantine_path: str, checkpoint_path: str) -> None:
    """Run the feed-line stream to the end of its input, writing accepted reports and quarantined files."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected = feed.rejected_files(batch).persist()
        feed.quarantined_lines(batch, rejected).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}")
        feed.accepted_reports(batch, rejected).write.mode("overwrite").parquet(
            f"{reports_path}/batch_id={batch_id}")
        rejected.unpersist()
        batch.unpersist()

    run_each_batch(lines, ingest, checkpoint_path, mode="append")
