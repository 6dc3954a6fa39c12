"""The station job as a stream: one keep-last upsert per micro-batch.

A single streaming query applies its micro-batches one after another, which
gives the table a single writer. Each batch runs the batch ingest job on its
documents; replaying a batch after a failure re-applies the same documents,
which changes nothing, so a restart from the checkpoint applies every
document exactly once in effect. No document is dropped for lateness: the
job has no watermark and a reading goes to its snapshot's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluice.plans import stations


def start_station_stream(payloads: DataFrame, table_path: str, table: str, checkpoint_dir: str, work_dir: str,
                         available_now: bool = False, interval: str = "10 minutes",
                         files_per_day: int | None = None) -> StreamingQuery:
    """Start the stream over ``payloads`` (a streaming frame of landed documents).

    Rejected documents of batch n are written under ``<work_dir>/batch=n``.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stations.ingest_payloads(spark, batch, table_path, table, f"{work_dir}/batch={batch_id}", files_per_day)

    writer = payloads.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.queryName(f"station_status_{table.replace('.', '_')}").start()
