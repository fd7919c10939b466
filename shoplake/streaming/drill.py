"""A recovery drill that injects a worst-case failure to verify that the landing job recovers on your storage."""

from __future__ import annotations

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.broker import FileBroker
from shoplake.sources.storage import StoragePath
from shoplake.sources.store import BatchId
from shoplake.streaming.landing import BACKFILL_BATCH_SIZE, Landing

# One batch that completes, one that fails and one that is still unread at the failure.
_NUM_BATCHES = 3


class _FailingLandingJob(Landing):
    """Fails after writing a given batch to the lake, before Spark can commit it to the checkpoint."""

    def __init__(self, spark: SparkSession, root: str, state: str, fail_at: int):
        super().__init__(spark, root, state, BACKFILL_BATCH_SIZE)
        self._fail_at = fail_at
        self.failed = False

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        super().apply(batch_df, batch_id)
        if batch_id.number == self._fail_at:
            self.failed = True
            raise RuntimeError("Planned failure of the recovery drill.")


def run_recovery_drill(messages_df: DataFrame, work_dir: str) -> str:
    """Land ``messages_df`` in three runs: a failing run, a recovery run and a no-op run.

    ``work_dir`` must be new. Returns the lake root, whose contents should match those of a failure-free run.
    """
    spark = messages_df.sparkSession
    topics_dir, lake_root, state_dir = (
        f"{work_dir}/{name}" for name in ("topics", "lake", "state")
    )
    messages_df.write.option(
        "maxRecordsPerFile", math.ceil(messages_df.count() / _NUM_BATCHES)
    ).parquet(topics_dir)
    num_files = len(StoragePath(spark, topics_dir).children())
    stream_df = FileBroker(
        topics_dir, files_per_batch=max(1, (num_files - 1) // (_NUM_BATCHES - 1))
    ).subscribe(spark)

    failing_job = _FailingLandingJob(
        spark, lake_root, state_dir, fail_at=1 if num_files >= _NUM_BATCHES else 0
    )
    try:
        failing_job.drain(stream_df)
    except StreamingQueryException:
        if not failing_job.failed:
            raise
    Landing(spark, lake_root, state_dir, BACKFILL_BATCH_SIZE).drain(stream_df)
    Landing(spark, lake_root, state_dir, BACKFILL_BATCH_SIZE).drain(stream_df)
    return lake_root
