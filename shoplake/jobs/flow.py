"""End-to-end pipeline from raw events to the daily sales report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shoplake.jobs.exports import REPORTS, Export, export
from shoplake.jobs.quality import check_lake
from shoplake.sources.broker import FileBroker
from shoplake.sources.catalog import CatalogLake
from shoplake.sources.storage import StoragePath
from shoplake.streaming.landing import BACKFILL_BATCH_SIZE, Landing
from shoplake.streaming.publishing import PublishingJob

_REPORT = "order_volume_daily"
_LAST_HOUR = time(23)
# Marker file holding the ID of the last landed batch whose arrival days have all been quality-checked.
_CHECKED_BATCH_MARKER = "_checked_batch"


class IngestPipeline:
    """Runs the publishing and landing jobs in sequence. Topics and job state are stored under ``folder``."""

    def __init__(self, spark: SparkSession, lake_root: str, folder: str):
        self._broker = FileBroker(f"{folder}/topics")
        self.publishing = PublishingJob(spark, self._broker, f"{folder}/publishing")
        self.landing = Landing(
            spark, lake_root, f"{folder}/landing", BACKFILL_BATCH_SIZE
        )

    def drain(self, raw_events: DataFrame) -> Self:
        """Ingest all pending events from the ``raw_events`` stream into the lake."""
        self.publishing.drain(raw_events)
        self.landing.drain(self._broker.subscribe(raw_events.sparkSession))
        return self

    def totals(self) -> DataFrame:
        """Return produced and failed counts by topic and event type, with per-topic consumed and batch counts."""
        landed_counts = self.landing.progress.read().toDF(
            "topic", "topic_consumed", "topic_batches"
        )
        return (
            self.publishing.counts.read().join(landed_counts, "topic", "left").fillna(0)
        )


def run_flow(
    raw_events: DataFrame,
    lake: CatalogLake,
    folder: str,
    run_date: date,
    check_days: Sequence[date] | None = None,
) -> Export:
    """Publish the ``raw_events`` stream, land it in ``lake``, run quality checks, and export the sales report.

    Topics, checkpoints, quality summaries and exports are stored under ``folder``. Rerunning with the same folder
    processes only new events. Quality suites run for ``check_days``, which defaults to the arrival days with new
    records since their last check. Suite failures are recorded but do not block the export.
    """
    progress = (
        IngestPipeline(lake.spark, lake.root, folder).drain(raw_events).landing.progress
    )
    lake.register()
    state = StoragePath(lake.spark, folder)
    last_checked = (
        int((state / _CHECKED_BATCH_MARKER).first_line())
        if (state / _CHECKED_BATCH_MARKER).exists()
        else -1
    )
    unchecked_batches = {
        day: batch_id
        for day, batch_id in progress.last_batches().items()
        if batch_id > last_checked
    }
    days = sorted(unchecked_batches) if check_days is None else check_days
    check_lake(
        lake, [datetime.combine(day, _LAST_HOUR) for day in days], f"{folder}/quality"
    )
    if unchecked_batches.keys() <= set(days):
        state.put_line(
            _CHECKED_BATCH_MARKER,
            str(max(unchecked_batches.values(), default=last_checked)),
        )
    return export(REPORTS[_REPORT](lake), _REPORT, f"{folder}/exports", run_date)
