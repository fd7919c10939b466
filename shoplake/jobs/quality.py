"""Data quality jobs: the hourly quality gate, history backfill, and quarantine of invalid rows."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import compress

from pyspark.sql import DataFrame

from shoplake.functions.times import (
    ARRIVAL_COLUMNS,
    arrival_day,
    arrival_hour,
    to_naive_utc,
)
from shoplake.operators.expectations import Suite, standard_suites
from shoplake.operators.frames import union_by_name
from shoplake.operators.quality import (
    summarize_suite_by_hour,
    summarize_suite,
    with_failure_reasons,
)
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake
from shoplake.sources.outputs import replace_partitions
from shoplake.sources.storage import StoragePath

log = logging.getLogger(__name__)

Summary = dict[str, object]


class QualityFailure(Exception):
    """Raised when any suite has a failed expectation. ``summaries`` holds the run's saved summaries."""

    def __init__(self, summaries: list[Summary]):
        failed = (
            f"{item['suite']} ({item['failed']} of {item['evaluated']})"
            for item in summaries
            if item["failed"]
        )
        super().__init__(f"Failed expectations: {', '.join(failed)}.")
        self.summaries = summaries


def check_lake(
    lake: Lake,
    run_times: Iterable[datetime],
    results_path: str,
    suites: Sequence[Suite] | None = None,
) -> list[Summary]:
    """For each run time, validate that day's rows through the end of that hour, and save the summaries.

    Each summary is written to ``<results_path>/<suite>/<yyyyMMddTHHmmss>.json``, overwriting any earlier attempt.
    Tables with no matching rows are skipped. An error in one suite is raised after the others have finished.
    """
    suites_by_name = {
        suite.name: suite for suite in suites or standard_suites().values()
    }
    results_dir = StoragePath(lake.spark, results_path)

    def run_suite(run: tuple[datetime, str]) -> Summary | None:
        run_time, suite = run[0], suites_by_name[run[1]]
        intraday_df = lake.as_stored(suite.table, run_time.date(), run_time.hour)
        row = summarize_suite(intraday_df, suite, run_time).first()
        if row is None:
            log.info("Skipped %s at %s: no rows.", suite.name, run_time)
            return None
        summary = row.asDict()
        for expectation in compress(suite.expectations, summary.pop("failures")):
            log.warning(
                "%s at %s fails %s on %s.",
                suite.name,
                run_time,
                expectation.kind,
                expectation.column,
            )
        (results_dir / suite.name).put_line(
            f"{run_time:%Y%m%dT%H%M%S}.json", json.dumps(summary)
        )
        return summary

    runs = [
        (to_naive_utc(run_time), name)
        for run_time in run_times
        for name in suites_by_name
    ]
    return [
        summary
        for summary in run_concurrently(lake.spark, run_suite, runs).values()
        if summary
    ]


def run_quality_gate(
    lake: Lake,
    run_time: datetime,
    results_path: str,
    suites: Sequence[Suite] | None = None,
) -> list[Summary]:
    """Run the hourly ``check_lake`` for one UTC run time, and raise ``QualityFailure`` if any suite fails."""
    summaries = check_lake(lake, [run_time], results_path, suites)
    if not all(item["success"] for item in summaries):
        raise QualityFailure(summaries)
    return summaries


def backfill_history(
    lake: Lake, path: str, suites: Sequence[Suite] | None = None
) -> DataFrame:
    """Write and return quality gate summaries for every hour in the lake, using one scan per table.

    The output is JSON Lines partitioned by suite. A rerun overwrites the partitions it writes to.
    """
    suites = suites or list(standard_suites().values())
    history_df = union_by_name(
        summarize_suite_by_hour(lake.as_stored(suite.table), suite) for suite in suites
    )
    history_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "suite"
    ).json(path, "overwrite")
    StoragePath(lake.spark, path).make_folder()
    return (
        lake.spark.read.schema(history_df.schema).json(path).select(*history_df.columns)
    )


def quarantine(
    df: DataFrame, suite: Suite, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lake rows to a clean table, and invalid rows with their ``reasons`` to a quarantine table.

    Both are partitioned by ``land_date``. Every day present in ``df`` is overwritten in both tables, so pass
    complete days. Returns the clean table and the quarantine table.
    """
    checked_df = with_failure_reasons(df, suite).withColumns(
        {"landed_hour": arrival_hour(), "land_date": arrival_day()}
    )
    columns = [*df.drop(*ARRIVAL_COLUMNS).columns, "landed_hour"]
    valid_df = checked_df.filter("reasons = ''").select(*columns, "land_date")
    invalid_df = checked_df.filter("reasons != ''").select(
        *columns, "reasons", "land_date"
    )
    # The lake is already partitioned by arrival, so valid rows need no shuffle. Rebalance only the few invalid rows.
    dfs_by_path = {
        clean_path: valid_df,
        quarantine_path: invalid_df.hint("rebalance", "land_date"),
    }

    def write_output(path: str) -> DataFrame:
        return replace_partitions(
            dfs_by_path[path], path, "land_date", covered=checked_df
        )

    written_dfs = run_concurrently(df.sparkSession, write_output, dfs_by_path)
    return written_dfs[clean_path], written_dfs[quarantine_path]
