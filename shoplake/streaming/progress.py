"""Progress tracking for the landing job: running totals and consumer group offsets."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from shoplake.functions.times import time_literal
from shoplake.operators.frames import union_by_name
from shoplake.operators.lag import PARTITION_KEY, get_latest_lag
from shoplake.session import checkpointed
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.store import BatchId, BatchTable
from shoplake.sources.tables import SCHEMAS, table_path


class LandingProgress:
    """Cumulative totals per partition and arrival date for the landing job in ``folder``, across all runs."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "topic string, partition_id bigint, land_date date,"
            " consumed bigint, batches bigint, committed_offset bigint, last_batch bigint"
        )
        self._table = BatchTable(spark, f"{folder}/progress", schema, _merge_progress)

    def add(
        self, batch_stats: DataFrame, written_topics: Collection[str], batch: BatchId
    ) -> None:
        """Record a batch idempotently. ``batch_stats`` provides its ``consumed`` and ``committed_offset``."""
        is_first_in_topic = (
            row_number().over(Window.partitionBy("topic").orderBy("partition_id")) == 1
        )
        batch_count = (is_first_in_topic & col("topic").isin(*written_topics)).cast(
            "bigint"
        )
        progress = batch_stats.withColumns(
            {"batches": batch_count, "last_batch": lit(batch.number).cast("bigint")}
        )
        self._table.add(_merge_progress(progress), batch)

    def read(self) -> DataFrame:
        """Return per-topic counts of messages ``consumed`` and of ``batches`` that wrote lines."""
        return (
            self._table.read()
            .groupBy("topic")
            .agg(*(F.sum(name).alias(name) for name in ("consumed", "batches")))
        )

    def commits(self) -> DataFrame:
        """Return each partition's ``committed_offset``: the highest landed offset plus one."""
        return (
            self._table.read()
            .groupBy(*PARTITION_KEY)
            .agg(F.max("committed_offset").alias("committed_offset"))
        )

    def last_batches(self) -> dict[date, int]:
        """Map each arrival date to the number of the last batch that contained messages for it."""
        return dict(
            self._table.read().groupBy("land_date").agg(F.max("last_batch")).collect()
        )


class OffsetLog:
    """Appends a consumer group's readings to the ``committed_offsets`` and ``end_offsets`` tables in ``data_dir``.

    ``fetch_end_offsets`` queries the broker for each partition's ``end_offset``. If omitted, only commits are
    recorded, which suits brokers whose own monitoring populates ``end_offsets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        group: str,
        fetch_end_offsets: Callable[[], DataFrame] | None = None,
    ):
        self._group = group
        self._partition_ends = fetch_end_offsets
        self._ends, self._commits = (
            AppendOnlyTable(
                spark,
                table_path(data_dir, name),
                SCHEMAS[name],
                f"{data_dir}/_writers/{group}/{name}",
            )
            for name in ("end_offsets", "committed_offsets")
        )

    def record(self, commits: DataFrame, batch: BatchId) -> None:
        """Append one offset reading per partition. The offset is null if the group has not consumed from it yet."""
        now = time_literal(datetime.now(UTC)).alias("ts")
        if self._partition_ends:
            end_offsets = checkpointed(self._partition_ends())
            self._ends.add(end_offsets.select(*PARTITION_KEY, now, "end_offset"), batch)
            commits = union_by_name(
                [commits, end_offsets.join(commits, list(PARTITION_KEY), "left_anti")]
            )
        group = lit(self._group).alias("consumer_group")
        self._commits.add(
            commits.select(group, *PARTITION_KEY, now, "committed_offset").hint(
                "rebalance"
            ),
            batch,
        )

    def lag(self) -> DataFrame:
        """Return the group's lag per partition, based on the latest offset readings."""
        return get_latest_lag(
            self._ends.read(),
            self._commits.read().filter(col("consumer_group") == self._group),
        )


def _merge_progress(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PARTITION_KEY, "land_date").agg(
        *(F.sum(name).alias(name) for name in ("consumed", "batches")),
        *(F.max(name).alias(name) for name in ("committed_offset", "last_batch")),
    )
