"""Land each message in the lake as one unmodified line, partitioned by topic and arrival hour."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from shoplake.events import TOPICS
from shoplake.functions.times import time_literal
from shoplake.operators.lag import PARTITION_KEY
from shoplake.session import cached, run_concurrently, ship_library
from shoplake.sources.lake import file_name_prefix, hour_partition_path
from shoplake.sources.staging import commit_batch_once
from shoplake.sources.storage import StoragePath
from shoplake.sources.store import BatchId
from shoplake.streaming.job import StreamJob
from shoplake.streaming.progress import LandingProgress, OffsetLog

log = logging.getLogger(__name__)

BATCH_SIZE = 500
# Records per file for backfills: about 128 MB of typical events.
BACKFILL_BATCH_SIZE = 500_000

_FILES_PER_TASK = 32
# Up to this many files (including checksums), moving them on the driver is faster than starting a Spark job.
_FILE_COUNT_THRESHOLD = 512


class Landing(StreamJob):
    """Lands a stream of messages under ``root``, in files of at most ``batch_size`` lines.

    Each line is written exactly once, even across restarts. After each batch lands, the job updates ``progress``
    and records its offsets in ``offsets``. If a ``write_log`` table path is given, the job appends one row per
    topic and batch with the batch's write duration.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state: str,
        batch_size: int = BATCH_SIZE,
        write_log: str | None = None,
        offsets: OffsetLog | None = None,
    ):
        super().__init__(spark, state)
        self._root = StoragePath(spark, root)
        self._state = StoragePath(spark, state)
        self._batch_size = batch_size
        self._write_log = write_log
        self._offsets = offsets
        self.progress = LandingProgress(spark, state)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _route_to_partitions(stream)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        start_time = time.monotonic()
        batch_stats = rows.groupBy(
            *PARTITION_KEY, "folder", col("consumed_at").cast("date").alias("land_date")
        ).agg(
            count("*").alias("consumed"),
            (F.max("msg_offset") + 1).alias("committed_offset"),
        )

        def stage_files(staging: StoragePath) -> None:
            _write_staging_files(
                self._striped(rows, batch_stats), staging, self._batch_size
            )

        def commit_files(staging: StoragePath) -> None:
            topics = _move_into_lake(self.spark, staging, self._root)
            elapsed_seconds = time.monotonic() - start_time
            log.info(
                "Landed batch %d for %d topics in %.1f s.",
                batch.number,
                len(topics),
                elapsed_seconds,
            )
            self.progress.add(batch_stats, topics, batch)
            if self._write_log and topics:
                self._log_write(topics, elapsed_seconds)

        with cached(batch_stats):
            commit_batch_once(batch, self._root, self._state, stage_files, commit_files)
        if self._offsets:
            self._offsets.record(self.progress.commits(), batch)

    def _striped(self, rows: DataFrame, batch_stats: DataFrame) -> DataFrame:
        """Add a ``stripe`` salt column that spreads a high-volume hour's many small files across tasks."""
        stripes = ceil(F.sum("consumed") / (self._batch_size * _FILES_PER_TASK)).alias(
            "stripes"
        )
        skewed = dict(
            batch_stats.groupBy("folder").agg(stripes).filter("stripes > 1").collect()
        ) or {"": 1}
        stripe_count = try_element_at(
            map_from_arrays(lit(list(skewed)), lit(list(skewed.values()))), "folder"
        )
        return rows.withColumn(
            "stripe", pmod(xxhash64("partition_id", "msg_offset"), stripe_count)
        )

    def _log_write(self, topics: set[str], elapsed_seconds: float) -> None:
        entries = self.spark.range(1, numPartitions=1).select(
            lit(self.spark.sparkContext.applicationId).alias("instance_id"),
            explode(lit(sorted(topics))).alias("topic"),
            time_literal(datetime.now(UTC)).alias("ts"),
            lit(elapsed_seconds).alias("write_seconds"),
        )
        entries.write.parquet(self._write_log, "append")


def backfill(
    messages: DataFrame, root: str, batch_size: int = BACKFILL_BATCH_SIZE
) -> None:
    """Land a static DataFrame of messages. Unlike ``Landing``, this is not idempotent: every call appends them."""
    spark = messages.sparkSession
    lake = StoragePath(spark, root)
    with lake.scratch() as staging:
        _write_staging_files(
            _route_to_partitions(messages).withColumn("stripe", lit(0)),
            staging,
            batch_size,
        )
        _move_into_lake(spark, staging, lake)


def _route_to_partitions(messages: DataFrame) -> DataFrame:
    topic = col("topic")
    return messages.filter(topic.isin(*TOPICS)).withColumn(
        "folder", hour_partition_path(topic, col("consumed_at"))
    )


def _write_staging_files(
    messages: DataFrame, staging: StoragePath, batch_size: int
) -> None:
    """Write the payloads to ``staging``, partitioned by destination path prefix."""
    prefix = concat_ws("/", "folder", file_name_prefix(col("payload")))
    lines = messages.filter("payload IS NOT NULL").select(
        prefix.alias("prefix"), "stripe", "payload"
    )
    # Rebalancing coalesces a low-volume hour into one file and splits a large one across tasks.
    writer = (
        lines.hint("rebalance", "prefix", "stripe")
        .drop("stripe")
        .write.partitionBy("prefix")
    )
    writer.option("maxRecordsPerFile", batch_size).text(staging.uri, lineSep="\n")


def _lake_path(staged_folder: str, file_name: str = "") -> str:
    return f"{unquote(staged_folder.removeprefix('prefix='))}{file_name.removesuffix('.txt')}.json"


def _move_into_lake(
    spark: SparkSession, staging: StoragePath, lake: StoragePath
) -> set[str]:
    """Move the staged files to their hourly partitions and return the topics they belong to."""
    folders = {
        staged: _lake_path(staged.name).rpartition("/")[0]
        for staged in staging.children()
    }
    run_concurrently(
        spark, lambda folder: (lake / folder).make_folder(), set(folders.values())
    )
    if staging.file_count() > _FILE_COUNT_THRESHOLD and _is_accessible_from_executors(
        staging
    ):
        _move_on_executors(spark, staging, lake)
    files = run_concurrently(spark, StoragePath.children, folders)
    targets = {
        file: lake / _lake_path(staged.name, file.name)
        for staged in folders
        for file in files[staged]
    }
    run_concurrently(spark, lambda file: file.move_to(targets[file]), targets)
    return {folder.partition("/")[0] for folder in folders.values()}


def _is_accessible_from_executors(folder: StoragePath) -> bool:
    """Return whether PyArrow can open this folder. Python tasks only have access to PyArrow's file systems."""
    try:
        fs, path = FileSystem.from_uri(folder.url())
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _move_on_executors(
    spark: SparkSession, staging: StoragePath, lake: StoragePath
) -> None:
    lake_url, staging_name = lake.url(), staging.name

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(lake_url)
        for batch in batches:
            for path in batch["path"].to_pylist():
                *_, folder, name = path.split("/")
                source = f"{root}/{staging_name}/{folder}/{name}"
                # An earlier attempt of this task may have already moved the file.
                if fs.get_file_info(source).is_file:
                    fs.move(source, f"{root}/{_lake_path(folder, name)}")
            yield batch

    ship_library(spark)
    paths = spark.read.load(f"{staging.uri}/prefix=*", "binaryFile").select("path")
    partitioned = paths.repartition(spark.sparkContext.defaultParallelism, "path")
    partitioned.mapInArrow(move_files, paths.schema).write.format("noop").mode(
        "overwrite"
    ).save()
