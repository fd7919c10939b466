"""SparkSession setup and shared storage for intermediate job results."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

from shoplake.sources.storage import StoragePath

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_THREADS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across all streaming queries and micro-batches in the application.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_contexts_with_library = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("shoplake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="shoplake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = StoragePath(spark, new_work_folder(spark, package_dir.name))
    folder.put_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    sc.addPyFile((folder / f"{folder.name}.zip").absolute())
    _contexts_with_library.add(sc)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured shuffle partition count, for stages whose small input would otherwise limit parallelism."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint ``rows`` and return the checkpointed DataFrame with a Row of its aggregate values."""
    checkpointed_df = checkpointed(rows)
    return checkpointed_df, checkpointed_df.agg(*aggregates).first()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within a block. Spark then knows the size and broadcasts the data only if it is small."""
    rows.persist()
    try:
        rows.write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def lazily_cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on first use within a block. This saves a pass when no join needs size statistics up front."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override Spark SQL settings within a block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def try_run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Future[Result]]:
    """Run ``action`` on each item concurrently and return the completed futures. A failure does not stop the others."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Like ``try_run_concurrently``, but return the results or raise the first exception."""
    return {
        item: future.result()
        for item, future in try_run_concurrently(spark, action, items).items()
    }
