"""Exactly-once appends of micro-batches to a plain directory.

A batch is written to a hidden staging directory, recorded in a manifest, then moved into place. On recovery,
a recorded batch only has its remaining files moved, and any other batch is rewritten. The target therefore
never holds partial files or duplicated rows. Unlike Spark's file sink, this needs no metadata log on the
read side, and several streams can share the directory.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import run_concurrently
from shoplake.sources.storage import StoragePath
from shoplake.sources.store import BatchId
from shoplake.sources.tables import create_empty_df

_STAGING_MANIFEST = "_staged.json"


def commit_batch_once(
    batch_id: BatchId,
    target_dir: StoragePath,
    state: StoragePath,
    write_files: Callable[[StoragePath], None],
    move_files: Callable[[StoragePath], None],
) -> None:
    """Stage a batch under ``target_dir`` with ``write_files``, then publish it with ``move_files``.

    ``state`` is a per-stream directory that records the last staged batch.
    """
    manifest_path = state / _STAGING_MANIFEST
    manifest = (
        json.loads(manifest_path.first_line()) if manifest_path.exists() else None
    )
    if manifest and BatchId(*manifest["batch"]) == batch_id:
        move_files(target_dir / manifest["folder"])
        return
    staging_dir = target_dir.new_child("_staging")
    write_files(staging_dir)
    state.put_line(
        _STAGING_MANIFEST, json.dumps({"batch": batch_id, "folder": staging_dir.name})
    )
    move_files(staging_dir)
    staging_dir.discard()


class AppendOnlyTable:
    """A Parquet directory that streams append to. Streams sharing a table each need their own ``state``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, state: str | None = None
    ):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._state = StoragePath(spark, state) if state else self._folder
        self._schema = schema

    def add(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append ``df``, unless this is a replay of the last batch."""
        commit_batch_once(
            batch_id,
            self._folder,
            self._state,
            lambda staging_dir: df.write.parquet(staging_dir.uri),
            self._move_in,
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not self._folder.exists():
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder.uri)

    def _move_in(self, staging_dir: StoragePath) -> None:
        run_concurrently(
            self._spark,
            lambda file: file.move_to(self._folder / file.name),
            staging_dir.children(),
        )
