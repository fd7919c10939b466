"""Parquet tables that jobs update incrementally, one batch at a time.

Each batch is written to its own directory (a part) and committed by replacing a one-line manifest.
A failed write therefore leaves the table unchanged, and a batch recorded in the manifest is never reapplied.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number

from shoplake.sources.storage import StoragePath
from shoplake.sources.tables import create_empty_df

Transform = Callable[[DataFrame], DataFrame]

_MANIFEST = "_manifest.json"
_ROWS_PER_PAGE = 1000


class BatchId(NamedTuple):
    """Identifies a batch. Batches from the same source are applied in ``number`` order."""

    source: str
    number: int = 0

    @classmethod
    def of_stream(cls, spark: SparkSession, number: int) -> BatchId:
        """Return the id of the current ``foreachBatch`` micro-batch."""
        # The query id is scoped to the checkpoint, as are the batch numbers.
        return cls(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "stream",
            number,
        )


class BatchTable:
    """A table of appended rows, optionally merged per key by ``merge``.

    ``merge`` must give the same result on partially merged input, as sum and max do.
    Adding a batch then writes only that batch. Up to ``max_parts`` parts are merged on read, and a batch
    that would exceed the limit compacts the newer parts into one. A large old part is rewritten only once as
    many batches as it holds have followed it, so the amortized cost per batch is logarithmic in the history.

    If ``sort_by`` names an integer column, parts are sorted by it. A range filter on that column, such as
    ``ranges.build_overlap_filter``, then lets the Parquet reader skip non-matching files and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform | None = None,
        max_parts: int = 16,
        sort_by: str | None = None,
    ):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._schema = schema
        self._merge = merge
        self._max_parts = max_parts
        self._sort_by = sort_by
        self._own_parts: list[StoragePath] = []

    def next_batch(self, source: str) -> BatchId:
        """Return the next unused batch id for ``source``."""
        return BatchId(source, self._manifest()["applied"].get(source, -1) + 1)

    def pending(self, batch_ids: Sequence[BatchId]) -> list[BatchId]:
        """Return the ``batch_ids`` that have not been applied."""
        applied = self._manifest()["applied"]
        return [
            batch_id
            for batch_id in batch_ids
            if applied.get(batch_id.source, -1) < batch_id.number
        ]

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._manifest()["parts"]

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current rows. ``key_filter`` runs before the merge to avoid shuffling unneeded keys."""
        parts = self._manifest()["parts"]
        df = key_filter(self._scan(parts)) if key_filter else self._scan(parts)
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def add(self, df: DataFrame, *batch_ids: BatchId) -> None:
        """Append ``df``, which must already be merged per key, unless ``batch_ids`` have been applied."""
        parts = self._manifest()["parts"]
        parts_to_compact = (
            _select_parts_to_compact(parts)
            if self._merge and len(parts) >= self._max_parts
            else []
        )
        if parts_to_compact:
            df = self._merge(self._scan(parts_to_compact).unionByName(df))
        self._commit(
            df, [part for part in parts if part not in parts_to_compact], batch_ids
        )

    def replace(self, df: DataFrame, *batch_ids: BatchId) -> None:
        """Overwrite the table with ``df``, unless ``batch_ids`` have been applied."""
        self._commit(df, [], batch_ids)

    def _commit(
        self, df: DataFrame, retained_parts: list[str], batch_ids: Sequence[BatchId]
    ) -> None:
        if not self.pending(batch_ids):
            return
        prev_manifest = self._manifest()
        new_part = self._folder.new_child("part")
        if self._sort_by:
            # Salt with the row hash so that a hot value, such as the current time slot, spreads across tasks.
            sorted_df = df.repartitionByRange(
                self._sort_by, F.hash(*df.columns)
            ).sortWithinPartitions(self._sort_by)
            sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            ).parquet(new_part.uri)
        else:
            df.write.parquet(new_part.uri)
        write_counts = {name: prev_manifest["parts"][name] for name in retained_parts}
        version = prev_manifest["version"] + 1
        manifest = {
            "version": version,
            # Oldest first, each mapped to the number of writes it contains.
            "parts": {
                **write_counts,
                new_part.name: version - sum(write_counts.values()),
            },
            "applied": {**prev_manifest["applied"], **dict(batch_ids)},
        }
        self._folder.put_line(_MANIFEST, json.dumps(manifest))
        # Readers may still be on the previous version, so only delete parts that it does not reference.
        for stale_part in [
            part for part in self._own_parts if part.name not in prev_manifest["parts"]
        ]:
            stale_part.discard()
            self._own_parts.remove(stale_part)
        self._own_parts.append(new_part)

    def _manifest(self) -> dict:
        file = self._folder / _MANIFEST
        return (
            json.loads(file.first_line())
            if file.exists()
            else {"version": 0, "parts": {}, "applied": {}}
        )

    def _scan(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *((self._folder / part).uri for part in parts)
        )


class KeyedTable(BatchTable):
    """A table with one row per key that supports upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 16,
        sort_by: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, _version bigint, _deleted boolean",
            self._latest,
            max_parts,
            sort_by,
        )
        self._keys = list(keys)

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current rows. If ``key_filter`` keeps a row version, it must keep later versions and tombstones."""
        return (
            super().read(key_filter).filter("NOT _deleted").drop("_version", "_deleted")
        )

    def upsert(
        self, df: DataFrame, batch_id: BatchId, delete: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``delete``, then upsert ``df``, in one atomic commit."""
        changes_df = df.withColumn("_deleted", lit(False))
        if delete is not None and not self.is_new():
            changes_df = changes_df.unionByName(
                delete.withColumn("_deleted", lit(True)), allowMissingColumns=True
            )
        self.add(
            changes_df.withColumn(
                "_version", lit(self._manifest()["version"]).cast("bigint")
            ),
            batch_id,
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self._keys).orderBy(
            desc("_version"), "_deleted"
        )
        ranked_df = changes_df.withColumn("_age", row_number().over(version_window))
        # Keep tombstones, because the deleted row may still exist in an older part.
        return ranked_df.filter("_age = 1").drop("_age")


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Select parts starting at the oldest with no more writes than all later ones combined, counting the new batch."""
    names, sizes = list(parts), list(parts.values())
    start = next(
        (
            index
            for index, size in enumerate(sizes)
            if size <= sum(sizes[index + 1 :]) + 1
        ),
        -1,
    )
    return names[start:]
