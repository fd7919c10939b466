"""Exact deduplication using an extendible hash index on shared storage.

The index has one entry per distinct text. A directory maps the leading bits of a text's hash to a bucket, which is
a Parquet folder of bounded size; a bucket that would overflow is split, doubling the directory if necessary.
Each bucket is rewritten by a single task, which resolves hash collisions by chaining and byte comparison, so
collisions never affect results. Incremental inserts rewrite only the affected buckets.

The directory stops doubling at a maximum depth, after which buckets grow instead. Each task streams its key range
in sorted order through a bounded buffer, so directory size and task memory stay bounded as the corpus grows.

Duplicates are combined map-side before the shuffle, so even a text that makes up a third of the corpus is
shuffled as only a few rows. New buckets are committed by writing the directory file, so a failed insert
leaves the index unchanged. Folders that are no longer referenced are not deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    left,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shoplake.llm.batches import limit_batch_bytes
from shoplake.llm.corpus import long_array, text_or_empty
from shoplake.llm.hash_directory import Bucket, HashDirectory
from shoplake.operators.frames import unique_column_name
from shoplake.operators.skew import broadcast_if_small, join_stored
from shoplake.session import checkpoint_with_aggregates, ship_library, new_work_folder
from shoplake.sources.storage import StoragePath

# ``link`` is an entry's position in the collision chain for its key.
_ENTRY_TYPES = dict.fromkeys(["key", "link", "keep_id", "group_size"], LongType()) | {
    "content": BinaryType()
}
_ENTRY_BYTES = 128
_MAX_BUFFER_BYTES = 8 << 20
_SMALL_BUCKET_BYTES = 1 << 20
_DIRECTORY_FILE = "_directory.json"
# Size histograms use this many more prefix bits than a uniform key distribution would need.
_EXTRA_PREFIX_BITS = 2


@dataclass(frozen=True)
class TextIndex:
    """A single-writer hash index stored in ``folder``. Buckets split when they exceed ``bucket_bytes``.

    There are at most 2 ** ``max_depth`` buckets: by default they hold 1.5 GB each at 100 TB. ``key_bits`` is the
    hash length and must not change for an existing index. None of these three settings affects results. A small
    index splits its buckets earlier, so that there is one for every core.

    ``carried`` lists additional columns to store in each entry. Their values come from the retained row.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 32 << 20
    key_bits: int = 64
    max_depth: int = 16
    carried: tuple[StructField, ...] = ()

    def directory(self) -> HashDirectory:
        """Load the bucket directory as of the last committed insert."""
        directory_file = StoragePath(self.spark, self.folder) / _DIRECTORY_FILE
        return (
            HashDirectory(
                Bucket(*fields) for fields in json.loads(directory_file.first_line())
            )
            if directory_file.exists()
            else HashDirectory()
        )

    def entries(self) -> DataFrame:
        """Return each distinct text (``content``) with its largest id (``keep_id``) and row count."""
        return self._read(self.directory().buckets)

    def insert(self, docs: DataFrame) -> None:
        """Upsert all rows of ``docs`` into the index, adding to the row count of each text."""
        directory = self.directory()
        root = StoragePath(self.spark, self.folder)
        new_entries = docs.select(
            self._key().alias("key"),
            lit(0).cast("long").alias("link"),
            col("doc_id").cast("long").alias("keep_id"),
            lit(1).cast("long").alias("group_size"),
            _content().alias("content"),
            *(field.name for field in self.carried),
        )
        sizes, (added_bytes,) = checkpoint_with_aggregates(
            _entry_sizes(new_entries).distinct(), F.sum("size")
        )
        if not added_bytes:
            return
        total_bytes = added_bytes + sum(bucket.size for bucket in directory.buckets)
        capacity = min(
            self.bucket_bytes,
            max(
                _SMALL_BUCKET_BYTES,
                total_bytes // self.spark.sparkContext.defaultParallelism,
            ),
        )
        prefix_bits = max(
            directory.depth,
            min(
                self.max_depth,
                (total_bytes // capacity).bit_length() + _EXTRA_PREFIX_BITS,
            ),
        )
        prefix_sizes = _bytes_per_prefix(sizes, prefix_bits)
        existing_entries = self._read(
            bucket
            for bucket in directory.buckets
            if prefix_sizes[bucket.slots(prefix_bits)].any()
        )
        affected_buckets = directory.make_room(
            prefix_sizes
            + _bytes_per_prefix(_entry_sizes(existing_entries), prefix_bits),
            capacity,
        )

        ship_library(self.spark)
        schema = self._schema()
        slot_to_partition = long_array(
            np.searchsorted(affected_buckets, directory.slots).tolist()
        )
        target_partition = get(slot_to_partition, _key_prefix(directory.depth)).cast(
            "int"
        )
        merge = partial(
            _merge_duplicate_batches,
            max_bytes=min(self.bucket_bytes, _MAX_BUFFER_BYTES),
        )
        partitioned = (
            new_entries.mapInArrow(merge, schema)
            .unionByName(existing_entries)
            .repartitionById(len(affected_buckets), target_partition)
        )
        merged = partitioned.sortWithinPartitions("key").mapInArrow(merge, schema)
        generation = root.new_child("buckets")
        merged.withColumn("owner", target_partition).write.partitionBy("owner").parquet(
            generation.uri
        )

        for partition_id, bucket_idx in enumerate(affected_buckets):
            directory.buckets[bucket_idx] = directory.buckets[bucket_idx]._replace(
                folder=f"{generation.name}/owner={partition_id}"
            )
        root.put_line(_DIRECTORY_FILE, json.dumps(directory.buckets))

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``keep_id``, ``group_size`` and ``kept`` for rows that have been inserted.

        Rows are joined to entries on the hash key. Text bytes are compared again only for hash collisions.
        """
        key_col, link_col, keep_id_col, size_col, content_col = (
            unique_column_name(docs, f"_{name}") for name in _ENTRY_TYPES
        )
        entries = (
            self.entries()
            .select(*_ENTRY_TYPES)
            .toDF(key_col, link_col, keep_id_col, size_col, content_col)
        )
        collisions = broadcast_if_small(
            entries.filter(col(link_col) > 0).select(key_col, content_col, link_col)
        )
        keyed_docs = (
            docs.withColumns({key_col: self._key(), content_col: _content()})
            .join(collisions, [key_col, content_col], "left")
            .withColumn(link_col, coalesce(link_col, lit(0)))
        )
        joined = join_stored(
            keyed_docs,
            entries.filter(col(size_col) > 1).drop(content_col),
            [key_col, link_col],
        )
        keep_id = coalesce(keep_id_col, "doc_id")
        is_kept = keep_id.eqNullSafe(col("doc_id"))
        dedup_columns = {
            "keep_id": keep_id,
            "group_size": coalesce(size_col, lit(1)),
            "kept": is_kept,
        }
        return joined.withColumns(dedup_columns).drop(
            key_col, link_col, content_col, keep_id_col, size_col
        )

    def _key(self) -> Column:
        return shiftleft(xxhash64(_content()), 64 - self.key_bits)

    def _schema(self) -> StructType:
        return StructType(
            [*(StructField(*field) for field in _ENTRY_TYPES.items()), *self.carried]
        ).toNullable()

    def _read(self, buckets: Iterable[Bucket]) -> DataFrame:
        folders = [
            f"{self.folder}/{bucket.folder}" for bucket in buckets if bucket.folder
        ]
        return self.spark.read.schema(self._schema()).parquet(*folders)


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add or replace ``keep_id`` (the largest id with the same text), ``group_size`` (row count) and ``kept``.

    Texts are compared byte for byte, with null treated as empty. All rows and other columns are preserved. Null ids
    sort lowest, and every duplicate of the retained row is counted and marked as kept. This builds a new index in
    the shared folder; use ``TextIndex`` to also deduplicate against earlier batches.
    """
    index = TextIndex(
        docs.sparkSession, new_work_folder(docs.sparkSession, "text-index")
    )
    index.insert(docs)
    return index.mark(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one unchanged row per distinct text, from those ``mark_exact_duplicates`` marks as kept.

    Rows are stored in the index and read back from it, so texts are shuffled once and no join is needed.
    """
    positional_cols = [f"column_{i}" for i in range(len(docs.columns))]
    text_col = positional_cols[[name.lower() for name in docs.columns].index("text")]
    # The entry already stores the text, so the carried column only records whether it was null.
    rows = (
        docs.select("doc_id", "text", "*")
        .toDF("doc_id", "text", *positional_cols)
        .withColumn(text_col, left(text_col, lit(0)))
    )
    carried = tuple(rows.select(positional_cols).schema)
    index = TextIndex(
        docs.sparkSession,
        new_work_folder(docs.sparkSession, "text-index"),
        carried=carried,
    )
    index.insert(rows)
    deduplicated = index.entries().withColumn(
        text_col, concat(text_col, col("content").cast("string"))
    )
    return deduplicated.select(positional_cols).toDF(*docs.columns)


def _content() -> Column:
    return text_or_empty().cast("binary")


def _key_prefix(bits: int) -> Column:
    return shiftrightunsigned("key", 64 - bits).cast("int") if bits else lit(0)


def _entry_sizes(entries: DataFrame) -> DataFrame:
    return entries.select(
        "key", (octet_length("content").cast("long") + _ENTRY_BYTES).alias("size")
    )


def _bytes_per_prefix(sizes: DataFrame, bits: int) -> np.ndarray:
    """Return the total bytes per key prefix. There are only a few prefixes per bucket."""
    sums = (
        sizes.groupBy(_key_prefix(bits).alias("prefix"))
        .agg(F.sum("size").alias("size"))
        .toArrow()
    )
    return np.bincount(sums["prefix"].to_numpy(), sums["size"].to_numpy(), 1 << bits)


def _merge_duplicate_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge buffered entries after every ``max_bytes`` of input, and flush if the result exceeds half that size.

    Entries for the most recent key always stay buffered, so input sorted by key is fully deduplicated.
    """
    buffer, unmerged_bytes = [], 0
    for batch in limit_batch_bytes(batches, "content"):
        buffer.append(batch)
        unmerged_bytes += batch.nbytes + _ENTRY_BYTES * len(batch)
        if unmerged_bytes > max_bytes:
            entries = _merge_duplicate_entries(pa.concat_batches(buffer))
            if entries.nbytes + _ENTRY_BYTES * len(entries) > max_bytes // 2:
                is_last_key = pc.equal(entries["key"], batch["key"][-1])
                yield from limit_batch_bytes(
                    [entries.filter(pc.invert(is_last_key))], "content"
                )
                entries = entries.filter(is_last_key)
            buffer, unmerged_bytes = [entries], 0
    if buffer:
        yield from limit_batch_bytes(
            [_merge_duplicate_entries(pa.concat_batches(buffer))], "content"
        )


def _merge_duplicate_entries(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the entry with the largest id for each text and sum the group sizes. Hash collisions are chained."""
    keys, contents, group_sizes = (
        entries[name].to_pylist() for name in ("key", "content", "group_size")
    )
    chains: dict[int, list[int]] = {}
    for row in pc.array_sort_indices(
        entries["keep_id"], order="descending"
    ).to_pylist():
        chain = chains.setdefault(keys[row], [])
        retained_row = next(
            (candidate for candidate in chain if contents[candidate] == contents[row]),
            None,
        )
        if retained_row is None:
            chain.append(row)
        else:
            group_sizes[retained_row] += group_sizes[row]
    chain_positions, retained_rows = zip(
        *(pair for chain in chains.values() for pair in enumerate(chain))
    )
    columns = dict(zip(entries.schema.names, entries.take(list(retained_rows)).columns))
    columns.update(
        link=chain_positions, group_size=[group_sizes[row] for row in retained_rows]
    )
    return pa.record_batch(columns, schema=entries.schema)
