"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each task keeps a fixed number of sequences open. A document goes into the best-fitting sequence, and if it fits in
none, the fullest is closed (bounded-space best fit; Csirik and Johnson, 2001). Texts and token ids are not shuffled,
except for the sequences still open when each task ends, which are merged in a second pass.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.batches import limit_batch_bytes
from shoplake.llm.corpus import select_id_and_text
from shoplake.llm.tokenizing import ID_BYTES, id_bytes
from shoplake.session import ship_library, new_work_folder

_NUMBERS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_NUMBERS, pa.int64())
    | {"token_ids": pa.binary(), "closed": pa.bool_()}
)
_TASKS_PER_MERGE = 64
_WINDOWS_PER_BATCH = 512
# Sequence id layout, from high to low bits: task number, a one-bit flag for merge tasks, serial number.
_SERIAL_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.token_ids) // ID_BYTES

    def part(self, first: int, end: int) -> Piece:
        """Return the slice of this piece from token offset ``first`` to ``end`` (exclusive)."""
        return self._replace(
            start=self.start + first,
            token_ids=self.token_ids[first * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class Window:
    """A training sequence being packed, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.room -= piece.length


@dataclass
class OpenWindows:
    """A best-fit packer with up to ``limit`` open sequences, fullest first. Methods yield the sequences they close."""

    capacity: int
    limit: int
    max_gap: int
    windows: list[Window] = field(default_factory=list)

    def fill(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces in input order, splitting oversized ones into full sequences and a remainder."""
        for piece in pieces:
            remainder_start = piece.length - piece.length % self.capacity
            for offset in range(0, remainder_start, self.capacity):
                yield Window(0, [piece.part(offset, offset + self.capacity)])
            if remainder_start < piece.length:
                yield from self._place(piece.part(remainder_start, piece.length))

    def drain(self) -> Iterator[Window]:
        """Close all sequences by repeatedly repacking the emptiest one into the others."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self.limit = len(self.windows)
            yield from self.fill(emptiest.pieces)
        if self.windows:
            yield self.windows.pop()

    def _place(self, piece: Piece) -> Iterator[Window]:
        if len(self.windows) == self.limit and self.windows[-1].room < piece.length:
            fullest = self.windows.pop(0)
            if (gap := fullest.room) > self.max_gap:
                fullest.add(piece.part(0, gap))
                piece = piece.part(gap, piece.length)
            yield fullest
        best_idx = bisect_left(self.windows, piece.length, key=attrgetter("room"))
        window = (
            self.windows.pop(best_idx)
            if best_idx < len(self.windows)
            else Window(self.capacity)
        )
        window.add(piece)
        if window.room:
            insort(self.windows, window, key=attrgetter("room"))
        else:
            yield window


def pack(
    docs: DataFrame,
    encoder: Callable[[pa.Array], pa.Array],
    capacity: int = 1024,
    open_windows: int = 64,
    max_gap: int = 16,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` (in the sequence) and ``token_ids``. Every token is in
    exactly one piece. A sequence that would close with more than ``max_gap`` unused positions is filled with a prefix
    of the document that did not fit; with ``max_gap = capacity``, only documents longer than a sequence are split.

    ``encoder`` is usually a ``DocumentEncoder``, so a null or empty text yields only the EOS token. Every row is
    packed, including duplicates and rows with null ids. Other columns are ignored, and empty input yields no pieces.
    The first pass is written to the shared folder, so executor loss never changes a closed sequence.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive.")

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in limit_batch_bytes(batches, "text"):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder(batch["text"]).to_pylist()
            ):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(capacity, open_windows, max_gap)
        sequence_ids = count((2 * TaskContext.get().partitionId()) << _SERIAL_BITS)
        yield from _to_record_batches(
            packer.fill(tokenize_documents(batches)), sequence_ids, closed=True
        )
        yield from _to_record_batches(packer.windows, sequence_ids, closed=False)

    def merge_open_sequences(
        key: tuple[pa.Scalar, ...], open_pieces: pa.Table
    ) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = (
            Piece(**row)
            for row in open_pieces.sort_by(sort_keys).select(Piece._fields).to_pylist()
        )
        packer = OpenWindows(capacity, open_windows * _TASKS_PER_MERGE, max_gap)
        sequence_ids = count((2 * key[0].as_py() + 1) << _SERIAL_BITS)
        return pa.Table.from_batches(
            _to_record_batches(
                [*packer.fill(pieces), *packer.drain()], sequence_ids, closed=True
            )
        )

    spark = docs.sparkSession
    schema = from_arrow_schema(_PIECE_SCHEMA)
    ship_library(spark)
    folder = new_work_folder(spark, "packed")
    select_id_and_text(docs).mapInArrow(pack_partition, schema).write.parquet(folder)
    pieces = spark.read.schema(schema).parquet(folder)
    merge_key = expr(
        f"shiftright(sequence_id, {_SERIAL_BITS + 1}) div {_TASKS_PER_MERGE}"
    )
    merge_groups = (
        pieces.where("NOT closed").withColumn("merge", merge_key).groupBy("merge")
    )
    return (
        pieces.where("closed")
        .unionByName(merge_groups.applyInArrow(merge_open_sequences, schema))
        .drop("closed")
    )


def padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Assemble ``pack`` output into sequences: ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``.

    Sequences are padded to ``capacity``, unless their length is a power of two, which can be batched as is.
    """
    sorted_parts = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = aggregate("parts.token_ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, capacity * ID_BYTES, lit(id_bytes([pad_id])))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("token_ids"),
    )


def _to_record_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], closed: bool
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, _WINDOWS_PER_BATCH):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for piece in window.pieces:
                doc_id, start, doc_tokens, token_ids = piece
                rows.append(
                    (
                        doc_id,
                        start,
                        piece.length,
                        doc_tokens,
                        sequence_id,
                        offset,
                        token_ids,
                        closed,
                    )
                )
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
