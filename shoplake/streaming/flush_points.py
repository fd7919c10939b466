"""Find each consumer's flush boundaries in parallel, regardless of how many deliveries a single consumer has.

A flush empties all buffers and resets the timer, so the next flush depends only on the position of the previous one.
The distance between them is bounded by ``reach``. Each consumer's deliveries are split into blocks that overlap the
next block by that many rows:

1. For each possible entry offset, every block computes its exit offset and flush count.
2. A sequential scan of each consumer's block summaries resolves the actual entry offset of every block.
3. Every block follows the next-flush pointers from that offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, expr, greatest, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.functions.times import floor_div
from shoplake.operators.skew import get_hot_key_threshold
from shoplake.session import checkpointed, ship_library

_BLOCK = ["instance_id", "block"]
_REACHES_PER_BLOCK = 16
# Sentinel exit offset for a block in which the deliveries end before another flush is due.
_NO_EXIT = -1

_BLOCK_FIELDS = {"instance_id": pa.string(), "block": pa.int64()}
_SUMMARIES = pa.schema(
    _BLOCK_FIELDS | dict.fromkeys(["exits", "flushes"], pa.list_(pa.int64()))
)
_ENTRIES = pa.schema(
    _BLOCK_FIELDS | dict.fromkeys(["entry", "earlier_flushes"], pa.int64())
)
_FLUSHES = pa.schema(
    dict.fromkeys(["instance_id", "reason"], pa.string())
    | dict.fromkeys(
        ["flush_no", "clock", "first_position", "last_position"], pa.int64()
    )
)


def find_flushes(deliveries: DataFrame, size: int, interval: int) -> DataFrame:
    """Return one row per flush, triggered when a topic buffers ``size`` records or after ``interval`` microseconds.

    ``deliveries`` must have ``instance_id``, ``topic``, ``micros``, a 1-based ``position`` in time order, and the
    ``flush_no`` and ``clock`` of the consumer's previous flush, if any. It is read three times.
    """
    size = max(size, 1)
    max_flush_size = _max_deliveries_per_flush(deliveries, size, interval)
    policy = _FlushPolicy(
        size,
        interval,
        max_flush_size,
        max(get_hot_key_threshold(deliveries), _REACHES_PER_BLOCK * max_flush_size),
    )
    block_ids_expr = f"sequence(greatest(position - {max_flush_size}, 0) div {policy.length}, position div {policy.length})"
    blocks = deliveries.withColumn("block", explode(expr(block_ids_expr))).groupBy(
        *_BLOCK
    )

    ship_library(deliveries.sparkSession)
    entries_df = checkpointed(
        blocks.applyInArrow(
            lambda rows: _summarize_block(rows, policy), from_arrow_schema(_SUMMARIES)
        )
        .repartition("instance_id")
        .sortWithinPartitions(*_BLOCK)
        .mapInArrow(_resolve_block_entries, from_arrow_schema(_ENTRIES))
    )
    cogrouped = blocks.cogroup(entries_df.groupBy(*_BLOCK))
    return cogrouped.applyInArrow(
        lambda rows, entry_table: _compute_block_flushes(rows, entry_table, policy),
        from_arrow_schema(_FLUSHES),
    )


@dataclass(frozen=True)
class _FlushPolicy:
    """Flush thresholds, the maximum deliveries per flush (``reach``) and the block size (``length``)."""

    size: int
    interval: int
    reach: int
    length: int


def _max_deliveries_per_flush(deliveries: DataFrame, size: int, interval: int) -> int:
    """Return an upper bound on the number of deliveries in one flush.

    Excluding its last delivery, a flush has fewer than ``size`` records per topic and spans at most two adjacent
    intervals.
    """
    bucketed_df = deliveries.withColumn(
        "slot", floor_div(greatest("micros", "clock"), max(interval, 1))
    )
    counts_df = bucketed_df.groupBy("instance_id", "slot", "topic").count()
    num_topics, max_bucket_size = counts_df.agg(
        count_distinct(struct("topic")), F.max("count")
    ).first()
    return num_topics * min(size - 1, 2 * (max_bucket_size or 0)) + 1


def _compute_next_flush_positions(
    rows: pa.Table, policy: _FlushPolicy
) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """For each offset in a block, compute where the next flush would occur after a flush at that offset.

    Return the block's first row and three arrays indexed by offset: the timestamp, the next flush offset, and whether
    that flush is triggered by size. Offsets are relative to the block's start. If no flush follows, the next offset is
    one past the last.
    """
    rows = rows.sort_by("position")
    (first_row,) = rows.slice(0, 1).to_pylist()
    timestamps = rows["micros"].to_numpy()
    topic_ids = (
        rows["topic"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    if first_row["block"] == 0:
        # Position 0 represents the last flush before these deliveries.
        timestamps = np.insert(
            timestamps,
            0,
            timestamps[0] if first_row["clock"] is None else first_row["clock"],
        )
        topic_ids = np.insert(topic_ids, 0, topic_ids[0])
    offsets = np.arange(len(timestamps))
    end = len(timestamps)
    next_by_time = 1 + np.maximum(
        np.searchsorted(timestamps[1:], timestamps + policy.interval), offsets
    )
    next_by_size = np.full(end, end)
    for topic_id in np.unique(topic_ids):
        topic_offsets = np.flatnonzero(topic_ids == topic_id)
        trigger_indices = np.searchsorted(topic_offsets, offsets, "right") + min(
            policy.size - 1, end
        )
        next_by_size = np.minimum(
            next_by_size,
            np.append(topic_offsets, end).take(trigger_indices, mode="clip"),
        )
    return (
        first_row,
        timestamps,
        np.minimum(next_by_size, next_by_time),
        next_by_size <= next_by_time,
    )


def _summarize_block(rows: pa.Table, policy: _FlushPolicy) -> pa.Table:
    """For each possible entry offset, return the next block's entry offset and the number of flushes to reach it."""
    first_row, _, next_offsets, _ = _compute_next_flush_positions(rows, policy)
    end = len(next_offsets)
    block_next_offsets = next_offsets[: policy.length]
    targets = np.append(block_next_offsets, np.arange(len(block_next_offsets), end + 1))
    flush_counts = (np.arange(end + 1) < len(block_next_offsets)).astype(np.int64)
    # Pointer jumping: each pass doubles the number of hops. Offsets beyond the block point to themselves.
    for _ in range(end.bit_length()):
        targets, flush_counts = targets[targets], flush_counts + flush_counts[targets]
    exit_offsets = np.where(targets == end, _NO_EXIT, targets - policy.length)
    num_entries = policy.reach if first_row["block"] else 1
    return pa.Table.from_pylist(
        [
            first_row
            | {
                "exits": exit_offsets[:num_entries],
                "flushes": flush_counts[:num_entries],
            }
        ],
        _SUMMARIES,
    )


def _resolve_block_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each block's entry offset and prior flush count from summaries sorted by consumer and block."""
    entry_offset = prior_flushes = 0
    for batch in batches:
        entries = []
        for block, exit_offsets, flush_counts in zip(
            batch.select(_BLOCK).to_pylist(), batch["exits"], batch["flushes"]
        ):
            if block["block"] == 0:
                entry_offset = prior_flushes = 0
            if entry_offset != _NO_EXIT:
                entries.append(
                    block | {"entry": entry_offset, "earlier_flushes": prior_flushes}
                )
                entry_offset, prior_flushes = (
                    exit_offsets[entry_offset].as_py(),
                    prior_flushes + flush_counts[entry_offset].as_py(),
                )
        yield pa.RecordBatch.from_pylist(entries, _ENTRIES)


def _compute_block_flushes(
    rows: pa.Table, entry_table: pa.Table, policy: _FlushPolicy
) -> pa.Table:
    """Follow the next-flush pointers from the entry offset and return the successor of each flush in this block."""
    if not entry_table.num_rows:
        return _FLUSHES.empty_table()
    first_row, timestamps, next_offsets, is_size_triggered = (
        _compute_next_flush_positions(rows, policy)
    )
    (entry,) = entry_table.to_pylist()
    offset, visited_offsets = entry["entry"], []
    while offset < policy.length and next_offsets[offset] < len(next_offsets):
        visited_offsets.append(offset)
        offset = next_offsets[offset]
    offsets = np.array(visited_offsets, np.int64)
    block_start = first_row["block"] * policy.length
    columns = {
        "instance_id": [first_row["instance_id"]] * len(offsets),
        "reason": np.where(is_size_triggered[offsets], "size", "time"),
        "flush_no": (first_row["flush_no"] or 0)
        + entry["earlier_flushes"]
        + 1
        + np.arange(len(offsets)),
        "clock": timestamps[next_offsets[offsets]],
        "first_position": block_start + offsets + 1,
        "last_position": block_start + next_offsets[offsets],
    }
    return pa.table(columns, schema=_FLUSHES)
