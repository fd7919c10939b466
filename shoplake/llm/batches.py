"""Helpers for running NumPy code over Arrow batches in Spark tasks, a few megabytes of text at a time.

Variable-length values are stored as a flat array plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shoplake.session import ship_library

# Bounds Python worker memory, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of one string or binary column."""

    def apply_to_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in _iter_slices(values, slice_bytes)]
        )

    ship_library(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``column``, or a single oversized row."""
    for batch in batches:
        for row_slice in _iter_slices(batch[column], SLICE_BYTES):
            yield batch[row_slice]


def _iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(values)]):
        yield slice(start, end)
        # Otherwise Arrow's allocator retains over 100 MB of freed memory per worker, even when idle.
        pa.default_memory_pool().release_unused()


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each segment of ``parts`` delimited by ``offsets`` into one binary value."""
    data, part_offsets = to_flat_bytes(parts)
    return binary_array(data, part_offsets[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    owners: np.ndarray, arrays: Iterable[np.ndarray], num_segments: int
) -> np.ndarray:
    """Sum each of the flat ``arrays`` by segment. ``owners`` holds the segment id of each element."""
    return np.array(
        [np.bincount(owners, values, num_segments) for values in arrays], np.float64
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a bijective mixing function."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
