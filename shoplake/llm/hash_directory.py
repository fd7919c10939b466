"""The directory of an extendible hash index (Fagin et al., 1979), which maps key ranges to buckets."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Bucket(NamedTuple):
    """A bucket for keys whose first ``depth`` bits equal ``prefix``, with its ``size`` in bytes and storage folder."""

    prefix: int = 0
    depth: int = 0
    size: int = 0
    folder: str | None = None

    def slots(self, depth: int) -> slice:
        """Return this bucket's slice of a table indexed by the first ``depth`` bits of a key."""
        width = 1 << (depth - self.depth)
        return slice(self.prefix * width, (self.prefix + 1) * width)


class HashDirectory:
    """A bucket lookup table. ``slots`` maps the first ``depth`` bits of a key to an index into ``buckets``."""

    def __init__(self, buckets: Iterable[Bucket] = (Bucket(),)):
        self.buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in self.buckets)
        self.slots = np.zeros(1 << self.depth, np.int64)
        for bucket_idx, bucket in enumerate(self.buckets):
            self.slots[bucket.slots(self.depth)] = bucket_idx

    def make_room(self, prefix_sizes: np.ndarray, capacity: int) -> list[int]:
        """Split buckets that would exceed ``capacity``, and return the indices of all buckets that receive data.

        ``prefix_sizes`` holds the byte count for every key prefix of a fixed length. That length limits the split
        depth, so a bucket stays over capacity if its data falls under a single prefix, as with one very large text.
        """
        prefix_bits = len(prefix_sizes).bit_length() - 1
        pending = list(range(len(self.buckets)))
        affected_buckets = []
        while pending:
            bucket = self.buckets[bucket_idx := pending.pop()]
            size = int(prefix_sizes[bucket.slots(prefix_bits)].sum())
            if size > capacity and bucket.depth < prefix_bits:
                pending += [bucket_idx, self._split(bucket_idx)]
            elif size:
                self.buckets[bucket_idx] = bucket._replace(size=size)
                affected_buckets.append(bucket_idx)
        return sorted(affected_buckets)

    def _split(self, bucket_idx: int) -> int:
        """Split a bucket, doubling the directory if local depth equals global depth. Return the new bucket's index."""
        bucket = self.buckets[bucket_idx]
        if bucket.depth == self.depth:
            self.slots, self.depth = self.slots.repeat(2), self.depth + 1
        self.buckets[bucket_idx], upper_bucket = (
            Bucket(2 * bucket.prefix + bit, bucket.depth + 1) for bit in (0, 1)
        )
        self.slots[upper_bucket.slots(self.depth)] = len(self.buckets)
        self.buckets.append(upper_bucket)
        return len(self.buckets) - 1
