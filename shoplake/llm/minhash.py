"""Word shingling, SuperMinHash signatures (Ertl, 2017), and exact Jaccard comparison for small groups of sets."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import count, pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.batches import lengths_to_offsets, offsets_to_segment_ids, splitmix64
from shoplake.llm.words import split_words, word_hashes

# A signature value is an element's rank for that position, followed by random bits that break ties.
_RANK_SHIFT = 48
_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Pad each text with zeros so that shingles never cross text boundaries.
    padded_offsets = lengths_to_offsets(lengths + size)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[
        np.arange(len(words.codes)) + size * offsets_to_segment_ids(words.offsets)
    ] = word_hashes(words.vocabulary)[words.codes]
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])
    shingle_counts = np.minimum(lengths, np.maximum(1, lengths - size + 1))
    return [
        _distinct(shingles[start : start + num_shingles])
        for start, num_shingles in zip(padded_offsets.tolist(), shingle_counts.tolist())
    ]


def minhash_signatures(sets: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``length`` values for each set.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity.

    Each element has its own permutation of the positions, and each position keeps the lowest-ranked element. No
    element can rank low everywhere, so the minima are spread more evenly than with independent hashes, which reduces
    the variance by up to half. A set is finished once all positions are filled, since later ranks cannot be smaller.
    Each permutation is a random start and stride modulo a prime: any two ranks are distributed as in a full random
    permutation, which gives the same variance without a permutation table per element.
    """
    prime = next(
        n
        for n in count(max(2, length))
        if all(n % factor for factor in range(2, isqrt(n) + 1))
    )
    minima = np.full((len(sets), prime), _UNSET)
    elements = np.concatenate(sets)
    set_ids = offsets_to_segment_ids(
        lengths_to_offsets([len(members) for members in sets])
    )
    positions = ((elements >> 32) % prime).astype(np.int64)
    strides = (1 + (elements & 0xFFFFFFFF) % (prime - 1)).astype(np.int64)
    for rank in range(prime):
        values = (splitmix64(elements + rank) >> (64 - _RANK_SHIFT)) | (
            rank << _RANK_SHIFT
        )
        np.minimum.at(minima.ravel(), set_ids * prime + positions, values)
        unfinished = (minima.max(axis=1) == _UNSET)[set_ids]
        if not unfinished.any():
            break
        elements = elements[unfinished]
        set_ids = set_ids[unfinished]
        strides = strides[unfinished]
        positions = (positions[unfinished] + strides) % prime
    # Adjacent positions have correlated ranks, so permute them before LSH banding.
    return minima[:, np.argsort(splitmix64(np.arange(prime, dtype=np.uint64)))[:length]]


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` LSH bands, and hash each band together with its index."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64(splitmix64(keys) + values)
    return keys.view(np.int64)


def union_similar_groups(
    sets: Sequence[np.ndarray], groups: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the ``groups`` of any two non-empty sets whose Jaccard similarity is at least ``threshold``.

    Uses quick-find union-find, keeping the smaller group id. Pairs are skipped if they are already in the same group,
    or if an upper bound on their overlap (the elements that also occur in any other set) is too small.
    """

    def meets_threshold(overlap: np.ndarray, sum_of_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (sum_of_sizes - overlap) * threshold.numerator
        )

    sizes = np.array([len(members) for members in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_codes = [
        set_codes[counts[set_codes] > 1]
        for set_codes in (
            codes[start:end] for start, end in pairwise(lengths_to_offsets(sizes))
        )
    ]
    shared_counts = np.array([len(members) for members in shared_codes])
    groups = groups.copy()
    last_seen_in = np.full(len(counts), -1)
    for i in range(1, len(sets)):
        can_match = meets_threshold(
            np.minimum(shared_counts[:i], shared_counts[i]), sizes[:i] + sizes[i]
        )
        if len(candidates := np.flatnonzero(can_match & (groups[:i] != groups[i]))):
            last_seen_in[shared_codes[i]] = i
            hits = (
                last_seen_in[np.concatenate([shared_codes[j] for j in candidates])] == i
            )
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(shared_counts[candidates])[:-1], dtype=np.int64
            )
            group_ids = groups[
                [
                    i,
                    *candidates[
                        meets_threshold(overlaps, sizes[candidates] + sizes[i])
                    ],
                ]
            ]
            groups[np.isin(groups, group_ids)] = group_ids.min()
    return groups


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
