"""Word splitting and hashing for batches of texts. Each distinct word is stored and processed only once."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoplake.llm.batches import (
    to_flat_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)


class Words(NamedTuple):
    """Dictionary-encoded words, in order: ``codes`` index into ``vocabulary``; ``offsets`` mark text boundaries."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace into non-empty, dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    flat_words = word_lists.flatten()
    non_empty = pc.binary_length(flat_words).to_numpy() > 0
    encoded = flat_words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def subword_hashes(
    vocabulary: pa.Array,
    ngram_sizes: Collection[int],
    affix_sizes: Collection[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 64-bit hash of every character n-gram, prefix and suffix in the vocabulary.

    Each word is padded with a space on both sides. Padding counts towards n-gram length but not affix length.
    """
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        to_flat_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    segment_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    is_padding = code_points == ord(" ")
    rolling_hash = np.zeros(len(code_points), np.uint64)
    word_indices, hashes = [], []
    for size in range(
        1, max([*ngram_sizes, *(length + 1 for length in affix_sizes)]) + 1
    ):
        first = slice(max(0, len(code_points) - size + 1))
        last = slice(size - 1, None)
        rolling_hash = splitmix64(rolling_hash[first] + code_points[last])
        if size in ngram_sizes or size - 1 in affix_sizes:
            mask = segment_ids[first] == segment_ids[last]
            if size not in ngram_sizes:
                mask &= is_padding[first] | is_padding[last]
            word_indices.append(segment_ids[first][mask])
            hashes.append(rolling_hash[mask])
    return np.concatenate(word_indices), np.concatenate(hashes)
