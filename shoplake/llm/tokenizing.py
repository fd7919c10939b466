"""Batch tokenization with a per-worker cache, so each distinct word is tokenized only once.

A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers, which Spark can hash
and slice cheaply and ``numpy.frombuffer(value, ID_TYPE)`` reads without copying.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoplake.llm.batches import binary_array, concat_by_offsets, to_flat_bytes

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# The cache takes about 150 bytes per chunk.
_CACHED_CHUNKS = 600_000
_LONGEST_CACHED_CHUNK = 40
_LATIN_LETTERS = list(filter(str.isalpha, map(chr, range(0x250))))

_BYTES = np.arange(256)
_IS_GAP = np.isin(_BYTES, list(b" \n"))
_IS_STOP = np.isin(_BYTES, list(b".,;:!?*#$%&"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_LEAD_WIDE_SPACE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xC2])
# Synthetic text with every kind of chunk boundary, used to check that chunking does not change a tokenizer's output.
_PROBE = "It's 12.5% of the end,  isn't it?!\nOne\n\n two;three: café & $4 #5 a*b in the U.S.A. ...\n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks and return the chunks and each text's offset into them.

    A boundary falls before a space or line feed that follows a visible character, or before punctuation that follows
    an ASCII letter or digit. Tokenizers that split on word boundaries never merge characters across these positions.
    """
    data, offsets = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(_IS_GAP[data[2:]]) + 2
    punct_idx = np.flatnonzero(_IS_STOP[data[1:]]) + 1
    prev_bytes = data[space_idx - 1]
    is_boundary[space_idx] = np.where(
        prev_bytes < 0x80,
        prev_bytes > ord(" "),
        ~_MAY_LEAD_WIDE_SPACE[data[space_idx - 2]],
    )
    is_boundary[punct_idx] = _IS_ALPHANUMERIC[data[punct_idx - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Encodes texts chunk by chunk, calling ``encode_chunks`` only for cache misses."""

    def __init__(self, encode_chunks: Callable[[Iterable[str]], Iterable[bytes]]):
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, distinct))
        misses = [i for i, chunk_ids in enumerate(ids) if chunk_ids is None]
        for i, chunk_ids in zip(
            misses,
            self._encode_chunks(distinct[i].decode() for i in misses),
            strict=True,
        ):
            ids[i] = chunk_ids
            if len(distinct[i]) <= _LONGEST_CACHED_CHUNK:
                self._known[distinct[i]] = chunk_ids
        if len(self._known) > _CACHED_CHUNKS:
            # Frequent words are cached early, so evict the newest entries first.
            while len(self._known) > _CACHED_CHUNKS * 3 // 4:
                self._known.popitem()
        return concat_by_offsets(
            pa.array(ids, pa.binary()).take(encoded.indices), offsets
        )


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each text as the ``tokenizers`` library does without special tokens, then appends ``end_id``.

    Holds the tokenizer's ``definition``, so executors need no copy of the file. Truncation and padding are disabled.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        """Load an encoder from a ``tokenizers`` JSON file."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)

    def highest_id(self) -> int:
        """Return an inclusive upper bound on the token ids this encoder produces."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            _get_worker_encoder(self.definition)(texts), id_bytes([self.end_id]), b""
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return the encoder for this worker process. Its cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    char_map = _build_char_map(tokenizer)
    tokenize = tokenizer.model.tokenize
    is_plain_word = re.compile(f" [a{''.join(map(chr, char_map)).strip()}]+").fullmatch

    def encode_text(text: str) -> bytes:
        return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_chunk(chunk: str) -> bytes:
        # Fast path: plain words can skip normalization and pre-tokenization, which dominate the library's runtime.
        if is_plain_word(chunk):
            return id_bytes([token.id for token in tokenize(chunk.translate(char_map))])
        return encode_text(chunk)

    def encode_uncached(texts: pa.Array) -> pa.Array:
        return pa.array(map(encode_text, texts.to_pylist()), pa.binary())

    encode_cached = ChunkCache(lambda chunks: map(encode_chunk, chunks))
    probes = pa.array(
        [
            _PROBE,
            *(
                f"a {token.content} b"
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    return (
        encode_cached
        if encode_cached(probes).equals(encode_uncached(probes))
        else encode_uncached
    )


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space, and each Latin letter that does not split a word, to its pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    words_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in _LATIN_LETTERS}
    letter_map = {
        ord(letter): words[0][1:-1]
        for letter, words in words_by_letter.items()
        if len(words) == 1
    }
    return letter_map | {ord(" "): "".join(pre_tokenize(" a"))[:-1]}
