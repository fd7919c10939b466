"""Byte-level BPE using dynamic programming over prefixes instead of repeated merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: the pair's
concatenated text encodes to those two tokens. Each prefix of a word therefore has a unique last token: the
vocabulary suffix that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds
those suffixes in one pass, and backtracking by token length from the end of the word recovers the encoding
(van Antwerpen and Neubeck, 2024).

Encoding and decoding are both row-wise column functions and require no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from shoplake.llm.batches import make_arrow_udf, concat_by_offsets, to_flat_bytes
from shoplake.llm.corpus import valid_utf8_text
from shoplake.llm.tokenizing import ID_BYTES, ID_TYPE, ChunkCache, id_bytes

# In a vocabulary file these bytes map to the same code point; all others map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)
_BYTE_TO_CODEPOINT = {byte: codepoint for codepoint, byte in _CODEPOINT_TO_BYTE.items()}
# Fast path: most chunks are a single word of Latin letters and need no further pre-tokenization.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")
_PAIR_CACHE_SIZE = 1 << 17
_NO_MERGE_RANK = 1 << 62


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, the full ``text`` tokenized and packed as little-endian unsigned 32-bit integers.

    The ids match those of the ``tokenizers`` library; special tokens in the text are encoded as such. Null or
    empty text produces no ids. All rows and other columns are preserved; an existing ``token_ids`` is replaced.
    """
    definition = _read_definition(tokenizer_file)
    encode_udf = make_arrow_udf(
        lambda texts: _get_worker_encoder(definition)(texts), "binary"
    )
    return docs.withColumn("token_ids", encode_udf(valid_utf8_text()))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``token_ids``.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    bytes_by_id = _token_bytes_by_id(json.loads(_read_definition(tokenizer_file)))
    unknown_id = max(bytes_by_id) + 1
    lookup_table = pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(unknown_id + 1)],
        pa.binary(),
    )

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(token_ids.fill_null(b""))
        return concat_by_offsets(
            lookup_table.take(np.minimum(data.view(ID_TYPE), unknown_id)),
            offsets // ID_BYTES,
        )

    return df.withColumn(
        "decoded",
        make_valid_utf8(
            make_arrow_udf(decode_ids, "binary")("token_ids").cast("string")
        ),
    )


class PrefixEncoder:
    """BPE encoder holding the automaton and merge tables for a vocabulary that maps each byte to one character."""

    def __init__(self, tokenizer: dict):
        vocab = tokenizer["model"]["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Word boundaries depend on the Unicode version, so use the tokenizers library's own pre-tokenizer.
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        # Maps each token id to the (rank, left id, right id) of the merge that produces it. Single bytes have rank -1.
        self._origin = {
            token_id: (-1, token_id, token_id)
            for text, token_id in vocab.items()
            if len(text) == 1
        }
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if all(token_id in self._origin for token_id in pair) and self._test_pair(
                *pair
            ):
                self._rank_of_pair[pair] = rank
                self._origin[vocab[left + right]] = (rank, *pair)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)
        self._suffixes = ahocorasick.Automaton()
        for text, token_id in vocab.items():
            if token_id in self._origin:
                self._suffixes.add_word(text, (token_id, len(text)))
        self._suffixes.make_automaton()

    def encode_each(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each text."""
        for text in texts:
            if _PLAIN_WORD_PATTERN.fullmatch(text):
                yield id_bytes(
                    self._encode_word(
                        text.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                )
            else:
                yield id_bytes(
                    [
                        token_id
                        for part in self._special.split(text)
                        for token_id in self._encode_part(part)
                    ]
                )

    def _encode_part(self, part: str) -> list[int]:
        if part in self._special_ids:
            return [self._special_ids[part]]
        return [
            token_id
            for word, _ in self._split_words(part)
            for token_id in self._encode_word(word)
        ]

    def _encode_word(self, word: str) -> list[int]:
        is_compatible = self._compatible
        # The (id, length) of each prefix's last token. The length is the backpointer to the preceding prefix.
        last_tokens: list[tuple[int, int]] = []
        for end, match in self._suffixes.iter(word):
            if end == len(last_tokens):
                token_id, length = match
                if length > end or is_compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens.append(match)
        token_ids, end = [], len(word) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            token_ids.append(token_id)
            end -= length
        return token_ids[::-1]

    def _test_pair(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible.

        Undoes their merges in descending rank order, checking that no merge across the boundary takes priority.
        """
        rank_limit = _NO_MERGE_RANK
        while self._rank_of_pair.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so one across the boundary would take priority over this one.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> ChunkCache:
    return ChunkCache(PrefixEncoder(json.loads(definition)).encode_each)


def _token_bytes_by_id(tokenizer: dict) -> dict[int, bytes]:
    vocab_items = tokenizer["model"]["vocab"].items()
    bytes_by_id = {
        token_id: text.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        for text, token_id in vocab_items
    }
    return bytes_by_id | {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }


def _read_definition(path: str) -> str:
    """Return the contents of a ``tokenizers`` JSON file after validating that it defines a plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    splitter = tokenizer["pre_tokenizer"] or {}
    valid_model = model["type"] == "BPE" and not any(
        map(model.get, _UNSUPPORTED_OPTIONS)
    )
    valid_splitter = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    # A special token must not span chunks or match the plain-word pattern.
    valid_special_tokens = all(
        re.fullmatch(r"[<\[][\w>|/\]-]+", token["content"])
        and not any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
        for token in tokenizer["added_tokens"]
    )
    if tokenizer["normalizer"] or not (
        valid_model and valid_splitter and valid_special_tokens
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition
