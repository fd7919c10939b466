"""Tests for prefix-table BPE and chunked tokenization, using the ``tokenizers`` library as the reference."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplake.llm import bpe, tokenizing
from shoplake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shoplake.llm.tokenizing import (
    ChunkCache,
    DocumentEncoder,
    id_bytes,
    tokenizer_path,
)
from tests.llm.corpora import (
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
)

INVISIBLE_CHARS = "\N{NBSP}\N{NEXT LINE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}\x1f"
TEXT_FRAGMENTS = [
    *"aeEΣé1 \n\t.,!'$<|",
    *INVISIBLE_CHARS,
    "'s",
    "'ll",
    "the",
    "aaa",
    "  ",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    min_size=1,
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def prefix_encoder():
    return bpe.PrefixEncoder(
        json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"))
    )


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_prefix_encoder_matches_reference_bpe(texts):
    actual = ChunkCache(prefix_encoder().encode_each)(pa.array(texts))
    assert actual.to_pylist() == [
        id_bytes(library(BYTE_TOKENIZER).encode(text).ids) for text in texts
    ]


def test_prefix_encoder_matches_reference_on_single_tokens_and_adjacent_pairs():
    tokenizer = library(BYTE_TOKENIZER)
    texts = tokenizer.decode_batch(
        [[token, token + 1][: 1 + token % 2] for token in range(50_000)]
    )
    assert list(prefix_encoder().encode_each(texts)) == [
        id_bytes(tokenizer.encode(text).ids) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_chunking_preserves_token_ids(name, texts):
    actual = DocumentEncoder.from_file(tokenizer_path(name), 2)(pa.array(texts))
    assert actual.to_pylist() == [
        id_bytes([*library(name).encode(text).ids, 2]) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_cached_encoder_matches_reference_on_latin_characters(name):
    encoder = tokenizing._get_worker_encoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )
    texts = [
        f"x {char} {char}ab ab{char} A{char}{char}b"
        for char in map(chr, range(0x20, 0x380))
    ]
    assert isinstance(encoder, ChunkCache)
    assert encoder(pa.array(texts)).to_pylist() == [
        id_bytes(library(name).encode(text).ids) for text in texts
    ]


def test_add_prefix_space_disables_chunking():
    tokenizer_json = (
        library(BYTE_TOKENIZER)
        .to_str()
        .replace('"add_prefix_space":false', '"add_prefix_space":true')
    )
    expected = id_bytes(
        [*Tokenizer.from_str(tokenizer_json).encode("one, two.").ids, 0]
    )
    assert DocumentEncoder(tokenizer_json, 0)(pa.array(["one, two."])).to_pylist() == [
        expected
    ]


def test_chunk_cache_stays_correct_within_size_limit(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_CHUNKS", 40)
    chunk_cache = ChunkCache(
        lambda chunks: [chunk.upper().encode() for chunk in chunks]
    )
    for seed in range(5):
        assert chunk_cache(pa.array([generate_text(seed)])).to_pylist() == [
            generate_text(seed).upper().encode()
        ]
        assert len(chunk_cache._known) <= 40


def test_edge_case_rows_match_reference_and_round_trip(odd_docs, no_docs):
    path = tokenizer_path(BYTE_TOKENIZER)
    rows = bpe.decode(bpe.encode(odd_docs, path), path).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row, ids in zip(
        rows, get_reference_token_ids(BYTE_TOKENIZER, [row.text for row in rows])
    ):
        assert (row.token_ids, row.decoded, row.score) == (
            id_bytes(ids),
            row.text or "",
            "mine",
        )
    assert bpe.decode(bpe.encode(no_docs, path), path).collect() == []


def test_decode_matches_reference_on_invalid_utf8_and_unknown_ids(spark):
    cases = [[127], [64, 127, 65], [64, 99_999, 65], [50_256], []]
    df = spark.createDataFrame(
        [*((id_bytes(ids),) for ids in cases), (None,)], "token_ids binary"
    )
    expected = [
        library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in [*cases, []]
    ]
    assert [
        row.decoded for row in bpe.decode(df, tokenizer_path(BYTE_TOKENIZER)).collect()
    ] == expected


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(no_docs, tokenizer_path(WORD_TOKENIZER))
