"""Tests for bit-packed token files: binary layout, round trips and random access."""

from itertools import accumulate

import numpy as np
import pytest

from shoplake.llm.queries import WORD_TOKENIZER
from shoplake.llm.token_files import (
    MAGIC,
    pack_bits,
    read_tokens,
    unpack_bits,
    write_tokens,
)
from shoplake.llm.tokenizing import DocumentEncoder, id_bytes, tokenizer_path
from tests.llm.corpora import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
)


def make_encoder(end_id=2):
    return DocumentEncoder.from_file(tokenizer_path(WORD_TOKENIZER), end_id)


def test_packs_ids_least_significant_bit_first():
    assert pack_bits(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])


@pytest.mark.parametrize("width", range(1, 33))
def test_every_bit_width_round_trips(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 101)
    packed = pack_bits(ids, width)
    assert len(packed) == -(-101 * width // 8)
    assert unpack_bits(packed, width, 101).tolist() == ids.tolist()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_docs, tmp_path):
    store_dir = tmp_path / "a store 100%"
    write_tokens(odd_docs, make_encoder(), str(store_dir))
    # Simulate a partial file left by a task whose executor was lost.
    (store_dir / "ids" / "000000-abandoned.bin").write_bytes(b"half written")

    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0]))
    ids = [
        [*tokens, 2]
        for tokens in get_reference_token_ids(
            WORD_TOKENIZER, [text for _, text in rows]
        )
    ]
    starts = [0, *accumulate(map(len, ids))]
    expected = [
        (row[0], start, len(tokens), id_bytes(tokens))
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert read_tokens(spark, str(store_dir)).orderBy("start").collect() == expected
    with pytest.raises(FileExistsError):
        write_tokens(odd_docs, make_encoder(), str(store_dir))


def test_files_use_minimum_bit_width_and_support_range_reads(spark, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(40)]
    write_tokens(
        documents(spark, enumerate(texts)), make_encoder(end_id=70_000), str(tmp_path)
    )
    stream = [
        token
        for ids in get_reference_token_ids(WORD_TOKENIZER, texts)
        for token in [*ids, 70_000]
    ]

    file_contents = [file.read_bytes() for file in (tmp_path / "ids").iterdir()]
    assert {content[:9] for content in file_contents} == {MAGIC + bytes([17])}
    assert (
        0
        <= sum(len(content) - 9 for content in file_contents) - len(stream) * 17 / 8
        < len(file_contents)
    )
    for start, end in [
        (0, 1),
        (3, 700),
        (1001, 1002),
        (len(stream) - 5, len(stream) + 9),
    ]:
        rows = read_tokens(spark, str(tmp_path), start, end).orderBy("start").collect()
        assert rows[0].start == start
        assert b"".join(row.token_ids for row in rows) == id_bytes(stream[start:end])


def test_empty_input_produces_empty_store(spark, no_docs, tmp_path):
    write_tokens(no_docs, make_encoder(), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
