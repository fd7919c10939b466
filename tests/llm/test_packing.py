"""Tests for online sequence packing: hand-computed placements and lossless token ID round trips."""

from collections import Counter
from itertools import accumulate, groupby
from operator import attrgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm.packing import OpenWindows, Piece, pack, padded_sequences
from shoplake.llm.queries import BYTE_TOKENIZER
from shoplake.llm.tokenizing import DocumentEncoder, id_bytes, tokenizer_path
from tests.llm.corpora import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder.from_file(tokenizer_path(BYTE_TOKENIZER), end_id=0)


def make_pieces(*lengths):
    return [
        Piece(doc_id, 0, length, id_bytes(range(length)))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_uses_best_fit_and_evicts_fullest_window():
    packer = OpenWindows(capacity=10, limit=2, max_gap=10)
    assert get_piece_lengths(packer.fill(make_pieces(5, 7, 2, 6, 4))) == [
        [7, 2],
        [6, 4],
    ]
    assert get_piece_lengths(packer.windows) == [[5]]


def test_splits_next_document_when_gap_exceeds_max_gap():
    packer = OpenWindows(capacity=10, limit=1, max_gap=1)
    assert get_piece_lengths(
        [*packer.fill(make_pieces(6, 7, 6, 5)), *packer.drain()]
    ) == [[6, 4], [3, 6], [5]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.integers(0, 16))
def test_respects_window_and_gap_limits_without_losing_tokens(lengths, limit, max_gap):
    packer, closed_windows = OpenWindows(16, limit, max_gap), []
    for piece in make_pieces(*lengths):
        closed_windows += packer.fill([piece])
        assert len(packer.windows) <= limit
    closed_windows += packer.drain()
    assert all(
        16 - max_gap <= sum(window) <= 16
        for window in get_piece_lengths(closed_windows)[:-1]
    )
    packed = sorted(piece for window in closed_windows for piece in window.pieces)
    assert b"".join(piece.token_ids for piece in packed) == b"".join(
        piece.token_ids for piece in make_pieces(*lengths)
    )


def test_packs_each_token_once_into_contiguous_sequences(spark, encoder):
    rows = [
        *make_edge_case_rows(),
        *((100 + seed, generate_text(seed, 3 * seed)) for seed in range(150)),
    ]
    pieces = pack(
        with_clashing_columns(documents(spark, rows)),
        encoder,
        capacity=256,
        open_windows=4,
    ).collect()

    encoded = zip(
        rows, get_reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    )
    expected = Counter(
        (row[0], i, id_bytes([token]))
        for row, ids in encoded
        for i, token in enumerate([*ids, 0])
    )
    token_positions = ((piece, i) for piece in pieces for i in range(piece.length))
    assert (
        Counter(
            (p.doc_id, p.start + i, p.token_ids[4 * i : 4 * i + 4])
            for p, i in token_positions
        )
        == expected
    )

    sequence_lengths = []
    for _, group in groupby(
        sorted(pieces, key=attrgetter("sequence_id", "offset")),
        attrgetter("sequence_id"),
    ):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in group))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) == 256 and sorted(sequence_lengths)[1] >= 256 - 16


def test_pads_sequences_unless_length_is_power_of_two(spark, encoder):
    def pack_single_sequence(text):
        return padded_sequences(
            pack(documents(spark, [(1, text)]), encoder, capacity=8), 8, pad_id=9
        ).first()

    assert pack_single_sequence("a a").token_ids == id_bytes(
        [64, 257, 0, 9, 9, 9, 9, 9]
    )
    assert pack_single_sequence("a a a").token_ids == id_bytes([64, 257, 257, 0])


def test_empty_input_produces_no_pieces(no_docs, encoder):
    assert pack(no_docs, encoder).collect() == []
