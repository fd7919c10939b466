"""Tests for SuperMinHash and for near-duplicate grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import minhash, near_dedup
from shoplake.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def get_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def reference_near_dedup(rows, size):
    shingles = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(set(shingles) - {None}, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            labels = components[a], components[b]
            components = {
                doc_id: min(labels) if label in labels else label
                for doc_id, label in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def mutate_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_sets_have_one_hash_per_distinct_shingle(size):
    texts = [
        text or "" for text in (*EDGE_CASE_TEXTS, "A b\va B\x0cé É", " a a a a a a a ")
    ]
    assert list(map(len, minhash.shingle_sets(pa.array(texts), size))) == [
        len(get_shingles(text, size)) for text in texts
    ]


def test_signatures_are_unbiased_with_lower_variance_than_independent_hashes():
    hashes = np.random.default_rng(0).integers(0, 2**64, (1500, 40), np.uint64)
    estimates = (
        minhash.minhash_signatures(hashes[:, :30], 128)
        == minhash.minhash_signatures(hashes[:, 10:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_early_termination_does_not_change_signatures():
    hashes = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    assert (
        minhash.minhash_signatures([hashes], 64)
        == minhash.minhash_signatures(hashes[:, None], 64).min(axis=0)
    ).all()


def test_jaccard_threshold_is_exact_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    spans = [(0, 101), (0, 81), (0, 65), (0, 52), (100, 200), (100, 179)]
    rows = list(enumerate(" ".join(words[start:end]) for start, end in spans))
    result = near_duplicate_groups(documents(spark, rows), Similarity(shingle_words=2))
    assert [row.component_id for row in result.orderBy("doc_id").collect()] == [
        0,
        0,
        0,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("few_blocks", [0, 1000], ids=["regrouped", "block by block"])
def test_finds_all_matches_in_skewed_buckets(
    spark, large_table_plans, monkeypatch, few_blocks
):
    monkeypatch.setattr(near_dedup, "_FEW_BLOCKS", few_blocks)
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 150)
    near_duplicates = [mutate_text(base_text, seed, seed % 6) for seed in range(70)]
    # These collide in most LSH bands, but each meets the similarity threshold only with its paired document.
    colliding_texts = [
        f"{shared_passage} {generate_text(100 + seed // 2, 22)} own{seed}"
        for seed in range(50)
    ]
    texts = [
        *near_duplicates,
        *colliding_texts,
        *[generate_text(3)] * 60,
        *(generate_text(seed) for seed in range(10, 30)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result = near_duplicate_groups(
        documents(spark, rows), Similarity(bands=8, rows=1, tile_load=8000)
    )
    assert_same_rows(result, reference_near_dedup(rows, 5))


def test_prefix_filter_keeps_pairs_at_threshold_and_prunes_false_positives(spark):
    def make_text(shared_ids, num_unique, prefix):
        return " ".join(
            [
                *(f"w{i}" for i in shared_ids),
                *(f"{prefix}{i}" for i in range(num_unique)),
            ]
        )

    at_threshold = [
        make_text(range(80), 0, "a"),
        make_text(range(80), 20, "b"),
        *(make_text(range(100, 180), 10, prefix) for prefix in "cd"),
    ]
    below_threshold = [make_text(range(200, 280), 11, f"page{i}-") for i in range(100)]
    docs = documents(spark, enumerate(at_threshold + below_threshold))
    members = docs.selectExpr("doc_id", "1 AS load", "doc_id AS component")
    candidates = near_dedup._apply_prefix_filter(
        members, docs, Similarity(shingle_words=1)
    )
    assert_same_rows(
        candidates.select("hub", "doc_id"), [(~0, 0), (~0, 1), (~2, 2), (~2, 3)]
    )


def test_groups_edge_case_rows_and_keeps_lowest_id_per_group(spark, no_docs):
    rows = [
        *make_edge_case_rows(),
        (8, "SAID \t twice"),
        (9, mutate_text(EDGE_CASE_TEXTS[-1], 1, 200)),
        (10, ""),
        (11, "nobody wrote this"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = reference_near_dedup(rows, 5)
    assert_same_rows(near_duplicate_groups(docs), expected)
    dropped_ids = {
        doc_id for doc_id, _, _, is_canonical in expected if not is_canonical
    }
    assert len(dropped_ids) == 2
    assert_same_rows(
        drop_near_duplicates(docs),
        [row for row in docs.collect() if row.doc_id not in dropped_ids],
    )
    assert near_duplicate_groups(no_docs).collect() == []
