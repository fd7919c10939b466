"""Tests for multiset hash fingerprints and for pairing each document with its predecessor."""

from pyspark.sql.functions import array, lit

from shoplake.llm.corpus import with_predecessor
from shoplake.llm.fingerprints import (
    collection_fingerprints,
    subtract_paragraphs,
    fingerprint,
    inserted,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def of(*paragraphs):
    return fingerprint(lit("\n".join(paragraphs)))


def values(spark, *columns):
    return list(spark.range(1).select(array(*columns)).first()[0])


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    same = values(
        spark, of("a", "b", "b"), of("b", "a", "b"), of("b", "", "b", "a", "")
    )
    different = values(
        spark,
        of("a", "b"),
        of("a", "a", "b"),
        of("abb"),
        of(*"a" * 65_536),
        of(*"b" * 65_536),
        of(),
    )
    assert len(set(same)) == 1 and len({same[0], *different}) == 7


def test_fingerprint_supports_incremental_insert_and_delete(spark):
    updated = inserted(subtract_paragraphs(of("a", "b", "c"), lit("c\na")), lit("d"))
    assert len(set(values(spark, updated, of("b", "d")))) == 1


def test_similarity_tracks_paragraph_overlap_at_any_length(spark):
    for size in (6, 3000):
        lines = [f"line {i}" for i in range(2 * size)]
        offsets = (0, size // 3, size)
        identical, partial, disjoint = values(
            spark,
            *(
                fingerprint_similarity(of(*lines[:size]), of(*lines[i : i + size]))
                for i in offsets
            ),
        )
        assert identical == 1 and 0.3 < partial < 0.7 and 0 <= disjoint < 0.2
    assert values(
        spark, fingerprint_similarity(of(), of()), fingerprint_similarity(of(), of("a"))
    ) == [1, 0]


def test_collection_fingerprint_matches_concatenated_texts(spark, no_docs):
    texts = [generate_text(seed) for seed in range(20)]
    result = collection_fingerprints(
        with_fingerprints(documents(spark, enumerate(texts)))
    )
    assert list(result.first()) == values(spark, of(*texts))
    assert (
        collection_fingerprints(with_fingerprints(no_docs)).first().fingerprint
        == "0" * 512
    )


def test_fingerprints_edge_case_rows_without_python_udfs(odd_docs):
    result = with_fingerprints(odd_docs)
    fingerprint_by_text = {row.text: row.fingerprint for row in result.collect()}
    assert fingerprint_by_text[None] == fingerprint_by_text[""] == "0" * 512
    assert len(set(fingerprint_by_text.values())) == len(fingerprint_by_text) - 1
    assert "Python" not in physical_plan(result)


def test_pairs_each_row_with_previous_id_and_wraps_around(spark, odd_docs, no_docs):
    def get_id_pairs(docs):
        return with_predecessor(docs).select("own.doc_id", "predecessor.doc_id")

    edge_case_ids = [
        None,
        *sorted(doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None),
    ]
    assert_same_rows(
        get_id_pairs(odd_docs), zip(edge_case_ids, [edge_case_ids[-1], *edge_case_ids])
    )
    for ids in (
        [5],
        [5, 9],
        [n**3 for n in range(-50, 200)],
        [2**62 + 1001 * n for n in range(50)],
    ):
        assert_same_rows(
            get_id_pairs(documents(spark, zip(ids))), zip(ids, [ids[-1], *ids])
        )
    assert get_id_pairs(no_docs).collect() == []
