"""Tests for the predefined corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoplake.llm import queries, queries_sql
from shoplake.llm.tokenizing import id_bytes
from tests.helpers import arrow_table, assert_same_rows, read_table_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def texts(tiny_data):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(tiny_data, "documents")
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, data, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data}/documents.parquet").create_view("documents")
        expected = connection.sql(sql)
        result = query(spark, data)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "prediction", "table", "label", "folds", "fold"),
    [
        (queries.quality_scores, "predicted", "labels", "quality", 5, 0),
        (queries.predicted_languages, "lang_pred", "documents", "lang", 4, 2),
    ],
)
def test_holdout_accuracy_meets_threshold(
    spark, data, query, prediction, table, label, folds, fold
):
    true_labels = {row["doc_id"]: row[label] for row in read_table_rows(data, table)}
    rows = query(spark, data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    correct = [
        row[prediction] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 50


def test_token_digests_match_reference_tokenizer(spark, tiny_data, texts):
    def sha256(content):
        return hashlib.sha256(content).hexdigest()

    ids = dict(
        zip(texts, get_reference_token_ids(queries.BYTE_TOKENIZER, texts.values()))
    )
    expected = [
        (doc_id, len(ids[doc_id]), sha256(id_bytes(ids[doc_id])), sha256(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, tiny_data), expected)
    for piece in queries.packed_pieces(spark, tiny_data).collect():
        doc_tokens = [*ids[piece.doc_id], 0]
        assert piece.doc_tokens == len(doc_tokens)
        assert piece.ids_crc32 == zlib.crc32(
            id_bytes(doc_tokens[piece.start : piece.start + piece.length])
        )
    checksums = [
        row.ids_crc32
        for row in queries.stored_tokens(spark, tiny_data).orderBy("start").collect()
    ]
    assert checksums == [
        zlib.crc32(id_bytes([*doc_tokens, 2]))
        for doc_tokens in get_reference_token_ids(
            queries.WORD_TOKENIZER, texts.values()
        )
    ]


def test_assigns_eight_shards_balanced_by_size(spark, data):
    sizes = dict(
        queries.shard_assignment(spark, data).groupBy("shard").sum("size").collect()
    )
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )


def test_each_stage_drops_only_its_target_document(spark, data):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data, "labels") if row["quality"] == 1
    }
    high_quality_texts = (
        row["text"]
        for row in read_table_rows(data, "documents")
        if row["doc_id"] in high_quality_ids
    )
    clean = list(
        {text[400:440]: text for text in high_quality_texts if len(text) > 900}.values()
    )[:12]
    # One synthetic bad document for each filtering stage.
    bad_docs = {
        20: "404 -- 500",
        21: clean[0].upper().replace(" ", "!! "),
        -1: clean[1],
        22: f"{clean[2]} and more",
    }
    docs = with_clashing_columns(
        documents(spark, [*enumerate(clean), *bad_docs.items()])
    )
    for (_, stage), bad_doc_id in zip(corpus_pipeline.STAGES, bad_docs):
        filtered_docs = stage(spark, docs, data).checkpoint()
        assert filtered_docs.columns == docs.columns
        assert_same_rows(
            filtered_docs, [row for row in docs.collect() if row.doc_id != bad_doc_id]
        )
        docs = filtered_docs


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_packs_each_text_containing_letters_once(spark, tmp_path, rows):
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet")
    pq.write_table(
        arrow_table("doc_id bigint, quality int", []), tmp_path / "labels.parquet"
    )
    token_counts = Counter()
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        token_counts[piece.doc_id] += piece.length
    valid_texts = {
        doc_id: text for doc_id, text in rows if any(map(str.isalpha, text or ""))
    }
    assert token_counts == {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(
            valid_texts,
            get_reference_token_ids(queries.BYTE_TOKENIZER, valid_texts.values()),
        )
    }
