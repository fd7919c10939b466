"""Tests for exact deduplication with the extendible hash index, using a plain group-by as the reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from shoplake.llm import exact_dedup
from shoplake.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from shoplake.llm.hash_directory import HashDirectory
from shoplake.session import using_settings
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return [
        (key, keep_ids[text], len(ids), key == keep_ids[text])
        for text, ids in groups.items()
        for key in ids
    ]


def test_splits_only_overflowing_buckets_and_doubles_directory():
    directory = HashDirectory()
    affected_buckets = directory.make_room(
        np.array([6, 6, 0, 0, 1, 2, 3, 4]), capacity=10
    )
    assert directory.depth == 3 and len(affected_buckets) == 3
    slot_buckets = [directory.buckets[bucket_id][:3] for bucket_id in directory.slots]
    assert slot_buckets == [(0, 3, 6), (1, 3, 6), *[(1, 2, 0)] * 2, *[(1, 1, 10)] * 4]


@pytest.mark.parametrize("key_bits", [64, 3])
def test_resolves_hash_collisions_by_comparing_bytes(
    spark, tmp_path, large_table_plans, key_bits
):
    near_duplicates = ["Hot", "hot ", "é", "e\N{COMBINING ACUTE ACCENT}"]
    rows = list(
        enumerate(
            [
                *(generate_text(seed % 40, 9) for seed in range(100)),
                *["hot"] * 50,
                *near_duplicates,
            ]
        )
    )
    index = TextIndex(spark, str(tmp_path), bucket_bytes=1500, key_bits=key_bits)
    docs = documents(spark, rows)
    index.insert(docs)
    assert_same_rows(
        index.mark(docs).select(*RESULT_COLUMNS), reference_exact_dedup(rows)
    )
    assert len(index.directory().buckets) > 4 and index.entries().count() == 45


def test_incremental_insert_rewrites_only_affected_buckets(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=3000)
    batches = [
        [(n, generate_text(n, 9)) for n in range(60)],
        [(99, generate_text(5, 9))],
        [(100 + n, generate_text(n, 9)) for n in range(150)],
    ]
    bucket_dirs = []
    for batch in batches:
        index.insert(documents(spark, batch))
        bucket_dirs.append({bucket.folder for bucket in index.directory().buckets})
    assert (
        len(bucket_dirs[0] - bucket_dirs[1]) == 1
        and len(bucket_dirs[2]) > len(bucket_dirs[1]) > 2
    )
    rows = sum(batches, [])
    assert_same_rows(
        index.mark(documents(spark, rows)).select(*RESULT_COLUMNS),
        reference_exact_dedup(rows),
    )


@pytest.mark.parametrize("key_bits", [64, 3])
def test_buckets_grow_instead_of_splitting_at_max_depth(spark, tmp_path, key_bits):
    rows = [(doc_id, generate_text(doc_id % 70, 9)) for doc_id in range(200)]
    index = TextIndex(
        spark, str(tmp_path), bucket_bytes=300, key_bits=key_bits, max_depth=1
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        index.insert(documents(spark, rows[:120]))
        index.insert(documents(spark, rows[120:]))
    assert len(index.directory().slots) == 2 and index.entries().count() == 70
    assert_same_rows(
        index.mark(documents(spark, rows)).select(*RESULT_COLUMNS),
        reference_exact_dedup(rows),
    )


def test_pre_aggregates_duplicates_within_a_task():
    entries = [
        {"key": 1, "link": 0, "keep_id": doc_id, "group_size": 1, "content": b"hot"}
        for doc_id in range(500)
    ]
    (merged,) = exact_dedup._merge_duplicate_batches(
        [pa.RecordBatch.from_pylist(entries)] * 3, max_bytes=1000
    )
    assert merged.to_pylist() == [
        {"key": 1, "link": 0, "keep_id": 499, "group_size": 1500, "content": b"hot"}
    ]


def test_marks_and_deduplicates_edge_case_rows(odd_docs, no_docs):
    assert_same_rows(
        mark_exact_duplicates(odd_docs).select(*RESULT_COLUMNS),
        reference_exact_dedup(make_edge_case_rows()),
    )
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_same_rows(
        deduplicated, odd_docs.filter("text IS NOT NULL").distinct().collect()
    )
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_reads_deduplicated_rows_unchanged_from_index_without_join(
    spark, large_table_plans
):
    text_expr = "CASE id % 4 WHEN 0 THEN '' WHEN 1 THEN NULL WHEN 2 THEN 'same' ELSE CAST(X'61FF' AS STRING) END"
    # The 0xFF byte deliberately makes the synthetic text invalid UTF-8.
    docs = spark.range(12).selectExpr(
        "named_struct('tags', array(id, NULL), 'counts', map(id, 'x')) AS `a.b`",
        f"{text_expr} AS Text",
        "CAST(id AS INT) AS doc_id",
        "timestamp_micros(1793512800000001 + id) AS key",
        "CAST(id / 7 AS DECIMAL(30, 20)) AS content",
        "CAST(X'FF' AS STRING) AS column_0",
        "NULL AS link",
    )
    deduplicated = drop_exact_duplicates(docs)

    def serialize_rows(df):
        return df.select(to_json(struct("*")), F.hex("text"), F.hex("column_0"))

    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        serialize_rows(deduplicated),
        serialize_rows(docs.filter("doc_id > 8")).collect(),
    )
    assert deduplicated.inputFiles() and all(
        "/owner=" in file for file in deduplicated.inputFiles()
    )
    assert "Join" not in deduplicated._jdf.queryExecution().executedPlan().toString()


def test_passthrough_columns_come_from_max_id_across_batches(spark, tmp_path):
    old = [(5, "a", "old"), (6, "b", "old"), (None, "c", "old")]
    new = [(9, "a", "new"), (1, "b", "new"), (0, "c", None)]
    old_df, new_df = (
        spark.createDataFrame(rows, "doc_id long, text string, crawl string")
        for rows in (old, new)
    )
    index = TextIndex(
        spark, str(tmp_path), key_bits=1, carried=(old_df.schema["crawl"],)
    )
    index.insert(old_df)
    index.insert(new_df)
    assert_same_rows(
        index.entries().select("keep_id", "crawl"), [(9, "new"), (6, "old"), (0, None)]
    )
    assert_same_rows(
        index.mark(new_df).select(*RESULT_COLUMNS),
        [(9, 9, 2, True), (1, 6, 2, False), (0, 0, 2, True)],
    )
