"""Predefined corpus queries, each a function of ``(spark, data_dir)`` over the full ``documents`` table.

Each applies one operator and returns digests instead of large texts and token ids, so runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, octet_length, sha2, xxhash64

from shoplake.llm import (
    bpe,
    exact_dedup,
    language,
    near_dedup,
    packing,
    quality,
    sharding,
    token_files,
)
from shoplake.llm.corpus import in_fold, read_documents, read_labels, text_or_empty
from shoplake.llm.tokenizing import ID_BYTES, DocumentEncoder, tokenizer_path
from shoplake.session import new_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = quality.train(docs, read_labels(spark, data_dir).filter(~held_out))
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = language.train(docs.filter(~held_out))
    return language.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained from its group of exact duplicates."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return exact_dedup.mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group using two-word shingles."""
    return near_dedup.near_duplicate_groups(
        read_documents(spark, data_dir), near_dedup.Similarity(shingle_words=2)
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, split by language, source and size."""
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return sharding.assign_shards(
        metadata, ["lang", "source", "size"], group="text_hash", shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    encoder = DocumentEncoder.from_file(tokenizer_path(BYTE_TOKENIZER), end_id=0)
    pieces = packing.pack(read_documents(spark, data_dir), encoder, capacity=1024)
    return pieces.select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        expr(f"octet_length(token_ids) div {ID_BYTES}").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them back as one row per document."""
    folder = new_work_folder(spark, "tokens")
    encoder = DocumentEncoder.from_file(tokenizer_path(WORD_TOKENIZER), end_id=2)
    token_files.write_tokens(read_documents(spark, data_dir), encoder, folder)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def _ids_crc32() -> Column:
    return crc32("token_ids").alias("ids_crc32")
