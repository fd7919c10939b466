"""Training corpus pipeline: language ID, quality filtering, exact and near deduplication, and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the last is a filter that
returns the retained rows unchanged. Both classifiers are trained on the labelled tables in ``sf_dir``.
See each operator for handling of nulls, empty text, duplicate rows and extra columns. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import exact_dedup, language, near_dedup, packing, quality
from shoplake.llm.corpus import read_documents, read_labels
from shoplake.llm.queries import BYTE_TOKENIZER
from shoplake.llm.tokenizing import DocumentEncoder, tokenizer_path
from shoplake.session import new_work_folder
from shoplake.sources.storage import StoragePath

# Single-line marker files that record a run's source path and each stage's successful attempt.
_SOURCE_FILE = "_source"
_FINISHED_FILE = "_finished"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no text, no letters or no dominant language."""
    return language.filter_by_language_score(
        docs, language.train(read_documents(spark, sf_dir))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All are kept if there are no training labels."""
    return quality.filter_by_quality(
        docs, quality.train(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, append EOS token 0, and pack into 1,024-token sequences. Return segments with their IDs."""
    return packing.pack(
        docs,
        DocumentEncoder.from_file(tokenizer_path(BYTE_TOKENIZER), end_id=0),
        capacity=1024,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet under ``folder``.

    ``folder`` defaults to a new path in the shared folder. Pass the folder of an interrupted run to resume after its
    last completed stage; the source tables must be unchanged. Output from failed attempts is ignored.
    """
    results = StoragePath(spark, folder or new_work_folder(spark, "corpus"))
    _bind_results_to_source(results, StoragePath(spark, sf_dir).absolute())
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = results / name
        if not (stage_dir / _FINISHED_FILE).exists():
            attempt_dir = stage_dir.new_child("attempt")
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.uri)
            stage_dir.put_line(_FINISHED_FILE, attempt_dir.name)
        docs = spark.read.parquet(
            (stage_dir / (stage_dir / _FINISHED_FILE).first_line()).uri
        )
    return docs


def _bind_results_to_source(results: StoragePath, source: str) -> None:
    """Record or verify the source path of a results folder, so a run never reuses another corpus's stage outputs."""
    if not (results / _SOURCE_FILE).exists():
        results.put_line(_SOURCE_FILE, source)
    elif (recorded_source := (results / _SOURCE_FILE).first_line()) != source:
        raise ValueError(f"{results.uri} belongs to a run over {recorded_source}.")
