"""Tests that jobs produce complete results after injected task failures and interrupted runs."""

from collections import defaultdict

import pytest
from pyspark import TaskContext

import corpus_pipeline
from shoplake.llm.packing import pack
from shoplake.llm.queries import BYTE_TOKENIZER
from shoplake.llm.token_files import read_tokens, write_tokens
from shoplake.llm.tokenizing import DocumentEncoder, id_bytes, tokenizer_path
from shoplake.session import using_settings
from tests.llm.corpora import documents, get_reference_token_ids, generate_text

TEXTS = [generate_text(seed, 150) for seed in range(60)]


@pytest.fixture
def faltering_encoder(spark):
    """Yield an encoder that fails a task's first attempt when it reaches one of the last five texts."""
    failing_texts = set(TEXTS[-5:])

    class FlakyEncoder(DocumentEncoder):
        def __call__(self, texts):
            if TaskContext.get().attemptNumber() == 0 and failing_texts & set(
                texts.to_pylist()
            ):
                raise OSError("lost")
            return super().__call__(texts)

    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        yield FlakyEncoder.from_file(tokenizer_path(BYTE_TOKENIZER), end_id=0)


def get_expected_token_ids():
    return {
        doc_id: id_bytes([*ids, 0])
        for doc_id, ids in enumerate(get_reference_token_ids(BYTE_TOKENIZER, TEXTS))
    }


def test_token_store_excludes_partially_written_files(
    spark, tmp_path, faltering_encoder
):
    write_tokens(documents(spark, enumerate(TEXTS)), faltering_encoder, str(tmp_path))
    stored = (
        read_tokens(spark, str(tmp_path)).orderBy("start").select("doc_id", "token_ids")
    )
    assert stored.collect() == list(get_expected_token_ids().items())
    referenced_files = {
        row.file for row in spark.read.parquet(str(tmp_path / "blocks")).collect()
    }
    assert referenced_files < {file.name for file in tmp_path.glob("ids/*.bin")}


def test_retried_task_packs_each_token_once(spark, faltering_encoder):
    pieces = pack(
        documents(spark, enumerate(TEXTS)),
        faltering_encoder,
        capacity=8,
        open_windows=2,
    ).collect()
    tokens_by_doc = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += piece.token_ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        tokens_by_doc == get_expected_token_ids()
        and max(sequence_lengths.values()) == 8
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tiny_data, data, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, filter_docs

    even_stage = make_stage("even", "doc_id % 2 = 0")
    thirds_stage = make_stage("thirds", "doc_id % 3 = 0")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_stage("thirds", "boolean(raise_error('lost ' || doc_id))")],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, tiny_data, str(tmp_path))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [even_stage, thirds_stage])
    resumed = corpus_pipeline.run(spark, tiny_data, str(tmp_path))
    assert started_stages == ["even", "thirds", "thirds"]
    assert (
        sorted(resumed.collect())
        == sorted(corpus_pipeline.run(spark, tiny_data).collect())
        != []
    )
    with pytest.raises(ValueError, match="belongs to a run over"):
        corpus_pipeline.run(spark, data, str(tmp_path))
