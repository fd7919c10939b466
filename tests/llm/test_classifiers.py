"""Tests for training data sampling, the quality classifier and the language CRF, using held-out rows and brute force."""

from itertools import pairwise, product

import numpy as np
import pytest

from shoplake.llm import language, quality
from shoplake.llm.chains import forward_backward
from shoplake.llm.training import training_sample
from tests.helpers import frame
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    """Generate low-quality text: either uppercase words with exclamation marks or a single repeated word."""
    words = generate_text(seed).split()
    return (
        " ".join(f"{word.upper()}!!" for word in words)
        if seed % 8
        else " ".join(words[:1] * 50)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = documents(
        spark,
        (
            (seed, generate_text(seed) if seed % 4 else junk(seed))
            for seed in range(120)
        ),
    )
    return quality.train(
        docs,
        frame(
            spark,
            LABELS_SCHEMA,
            [*((seed, min(1, seed % 4)) for seed in range(120)), (None, 0)],
        ),
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (seed, generate_text(seed, lang=lang), lang)
        for seed, lang in enumerate(["aa", "aa", "bb"] * 30)
    ]
    return language.train(
        documents(spark, [*rows, (98, None, "aa"), (99, "no label", None)])
    )


def test_sample_is_bounded_untruncated_balanced_and_independent_of_partitioning(spark):
    texts = {
        doc_id: generate_text(doc_id, 2000 if doc_id == 3 else 10)
        for doc_id in range(1000)
    }
    docs = documents(spark, texts.items())
    labels = frame(
        spark,
        "doc_id bigint, label boolean",
        ((doc_id, doc_id < 100) for doc_id in texts),
    )
    sample = training_sample(docs, labels, 100, 100_000, balanced=True)
    assert sample == training_sample(
        docs.repartition(7), labels.repartition(2), 100, 100_000, balanced=True
    )
    assert 90 <= len(sample) <= 100 and 30 < sum(label for _, label in sample) < 70
    assert {text for text, _ in sample} <= set(texts.values())
    assert (
        1900
        < sum(
            len(text)
            for text, _ in training_sample(docs, labels, 100, 2000, balanced=False)
        )
        <= 2000
    )
    assert training_sample(
        docs, labels.filter("doc_id = 3"), 100, 100_000, balanced=False
    ) == [(texts[3], True)]


def make_many_label_corpus(spark):
    """Build 100-byte documents with 300 distinct labels. The last 40 labels have one document each."""
    label_by_id = {
        doc_id: f"l{doc_id if doc_id < 300 else doc_id % 260}" for doc_id in range(1500)
    }
    docs = documents(
        spark,
        ((doc_id, label.ljust(100, "x")) for doc_id, label in label_by_id.items()),
    )
    return docs, frame(spark, "doc_id bigint, label string", label_by_id.items())


@pytest.mark.parametrize(
    "max_rows, max_bytes", [(4000, 1 << 20), (300, 1 << 20), (4000, 30_000)]
)
def test_balanced_sample_includes_every_label(spark, max_rows, max_bytes):
    sample = training_sample(
        *make_many_label_corpus(spark), max_rows, max_bytes, balanced=True
    )
    assert len({label for _, label in sample}) == 300
    assert all(text.rstrip("x") == label for text, label in sample)
    assert len(sample) <= max_rows and sum(len(text) for text, _ in sample) <= max_bytes


@pytest.mark.parametrize(
    "max_rows, max_bytes, bound",
    [(299, 1 << 20, "max_rows"), (4000, 29_999, "max_bytes")],
)
def test_rejects_limits_too_small_to_include_every_label(
    spark, max_rows, max_bytes, bound
):
    with pytest.raises(ValueError, match=bound):
        training_sample(
            *make_many_label_corpus(spark), max_rows, max_bytes, balanced=True
        )


def test_quality_model_classifies_and_filters_held_out_documents(spark, quality_model):
    docs = documents(
        spark,
        (
            (seed, generate_text(seed) if seed % 2 else junk(seed))
            for seed in range(200, 300)
        ),
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in quality.with_quality(docs, quality_model).collect()
    )
    assert sorted(
        row.doc_id for row in quality.filter_by_quality(docs, quality_model).collect()
    ) == list(range(201, 300, 2))


def test_quality_score_uses_full_text_and_ignores_adjacent_rows(spark, quality_model):
    mostly_junk = f"{generate_text(1, 2000)} {' '.join(map(junk, range(300)))}"
    texts = [generate_text(1), "kaka", "kaka", generate_text(1), mostly_junk]
    docs = frame(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(1)
    scores = [row.score for row in quality.with_quality(docs, quality_model).collect()]
    assert scores[:2] == scores[3:1:-1] and scores[4] < quality.THRESHOLD < scores[0]


def test_quality_classifier_handles_edge_case_rows(
    spark, odd_docs, no_docs, quality_model
):
    rows = quality.with_quality(odd_docs, quality_model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and scores[None] == scores[""]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert quality.filter_by_quality(odd_docs, quality_model).schema == odd_docs.schema
    assert quality.with_quality(no_docs, quality_model).collect() == []

    quality.train(
        odd_docs,
        frame(
            spark,
            LABELS_SCHEMA,
            ((doc_id, 1) for doc_id, _ in make_edge_case_rows()[:5]),
        ),
    )
    untrained = quality.train(odd_docs, frame(spark, LABELS_SCHEMA, [(7, None)]))
    assert {
        row.score for row in quality.with_quality(odd_docs, untrained).collect()
    } == {0.5}


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 1, 9, 12, 19])
    scores = rng.normal(size=(3, 19))
    transitions = rng.normal(size=(3, 3)) + 4 * np.eye(3)
    marginals = np.zeros((3, 19))
    counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        weights = np.exp(
            scores[paths, range(start, end)].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, range(start, end)] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, transitions, offsets)
    assert np.allclose(posterior.marginals(), marginals, rtol=1e-9)
    assert np.allclose(
        posterior.transition_counts(transitions, ~np.isin(range(1, 19), offsets)),
        counts,
        rtol=1e-9,
    )


def test_predicts_majority_language_of_held_out_texts(spark, language_model):
    rows = [
        (seed, generate_text(seed, 1 + seed % 9, lang), lang)
        for seed, lang in enumerate(["aa", "bb"] * 40, start=500)
    ]
    rows.append(
        (1, f"{generate_text(1, 3000)} {generate_text(2, 9000, 'bb').upper()}", "bb")
    )
    predictions = (
        language.with_language(documents(spark, rows), language_model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.lang_pred == row.lang for row in predictions)
    assert predictions[0].score == pytest.approx(0.75, abs=0.01)
    assert (
        np.diag(language_model.transitions) > language_model.transitions.mean()
    ).all()


def test_language_score_is_independent_of_row_position(spark, language_model):
    texts = [
        f"{generate_text(seed % 7, 5 + seed % 7)} {generate_text(seed % 7, 3, 'bb')}"
        for seed in range(200)
    ]
    predictions = language.with_language(
        documents(spark, enumerate(texts)), language_model
    )
    assert predictions.select("text", "score").distinct().count() == 7


def test_detects_language_switches_at_word_level(spark, language_model):
    text = f"{generate_text(601, 7)} {generate_text(602, 3, 'bb')} 1984 {generate_text(603, 2, 'bb')} {generate_text(604, 9)}"
    result = language.with_language_spans(
        documents(spark, [(1, text), (2, None)]), language_model
    ).orderBy("doc_id")
    assert [row.spans for row in result.collect()] == [
        [("aa", 0, 7), ("bb", 7, 6), ("aa", 13, 9)],
        [],
    ]


def test_language_is_undetermined_only_for_texts_without_letters(
    odd_docs, no_docs, language_model
):
    non_alphabetic = {None, "", " \t\n", "12 + 34"}
    rows = language.with_language(odd_docs, language_model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.text for row in rows if row.lang_pred == "und"} == non_alphabetic
    assert language.with_language(no_docs, language_model).collect() == []
    for model in (language_model, language.train(odd_docs)):
        result = language.filter_by_language_score(odd_docs, model)
        assert result.schema == odd_docs.schema and result.count() == len(
            make_edge_case_rows()
        ) - len(non_alphabetic)
