"""Word-level language identification with a linear-chain conditional random field (CRF; Lafferty et al., 2001).

A word's features are its prefixes and suffixes, its character n-grams, the word itself and its language in the
lexicon. Learned transition scores link adjacent words, and forward-backward gives each word a probability per
language, so a text may switch languages anywhere. Documents have only one label each, so the CRF is trained on
synthetic code-switched text built by concatenating spans of their words.

The model is fitted on a bounded sample. Inference is a column expression over whole texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shoplake.llm.batches import (
    SLICE_BYTES,
    make_arrow_udf,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from shoplake.llm.chains import forward_backward
from shoplake.llm.corpus import valid_utf8_text
from shoplake.llm.training import training_sample
from shoplake.llm.words import Words, split_words, subword_hashes, word_hashes

UNDETERMINED = "und"
MIN_SCORE = 0.35
BUCKET_BITS = 18
NGRAM_SIZES = (1, 2, 3)
# Shorter affixes are already covered by the n-grams.
AFFIX_SIZES = (3, 4)

_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 12
_RUNS_PER_CHAIN = 4
_RUNS_PER_STEP = 512
_MIN_STEPS = 60
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with feature scores ``weights[language, feature]`` and transition scores ``transitions[previous, next]``.

    ``lexicon`` holds the frequent words, and ``lexicon_languages`` the language in which each has the highest
    relative frequency.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pa.Array
    lexicon_languages: np.ndarray

    @property
    def slice_bytes(self) -> int:
        """The inference batch size in bytes of text. Memory use grows with the number of languages."""
        return SLICE_BYTES // len(self.languages)

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract features for distinct words, as parallel arrays of word indices and ``weights`` column indices."""
        word_ids, subwords = subword_hashes(vocabulary, NGRAM_SIZES, AFFIX_SIZES)
        hashed_features = (
            np.append(subwords, word_hashes(vocabulary)) >> (64 - BUCKET_BITS)
        ).astype(np.int64)
        lexicon_indices = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        known_word_ids = np.flatnonzero(lexicon_indices >= 0)
        lexicon_features = (1 << BUCKET_BITS) + self.lexicon_languages[
            lexicon_indices[known_word_ids]
        ]
        word_ids = np.concatenate(
            [word_ids, np.arange(len(vocabulary)), known_word_ids]
        )
        feature_ids = np.append(hashed_features, lexicon_features)
        has_letters = _has_letters(vocabulary)[word_ids]
        return word_ids[has_letters], feature_ids[has_letters]

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each language for each word in the texts."""
        word_ids, feature_ids = self.features(words.vocabulary)
        scores = segment_sums(
            word_ids, (row[feature_ids] for row in self.weights), len(words.vocabulary)
        )
        return forward_backward(
            scores.take(words.codes, axis=1), self.transitions, words.offsets
        ).marginals()


def train(
    docs: DataFrame, max_rows: int = 4000, max_bytes: int = 6 << 20
) -> LanguageModel:
    """Train on non-null ``lang`` labels, using at most ``max_rows`` whole texts and ``max_bytes`` in total.

    The sample is balanced across languages. Without any labelled text, the only language is ``und``.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return _fit(training_sample(docs, labels, max_rows, max_bytes, balanced=True))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the dominant language, and ``score``, the expected fraction of words in it.

    Each row is scored on its text alone, and all rows are preserved. A text that is null or has no letters gets
    ``und`` and 0. Ties between languages are broken alphabetically.
    """
    scored = docs.withColumn("score", _predict_language(model))
    return scored.withColumns(
        {"lang_pred": col("score.lang"), "score": col("score.share")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unchanged rows whose ``score`` is at least ``min_score``: those with letters and a dominant language."""
    return docs.filter(_predict_language(model).share >= min_score)


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``spans``: each run of words in one language, as ``lang``, ``first_word`` and ``n_words``.

    Words are split on whitespace and indexed from 0. A word without letters takes its language from its
    neighbours, and a text without words has no spans.
    """

    def predict_spans(texts: pa.Array) -> pa.Array:
        words = _normalize_words(split_words(texts))
        labels = model.marginals(words).argmax(axis=0)
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
        starts = boundaries[:-1]
        relative_starts = (
            starts - words.offsets[offsets_to_segment_ids(words.offsets)[starts]]
        )
        fields = [
            pa.array(model.languages).take(labels[starts]),
            relative_starts,
            np.diff(boundaries),
        ]
        spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, words.offsets), spans
        )

    result_type = "array<struct<lang: string, first_word: bigint, n_words: bigint>>"
    return docs.withColumn(
        "spans",
        make_arrow_udf(predict_spans, result_type, model.slice_bytes)(
            valid_utf8_text()
        ),
    )


def _predict_language(model: LanguageModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        words = _normalize_words(split_words(texts))
        word_probs = (
            model.marginals(words) * _has_letters(words.vocabulary)[words.codes]
        )
        # Round off floating-point noise that depends on a text's position in the batch.
        expected_counts = segment_sums(
            offsets_to_segment_ids(words.offsets), word_probs, len(texts)
        ).round(6)
        totals = expected_counts.sum(axis=0)
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            np.where(totals > 0, expected_counts.argmax(axis=0) + 1, 0)
        )
        shares = expected_counts.max(axis=0) / np.where(totals > 0, totals, 1)
        return pa.StructArray.from_arrays([predictions, shares], ["lang", "share"])

    return make_arrow_udf(
        predict_batch, "struct<lang: string, share: double>", model.slice_bytes
    )(valid_utf8_text())


def _normalize_words(words: Words) -> Words:
    """Lowercase the words and strip all non-letter characters."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    normalized = pc.replace_substring_regex(lowercased, r"\PL+", "").dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _has_letters(vocabulary: pa.Array) -> np.ndarray:
    return pc.binary_length(vocabulary).to_numpy() > 0


def _fit(sample: Sequence[tuple[str, str]]) -> LanguageModel:
    """Maximize the likelihood of synthetic code-switched sequences with AdaGrad."""
    languages = tuple(sorted({language for _, language in sample})) or (UNDETERMINED,)
    words = _normalize_words(
        split_words(pa.array([text for text, _ in sample], pa.string()))
    )
    labels = np.array([languages.index(language) for _, language in sample], np.int64)[
        offsets_to_segment_ids(words.offsets)
    ]
    weights = np.zeros(
        (len(languages), (1 << BUCKET_BITS) + len(languages)), np.float32
    )
    transitions = np.zeros((len(languages), len(languages)))
    model = LanguageModel(
        languages, weights, transitions, *_build_lexicon(words, labels, len(languages))
    )

    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    for positions, offsets in _spliced_chains(words.offsets):
        batch_vocab_ids, codes = np.unique(words.codes[positions], return_inverse=True)
        word_ids, feature_ids = model.features(words.vocabulary.take(batch_vocab_ids))
        posterior = forward_backward(
            segment_sums(word_ids, weights[:, feature_ids], len(batch_vocab_ids))[
                :, codes
            ],
            transitions,
            offsets,
        )
        one_hot = np.eye(len(languages))[:, labels[positions]]
        same_sequence = np.diff(offsets_to_segment_ids(offsets)) == 0

        active_features, feature_codes = np.unique(feature_ids, return_inverse=True)
        gradient = segment_sums(
            feature_codes,
            segment_sums(codes, one_hot - posterior.marginals(), len(batch_vocab_ids))[
                :, word_ids
            ],
            len(active_features),
        )
        weight_grad_sq_sum[:, active_features] += gradient**2
        weights[:, active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq_sum[:, active_features])
        )

        gradient = one_hot[:, :-1][:, same_sequence] @ one_hot[:, 1:][
            :, same_sequence
        ].T - posterior.transition_counts(transitions, same_sequence)
        transition_grad_sq_sum += gradient**2
        transitions += 4 * _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq_sum)
    return model


def _build_lexicon(
    words: Words, labels: np.ndarray, num_languages: int
) -> tuple[pa.Array, np.ndarray]:
    counts = segment_sums(
        words.codes,
        (labels == language for language in range(num_languages)),
        len(words.vocabulary),
    )
    frequent_ids = np.flatnonzero(counts.max(axis=0) >= _LEXICON_MIN_COUNT)
    relative_freqs = counts[:, frequent_ids] / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    return words.vocabulary.take(frequent_ids), relative_freqs.argmax(axis=0)


def _spliced_chains(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the texts into short spans, shuffle them, and yield word positions and sequence offsets per mini-batch."""
    rng, steps = np.random.default_rng(0), 0
    while offsets[-1] and steps < _MIN_STEPS:
        boundaries = np.union1d(
            offsets, np.flatnonzero(rng.random(offsets[-1]) < 1 / _MEAN_RUN_WORDS)
        )
        for span_ids in np.array_split(
            rng.permutation(len(boundaries) - 1), len(boundaries) // _RUNS_PER_STEP + 1
        ):
            span_offsets = lengths_to_offsets(
                boundaries[span_ids + 1] - boundaries[span_ids]
            )
            positions = (
                np.arange(span_offsets[-1])
                + (boundaries[span_ids] - span_offsets[:-1])[
                    offsets_to_segment_ids(span_offsets)
                ]
            )
            yield positions, np.union1d(
                span_offsets[::_RUNS_PER_CHAIN], span_offsets[-1]
            )
            steps += 1
