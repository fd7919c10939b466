"""A fastText-style quality classifier over supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented by
the mean of its embeddings, which feeds a softmax layer. Both layers are trained by stochastic gradient descent
on a bounded sample. Scoring is a column function over full texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shoplake.llm.batches import make_arrow_udf, offsets_to_segment_ids, splitmix64
from shoplake.llm.corpus import valid_utf8_text
from shoplake.llm.training import training_sample
from shoplake.llm.words import Words, split_words, subword_hashes, word_hashes

THRESHOLD = 0.3
BUCKET_BITS = 18
DIMENSIONS = 16
NGRAM_SIZES = (2, 3, 4)

# Extra embedding row after the hash buckets. Every text includes it, so even an empty text has a vector.
_END_OF_TEXT = 1 << BUCKET_BITS
# Replaces an immediately repeated word, so repetition is learned across all words. It cannot occur as a real word.
_REPEAT_MARKER = "\t\n\v\f\r\t"
_EPOCHS = 3
_MIN_STEPS = 4000
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, stored as each embedding row's contribution to the ``log_odds`` of label 1.

    Mean pooling and the output layer are both linear, so executors do not need the full embeddings.
    """

    log_odds: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the softmax probability of label 1 for each text."""
        words, word_indices, subwords, bigrams = _extract_features(texts)
        text_indices = offsets_to_segment_ids(words.offsets)
        word_log_odds = np.bincount(word_indices, self.log_odds[subwords])
        totals = np.bincount(
            text_indices,
            word_log_odds[words.codes] + self.log_odds[bigrams],
            len(texts),
        )
        counts = np.bincount(
            text_indices, np.bincount(word_indices)[words.codes] + 1, len(texts)
        )
        return pa.array(
            0.5
            + 0.5
            * np.tanh(0.5 * (totals + self.log_odds[_END_OF_TEXT]) / (counts + 1)),
            pa.float64(),
        )


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 12 << 20
) -> QualityModel:
    """Train on ``labels.quality`` using a sample of at most ``max_rows`` full documents and ``max_bytes`` of text.

    Features come only from the text. Labels other than 0 and 1 are ignored; with no valid labels, all texts score 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    return _fit(
        training_sample(docs, valid_labels, max_rows, max_bytes, balanced=False)
    )


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    All rows are preserved and scored on their text alone. A null text is scored as an empty string.
    """
    scored = docs.withColumn("score", _score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, unchanged."""
    return docs.filter(_score(model) >= threshold)


class _Features(NamedTuple):
    """Embedding indices for a batch of texts.

    ``owners`` maps each entry of ``subwords`` to its vocabulary word. ``pairs`` holds the bigram ending at each word.
    """

    words: Words
    owners: np.ndarray
    subwords: np.ndarray
    pairs: np.ndarray


def _extract_features(texts: pa.Array) -> _Features:
    vocabulary, codes, offsets = split_words(texts)
    codes = np.where(
        codes == _previous_word_codes(codes, offsets), len(vocabulary), codes
    )
    words = Words(
        pa.concat_arrays([vocabulary, pa.array([_REPEAT_MARKER], vocabulary.type)]),
        codes,
        offsets,
    )
    hashes = word_hashes(words.vocabulary)
    word_indices, ngrams = subword_hashes(words.vocabulary, NGRAM_SIZES)
    bigrams = (
        hashes[codes]
        + splitmix64(np.append(hashes, np.uint64(1)))[
            _previous_word_codes(codes, offsets)
        ]
    )
    return _Features(
        words,
        np.append(word_indices, np.arange(len(hashes))),
        _embedding_indices(np.append(ngrams, hashes)),
        _embedding_indices(bigrams),
    )


def _previous_word_codes(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the code of the word preceding each word, or -1 at the start of a text."""
    shifted = np.insert(codes, 0, -1)
    shifted[offsets] = -1
    return shifted[:-1]


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32)


def _score(model: QualityModel) -> Column:
    return make_arrow_udf(model.probabilities, "double")(valid_utf8_text())


def _embedding_weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct embedding indices and their mean-pooling weights."""
    words, word_indices, subwords, bigrams = _extract_features(
        pa.array([text], pa.string())
    )
    indices, inverse = np.unique(
        np.concatenate([subwords, bigrams, [_END_OF_TEXT]]), return_inverse=True
    )
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    counts = np.bincount(
        inverse, np.append(word_counts[word_indices], np.ones(len(bigrams) + 1))
    )
    return indices.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _fit(sample: Sequence[tuple[str, int]]) -> QualityModel:
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_END_OF_TEXT + 1, DIMENSIONS), np.float32)
    output_layer = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    examples = [(*_embedding_weights(text), label) for text, label in sample]
    epochs = max(_EPOCHS, _MIN_STEPS // max(1, len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        indices, weights, label = examples[example_idx]
        vectors = embeddings.take(indices, axis=0)
        mean = weights @ vectors
        logits = mean @ output_layer
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        # Normalize by the sum of squared weights, so the update to the mean is independent of text length.
        embeddings[indices] = vectors - np.outer(
            weights / (weights @ weights), output_layer @ error
        )
        output_layer -= np.outer(mean / (1 + mean @ mean), error)
    return QualityModel(embeddings @ (output_layer[:, 1] - output_layer[:, 0]))
