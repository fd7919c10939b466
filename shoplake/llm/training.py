"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    octet_length,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
)

from shoplake.llm.corpus import select_id_and_text, long_array

# Oversample in the distributed pre-filter so that enough rows remain to take the exact sample size.
_OVERSAMPLING_FACTOR = 1.25


class _Example(NamedTuple):
    size: int
    doc_id: int
    label: object


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, balanced: bool
) -> list[tuple[str, object]]:
    """Sample up to ``max_rows`` ``(text, label)`` pairs whose untruncated texts total at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. Documents are sampled by
    a hash of their id, so the result does not depend on partitioning. If ``balanced``, each label gets an equal share
    of the rows, up to the number available. Every label with any text gets at least one example; a ``ValueError`` is
    raised if the limits are too small for that.
    """
    labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    counts = dict(
        labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_rows + 1)
    )
    if len(counts) > max_rows:
        raise ValueError(
            f"There are more labels than max_rows={max_rows}, so some could not be learned."
        )
    if not counts:
        return []
    # Scale the draws so that about n rows have a value below n.
    scales = [
        count * len(counts) if balanced else sum(counts.values())
        for count in counts.values()
    ]
    scale = try_element_at(
        map_from_arrays(lit(list(counts)), long_array(scales)), col("label")
    )
    draws = labels.withColumn("draw", _deterministic_uniform() * scale)
    sampled_rows = (
        draws.filter(col("draw") < _OVERSAMPLING_FACTOR * max_rows)
        .orderBy("draw", "doc_id", "label")
        .take(max_rows)
    )
    label_by_id = {row.doc_id: row.label for row in sampled_rows}

    sizes = Counter(
        dict(
            _lookup_texts(docs, label_by_id)
            .groupBy("doc_id")
            .agg(F.max(octet_length("text")))
            .collect()
        )
    )
    # Sort very long texts last so that they do not exhaust the byte budget ahead of the others.
    ordered_ids = sorted(
        label_by_id, key=lambda doc_id: sizes[doc_id] > max_bytes // 16
    )
    candidates = [
        _Example(sizes[doc_id], doc_id, label_by_id[doc_id]) for doc_id in ordered_ids
    ]
    sample = _select_within_budget(candidates, max_rows, max_bytes)
    if counts.keys() - {example.label for example in sample if example.size}:
        sample = _select_within_budget(
            _sample_one_per_label(docs, labels, max_bytes, len(counts)) + candidates,
            max_rows,
            max_bytes,
        )
    texts = _lookup_texts(docs, (example.doc_id for example in sample))
    text_by_id = dict(texts.groupBy("doc_id").agg(F.max("text")).collect())
    return [
        (text_by_id[doc_id], label)
        for _, doc_id, label in sample
        if doc_id in text_by_id
    ]


def _deterministic_uniform() -> Column:
    """Hash ``doc_id`` to a uniform value between 0 and 1."""
    return shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63


def _select_within_budget(
    candidates: Iterable[_Example], max_rows: int, max_bytes: int
) -> list[_Example]:
    """Greedily select distinct candidates, in order, that fit within the row and byte limits."""
    selected, remaining_bytes = [], max_bytes
    for example in dict.fromkeys(candidates):
        if example.size <= remaining_bytes and len(selected) < max_rows:
            selected.append(example)
            remaining_bytes -= example.size
    return selected


def _sample_one_per_label(
    docs: DataFrame, labels: DataFrame, max_bytes: int, label_count: int
) -> list[_Example]:
    """Sample one text per label within its share of ``max_bytes``, falling back to the shortest if over budget."""
    sizes = (
        select_id_and_text(docs)
        .groupBy("doc_id")
        .agg(F.max(octet_length("text")).alias("size"))
        .filter("size > 0")
    )
    example = struct(*_Example._fields)
    sort_key = struct(
        greatest("size", lit(max_bytes // label_count)),
        _deterministic_uniform(),
        "doc_id",
    )
    candidates = (
        labels.join(sizes, "doc_id")
        .groupBy("label")
        .agg(min_by(example, sort_key).alias("drawn"), F.min(example).alias("shortest"))
        .collect()
    )
    for strategy in ("drawn", "shortest"):
        examples = sorted(_Example(*row[strategy]) for row in candidates)
        if (required_bytes := sum(example.size for example in examples)) <= max_bytes:
            return examples
    raise ValueError(
        f"One text of each label takes {required_bytes} bytes, which is more than max_bytes={max_bytes}."
    )


def _lookup_texts(docs: DataFrame, doc_ids: Iterable[int]) -> DataFrame:
    return select_id_and_text(docs).filter(
        f"doc_id IN ({', '.join(map(str, doc_ids)) or 'NULL'})"
    )
