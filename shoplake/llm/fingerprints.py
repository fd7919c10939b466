"""Text fingerprints over multisets of paragraphs, using only built-in Spark SQL functions.

Each paragraph is hashed to a vector of 64 small odd integers, and a fingerprint is the sum of those vectors, each
lane modulo 2^32 (a homomorphic multiset hash; Bellare and Micciancio, 1997). Paragraph order is ignored but
duplicates count, and paragraphs can be added or removed incrementally without the rest of the text. Because the
values are small and zero-centred, the sum is also a random projection that can be used to estimate similarity.

A paragraph is a non-empty line. Different multisets collide by chance with a probability of about 2^-512, but the
hash is not designed to resist collision attacks. A fingerprint is 512 lowercase hex digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shoplake.llm.corpus import text_or_empty

LANES = 64
LANE_BITS = 32

_MODULUS = 1 << LANE_BITS
_HEX_DIGITS_PER_LANE = LANE_BITS // 4


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. Null and empty texts have an all-zero fingerprint."""

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return transform(
            sums,
            lambda total, lane: total + 2 * shiftright(xxhash64(lane, digest), 56) + 1,
        )

    paragraphs = array_remove(split(text_or_empty(text), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    return aggregate(
        digests, array_repeat(lit(0).cast("long"), LANES), add_paragraph, _encode_lanes
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace ``fingerprint``. This row-wise transformation preserves all rows and needs no shuffle."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def inserted(base_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return ``base_fingerprint`` updated for the insertion of ``paragraphs`` at any position."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(base_fingerprint),
            _decode_lanes(fingerprint(paragraphs)),
            lambda base, added: base + added,
        )
    )


def subtract_paragraphs(
    base_fingerprint: Column | str, paragraphs: Column | str
) -> Column:
    """Return ``base_fingerprint`` updated for the removal of ``paragraphs``."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(base_fingerprint),
            _decode_lanes(fingerprint(paragraphs)),
            lambda base, removed: base - removed,
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, that two fingerprinted texts have in common.

    Uses the Tanimoto coefficient of the vectors: 1 only for equal fingerprints, with an error of about 0.07 otherwise.
    """

    def make_terms(product: Column, distance: Column) -> Column:
        return struct(product.alias("product"), distance.alias("distance"))

    def compute_tanimoto(totals: Column) -> Column:
        overlap = greatest(totals.product, lit(0.0))
        return when(totals.distance == 0, 1.0).otherwise(
            overlap / (overlap + totals.distance)
        )

    vectors = (
        _decode_lanes(encoded).cast("array<double>") for encoded in (left, right)
    )
    return aggregate(
        zip_with(*vectors, lambda a, b: make_terms(a * b, (a - b) * (a - b))),
        make_terms(lit(0.0), lit(0.0)),
        lambda acc, lane: make_terms(
            acc.product + lane.product, acc.distance + lane.distance
        ),
        compute_tanimoto,
    )


def collection_fingerprints(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate document fingerprints into one ``fingerprint`` per group, covering all of its paragraphs.

    Use it to check that two copies of a corpus hold the same text, regardless of order or document boundaries.
    Rows are partially aggregated map-side, so large groups do not cause skew.
    """
    lanes = (
        conv(
            substring(
                "fingerprint", lane * _HEX_DIGITS_PER_LANE + 1, _HEX_DIGITS_PER_LANE
            ),
            16,
            10,
        )
        for lane in range(LANES)
    )
    sums = (
        coalesce(F.sum(lane.cast("decimal(20)")) % _MODULUS, lit(0)).cast("long")
        for lane in lanes
    )
    return docs.groupBy(*keys).agg(_encode_lanes(array(*sums)).alias("fingerprint"))


def _encode_lanes(lanes: Column) -> Column:
    digits = transform(
        lanes,
        lambda lane: lpad(
            F.hex(lane.bitwiseAND(_MODULUS - 1)), _HEX_DIGITS_PER_LANE, "0"
        ),
    )
    return lower(array_join(digits, ""))


def _decode_lanes(encoded: Column | str) -> Column:
    """Decode a hex fingerprint into one signed integer per lane."""
    unused_bits = 64 - LANE_BITS
    return transform(
        regexp_extract_all(encoded, lit(f".{{{_HEX_DIGITS_PER_LANE}}}"), 0),
        lambda digits: shiftright(
            shiftleft(conv(digits, 16, 10).cast("long"), unused_bits), unused_bits
        ),
    )
