"""Range filters for predicate pushdown, so a batch reads only the relevant parts of a sorted table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shoplake.functions.times import floor_div

_MAX_RANGES = 512
_COARSENING = 64


def build_overlap_filter(
    ranges: DataFrame, column: str, bucket_size: int, through: str | None = None
) -> Column:
    """Build a predicate for rows where ``column``, or the interval ``[column, through]``, overlaps any of ``ranges``.

    ``ranges`` has two integer columns, the inclusive lower and upper bounds. Ranges that start in the same bucket
    are merged, and ``bucket_size`` grows until at most ``_MAX_RANGES`` remain. The predicate may therefore give false
    positives but never false negatives. It uses only comparisons that Spark pushes down to the Parquet reader.
    """
    while True:
        by_bucket = ranges.toDF("low", "high").groupBy(
            floor_div(col("low"), min(bucket_size, 2**62)).alias("cell")
        )
        bucket_ranges = (
            by_bucket.agg(F.min("low"), F.max("high"))
            .drop("cell")
            .take(_MAX_RANGES + 1)
        )
        if len(bucket_ranges) <= _MAX_RANGES:
            break
        bucket_size *= _COARSENING
    merged_ranges: list[list[int]] = []
    for low, high in sorted(bucket_ranges):
        if merged_ranges and low <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], high)
        else:
            merged_ranges.append([low, high])
    return expr(
        _combine_with_or(
            [
                f"{column} <= {high}L AND {through or column} >= {low}L"
                for low, high in merged_ranges
            ]
            or ["false"]
        )
    )


def _combine_with_or(conditions: Sequence[str]) -> str:
    """Combine the conditions with OR as a balanced tree, since a long chain would overflow the planner's stack."""
    mid = len(conditions) // 2
    return (
        f"({_combine_with_or(conditions[:mid])}) OR ({_combine_with_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )
