"""Train/test split of the lake by arrival day, with the last week held out for model evaluation."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from shoplake.functions.times import arrival_day
from shoplake.operators.frames import union_by_name

HOLDOUT_DAYS = 7

_SPARSE_DAY_RATIO = 0.1
# If one day dominates and the others total at most this many rows, they are treated as noise.
_NEGLIGIBLE_ROWS = 100


def holdout_start(df: DataFrame) -> date:
    """Return the first day of the seven-day holdout period that ends on the latest arrival day."""
    (latest,) = df.agg(F.max(arrival_day())).first()
    return (latest or date(1970, 1, 1)) - timedelta(days=HOLDOUT_DAYS - 1)


def with_age(df: DataFrame, cutoff: date) -> DataFrame:
    """Add ``age``, the number of days before ``cutoff`` that a row arrived. Historical rows have a positive age."""
    return df.withColumn("age", datediff(lit(cutoff), arrival_day()))


def active_day_ages(df: DataFrame) -> list[int]:
    """Return the ``age`` of each historical day with significant traffic, most recent first.

    Days with under 10% of a typical day's rows are excluded as too sparse to estimate rates from.
    """
    counts = dict(df.filter("age > 0").groupBy("age").count().collect())
    typical_rows = _typical_daily_rows(counts.values())
    return sorted(
        age
        for age, count in counts.items()
        if count >= _SPARSE_DAY_RATIO * typical_rows
    )


def customer_activity(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Union the orders and views that have a ``customer_id``, adding an ``is_order`` flag."""
    activity = union_by_name(
        [
            orders.withColumn("is_order", lit(True)),
            views.withColumn("is_order", lit(False)),
        ]
    )
    return activity.filter("customer_id IS NOT NULL")


def _typical_daily_rows(counts: Iterable[int]) -> int:
    """Return the weighted median daily row count, excluding the largest day, which may be a sale or a backfill.

    Days are weighted by the square root of their row count, so neither many sparse days nor a few busy ones dominate.
    """
    *others, largest = sorted(counts) or [0]
    if sum(others) <= min(_SPARSE_DAY_RATIO * largest, _NEGLIGIBLE_ROWS):
        return largest
    cumulative_weights = list(accumulate(map(math.sqrt, others)))
    return others[bisect_left(cumulative_weights, cumulative_weights[-1] / 2)]
