"""One-week forecast of hourly order volume per category, for capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, get, lit, when

from shoplake.events import CATEGORIES
from shoplake.models.holdout import HOLDOUT_DAYS, active_day_ages, with_age
from shoplake.operators.frames import union_by_name
from shoplake.session import checkpoint_with_aggregates

# Pseudo-count that shrinks each seasonal factor towards 1, stabilizing it when history is sparse.
_PRIOR_ORDERS = 10
# Number of most recent active days used to estimate the level.
_RECENT_DAYS = 28


def order_volume_forecast(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast and actual order counts per category and hour for the week starting at ``cutoff``.

    Uses a Poisson model with rate = category level * weekday factor * hour factor. The factors are estimated from
    all active days before ``cutoff``, and the level from the most recent ones. Every day covers all hours and
    categories, so each term has a closed-form estimate.
    """
    valid_orders = with_age(orders.filter(col("category").isin(*CATEGORIES)), cutoff)
    ages = active_day_ages(valid_orders) or [1]
    recent_ages = ages[:_RECENT_DAYS]
    hourly_counts, (total_orders,) = checkpoint_with_aggregates(
        valid_orders.groupBy(
            "category", "age", col("land_hour").cast("int").alias("hour")
        ).count(),
        _orders_on(ages),
    )

    # ``day`` is the offset from the cutoff; the same weekday in earlier weeks maps to the same value.
    forecast_grid = orders.sparkSession.range(HOLDOUT_DAYS * 24).select(
        explode(lit(list(CATEGORIES))).alias("category"),
        expr("id div 24 AS day"),
        expr("id % 24 AS hour"),
    )
    grid_counts = (
        union_by_name(
            [forecast_grid, hourly_counts.withColumn("day", expr("pmod(-age, 7)"))]
        )
        .groupBy("category", "day", "hour")
        .agg(
            _orders_on(ages).alias("past"),
            _orders_on(recent_ages).alias("recent"),
            expr("sum(IF(age = -day, count, 0)) AS actual_orders"),
        )
    )
    level = F.sum("recent").over(Window.partitionBy("category")) / (
        24 * len(recent_ages)
    )
    weekday_orders, hour_orders = (
        F.sum("past").over(Window.partitionBy(key)) for key in ("day", "hour")
    )
    shares = [sum(-age % 7 == day for age in ages) / len(ages) for day in range(7)]
    weekday_share = get(lit(shares), col("day").cast("int"))
    weekday_factor = (weekday_orders + _PRIOR_ORDERS) / (
        weekday_share * total_orders + _PRIOR_ORDERS
    )
    hour_factor = (hour_orders + _PRIOR_ORDERS) / (total_orders / 24 + _PRIOR_ORDERS)
    return grid_counts.select(
        "category",
        expr(
            f"TIMESTAMP_NTZ '{cutoff}' + INTERVAL '1' HOUR * (24 * day + hour) AS hour_start"
        ),
        "actual_orders",
        (level * weekday_factor * hour_factor).alias("forecast"),
    )


def _orders_on(ages: list[int]) -> Column:
    return coalesce(F.sum(when(col("age").isin(ages), col("count"))), lit(0))
