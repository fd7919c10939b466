"""Shipping delay prediction from features available when an order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expm1,
    expr,
    lit,
    log1p,
)

from shoplake.events import CATEGORIES, MAX_QUANTITY
from shoplake.functions.times import event_time, hours_between
from shoplake.models.holdout import with_age
from shoplake.session import checkpointed, checkpoint_with_aggregates

# Longer delays, like negative ones, are caused by clock errors.
MAX_HOURS = 720

_FEATURE_COLUMNS = ("category_code", "weekday", "size")
_MIN_ORDERS_PER_LEAF = 15


def ship_delay_prediction(
    orders: DataFrame, shipments: DataFrame, cutoff: date
) -> DataFrame:
    """Return actual and predicted hours to ship for orders whose first shipment arrived on or after ``cutoff``.

    Trains a regression tree on the earlier orders, using the log delay as the label to limit the effect of
    outliers. Orders with identical features are pre-aggregated into weighted rows, which gives the same tree
    from a training set whose size does not depend on order volume.
    """
    delays = checkpointed(_shipping_delays(orders, shipments, cutoff))
    training_df, (example_count,) = checkpoint_with_aggregates(
        delays.filter("training")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(avg(log1p("actual_hours")).alias("label"), count("*").alias("orders")),
        F.sum("orders"),
    )
    holdout_df = delays.filter("NOT training")
    if not example_count:
        return holdout_df.select(
            "order_id", "actual_hours", lit(0.0).alias("predicted_hours")
        )
    tree = DecisionTreeRegressor(
        weightCol="orders",
        maxDepth=8,
        maxBins=MAX_QUANTITY,
        minWeightFractionPerNode=min(_MIN_ORDERS_PER_LEAF / example_count, 0.49),
        seed=7,
    )
    predictions = tree.fit(_with_features(training_df)).transform(
        _with_features(holdout_df)
    )
    return predictions.select(
        "order_id",
        "actual_hours",
        F.round(expm1("prediction"), 6).alias("predicted_hours"),
    )


def _shipping_delays(
    orders: DataFrame, shipments: DataFrame, cutoff: date
) -> DataFrame:
    placed = orders.groupBy("order_id").agg(
        F.min(event_time()).alias("placed_at"),
        F.max(array_position(lit(list(CATEGORIES)), col("category"))).alias(
            "category_code"
        ),
        F.max("quantity").alias("quantity"),
    )
    shipped = (
        with_age(shipments, cutoff)
        .groupBy("order_id")
        .agg(F.min(event_time()).alias("shipped_at"), expr("max(age) > 0 AS training"))
    )
    delays = placed.join(shipped, "order_id").select(
        "order_id",
        "training",
        hours_between(col("placed_at"), col("shipped_at")).alias("actual_hours"),
        expr("coalesce(category_code, 0) AS category_code"),
        expr("weekday(date(placed_at)) AS weekday"),
        expr(f"least(greatest(quantity, 1), {MAX_QUANTITY}) AS size"),
    )
    return delays.filter(col("actual_hours").between(0, MAX_HOURS))


def _with_features(df: DataFrame) -> DataFrame:
    category_one_hot = ", ".join(
        f"double(category_code = {code})" for code in range(1, len(CATEGORIES) + 1)
    )
    return df.withColumn(
        "features", array_to_vector(expr(f"array({category_one_hot}, weekday, size)"))
    )
