"""Customer segmentation using k-means on order count, view count and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit, log1p, stddev_pop

from shoplake.models.holdout import customer_activity
from shoplake.session import checkpoint_with_aggregates

_MEASURES = ("order_rows", "view_rows", "spend")


def customer_segments(
    orders: DataFrame, views: DataFrame, segment_count: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's measures and ``segment``, clustering on the log-transformed, standardized measures."""
    per_customer = (
        customer_activity(orders, views)
        .groupBy("customer_id")
        .agg(
            expr("count_if(is_order) AS order_rows"),
            expr("count_if(NOT is_order) AS view_rows"),
            expr("sum(IF(price > 0 AND quantity > 0, price * quantity, 0)) AS spend"),
        )
    )
    log_cols = [log1p(name) for name in _MEASURES]
    customers, moments = checkpoint_with_aggregates(
        per_customer, *map(avg, log_cols), *map(stddev_pop, log_cols)
    )
    means = moments[: len(log_cols)]
    stddevs = moments[len(log_cols) :]
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))
    scaled = (
        (log_col - mean) / (stddev or 1.0)
        for log_col, mean, stddev in zip(log_cols, means, stddevs)
    )
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segment_count, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
