"""The five business reports, plus sanity checks to confirm that data is flowing.

Reports run on the raw lake tables without filtering or deduplication. Null keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    lit,
)

from shoplake.functions.times import raw_event_date
from shoplake.functions.values import line_revenue
from shoplake.operators.frames import union_by_name

TOP_PRODUCTS = 200
TOP_CUSTOMERS = 500


def order_by_amount_desc(amount_col: str, *tie_breakers: str) -> list[Column]:
    """Build a descending sort order on an amount, rounded so floating-point error does not reorder rows across runs."""
    return [
        F.round(amount_col, 2).desc_nulls_last(),
        *map(asc_nulls_last, tie_breakers),
    ]


def order_volume_daily(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average price per event date and category, latest date first."""
    return (
        orders.groupBy(raw_event_date().alias("order_date"), "category")
        .agg(count("*").alias("order_count"), *_revenue_and_price_aggs())
        .orderBy(desc_nulls_last("order_date"), asc_nulls_last("category"))
    )


def product_performance(orders: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top (product, category) pairs by revenue."""
    return (
        orders.groupBy("product_id", "category")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units_sold"),
            *_revenue_and_price_aggs(),
        )
        .orderBy(*order_by_amount_desc("revenue", "product_id", "category"))
        .limit(top)
    )


def customer_behavior(
    orders: DataFrame, views: DataFrame, top: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers, with metrics equivalent to aggregating a left join of orders to page views.

    The metrics include join fan-out: ``lifetime_value`` counts each order once per view, and ``page_views``
    counts each view once per order. See ``customers.customer_value`` for metrics without fan-out. To avoid
    the many-to-many join, each side is pre-aggregated to one row per customer and the counts are multiplied.
    """
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("order_rows"),
        count_distinct("order_id").alias("total_orders"),
        F.sum(line_revenue()).alias("spend"),
    )
    view_stats = views.groupBy("customer_id").agg(
        count("*").alias("view_rows"),
        count("session_id").alias("session_rows"),
        count_distinct("session_id").alias("sessions"),
    )
    return (
        order_stats.join(view_stats, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "total_orders",
            "spend * coalesce(view_rows, 1) AS lifetime_value",
            "coalesce(sessions, 0) AS sessions",
            "order_rows * coalesce(session_rows, 0) AS page_views",
        )
        .orderBy(*order_by_amount_desc("lifetime_value", "customer_id"))
        .limit(top)
    )


def device_breakdown(views: DataFrame) -> DataFrame:
    """Count views, distinct sessions and distinct customers per device type."""
    return views.groupBy("device_type").agg(
        count("*").alias("view_count"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def carrier_performance(shipments: DataFrame) -> DataFrame:
    """Count shipments and distinct orders per carrier, sorted by shipment count descending."""
    return (
        shipments.groupBy("carrier")
        .agg(
            count("*").alias("shipments"),
            count_distinct("order_id").alias("unique_orders"),
        )
        .orderBy(desc("shipments"), asc_nulls_last("carrier"))
    )


def sanity_checks(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Return total orders, order count and average price per category, and views per device in one DataFrame."""
    row_count = count("*").alias("row_count")
    checks = {
        "order_total": orders.agg(row_count),
        "by_category": orders.groupBy(expr("category AS group_value")).agg(
            row_count, avg("price").alias("avg_price")
        ),
        "by_device": views.groupBy(expr("device_type AS group_value")).agg(row_count),
    }
    check_results = union_by_name(
        result.withColumn("check_name", lit(name)) for name, result in checks.items()
    )
    return check_results.select("check_name", "group_value", "row_count", "avg_price")


def _revenue_and_price_aggs() -> list[Column]:
    return [F.sum(line_revenue()).alias("revenue"), avg("price").alias("avg_price")]
