"""Sales and fulfilment analyses of the order and shipment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from shoplake.functions.times import (
    ARRIVAL_COLUMNS,
    raw_event_date,
    event_time,
    hours_between,
    parse_time,
    week_start,
)
from shoplake.functions.values import pushdown_barrier, line_revenue
from shoplake.operators.frames import with_valid_event_time, top_per_group
from shoplake.operators.ordered import exact_quantiles
from shoplake.session import checkpointed


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate sales by day and category, with subtotals and a grand total. ``grain`` identifies the level."""
    return (
        orders.withColumn("order_date", raw_event_date())
        .cube("order_date", "category")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'day_category', 'day', 'category', 'total') AS grain"
            ),
            count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
            count_distinct("customer_id").alias("buyers"),
        )
        .select(
            "grain",
            "order_date",
            "category",
            "order_count",
            "units",
            "revenue",
            "buyers",
        )
    )


def redelivered_revenue(orders: DataFrame) -> DataFrame:
    """Compute the order count and revenue that redelivered duplicates add to each row of the daily sales report."""
    version_counts = orders.groupBy(*orders.drop(*ARRIVAL_COLUMNS).columns).count()
    duplicate_count = col("count") - 1
    return version_counts.groupBy(raw_event_date().alias("order_date"), "category").agg(
        F.sum("count").alias("order_count"),
        F.sum(duplicate_count).alias("copies"),
        F.sum(line_revenue() * col("count")).alias("revenue"),
        F.sum(line_revenue() * duplicate_count).alias("revenue_of_copies"),
    )


def daily_top_products(orders: DataFrame, top: int = 10) -> DataFrame:
    """Return the top products by revenue per day and category, with their previous day's rank.

    The previous rank may fall outside the top N. It is computed only for the top products, by counting
    the products ranked ahead of each, which avoids sorting all of a day's products.
    """
    sales = checkpointed(
        with_valid_event_time(
            orders.dropna(subset=["product_id", "category", "price", "quantity"])
        )
        .groupBy(
            col("event_time").cast("date").alias("event_date"), "category", "product_id"
        )
        .agg(F.sum(line_revenue()).alias("revenue"))
        .withColumn(
            "standing", expr("struct(0 - round(revenue, 2) AS deficit, product_id)")
        )
    )
    group_cols = ["event_date", "category"]
    top_products = top_per_group(
        sales, group_cols, ["standing"], top, "product_rank"
    ).drop("standing")
    previous_day = sales.selectExpr(
        "date_add(event_date, 1) AS event_date", "category", "product_id", "standing"
    )
    top_with_previous = top_products.join(
        previous_day.withColumnRenamed("standing", "own_standing"),
        [*group_cols, "product_id"],
        "left",
    )
    previous_ranks = (
        previous_day.drop("product_id")
        .join(top_with_previous, group_cols)
        .filter("standing <= own_standing")
        .groupBy(*group_cols, "product_id")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    ranked = top_products.join(previous_ranks, [*group_cols, "product_id"], "left")
    return ranked.select(
        *group_cols, "product_rank", "product_id", "revenue", "previous_rank"
    )


def order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the status (shipped, open or unknown_order), parcel count and hours to ship for each order ID."""
    placed = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min(event_time()).alias("placed_at"), lit(True).alias("known"))
    )
    shipped = (
        shipments.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(event_time()).alias("first_shipped_at"),
            count_distinct("tracking_number").alias("parcels"),
        )
    )
    return placed.join(shipped, "order_id", "full").select(
        "order_id",
        expr(
            "CASE WHEN known IS NULL THEN 'unknown_order' WHEN parcels IS NULL THEN 'open' ELSE 'shipped' END"
        ).alias("status"),
        "placed_at",
        "first_shipped_at",
        expr("coalesce(parcels, 0) AS parcels"),
        hours_between(col("placed_at"), col("first_shipped_at")).alias("hours_to_ship"),
    )


def carrier_lead_times(shipments: DataFrame) -> DataFrame:
    """Summarize hours from dispatch to estimated delivery per carrier and week, deduplicating redelivered rows."""
    deduplicated = with_valid_event_time(shipments.drop(*ARRIVAL_COLUMNS).distinct())
    lead_hours = hours_between(col("event_time"), parse_time(col("estimated_delivery")))
    # Use a struct as the join key so that rows with a null carrier still match.
    carrier_week_key = struct(
        "carrier", week_start(col("event_time")).alias("week_start")
    )
    lead_time_counts = checkpointed(
        deduplicated.withColumn("lead", pushdown_barrier(lead_hours))
        .filter("lead IS NOT NULL")
        .groupBy(carrier_week_key.alias("week"), "lead")
        .count()
    )
    totals = lead_time_counts.groupBy("week").agg(
        expr("sum(count) AS shipments"),
        expr("sum(IF(lead <= 0, count, 0)) AS not_future"),
        expr("sum(lead * count) / sum(count) AS mean_hours"),
    )
    quantiles = exact_quantiles(
        lead_time_counts, "week", "lead", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return totals.join(quantiles, "week").select("week.*", "*").drop("week")
