"""Customer analytics that combine orders and page views.

Orders and views are never joined at row level. A shared account, such as the guest account, is a hot key
in both tables, so the join would produce more rows than the entire lake.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from shoplake.functions.times import (
    DAY,
    HOUR,
    arrival_day,
    from_micros,
    to_micros,
    week_start,
)
from shoplake.functions.values import line_revenue, nulls_last
from shoplake.operators.frames import with_valid_event_time, union_by_name
from shoplake.operators.ordered import running, time_block
from shoplake.operators.skew import join_lookup, apply_with_skew_split


def customer_value(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Summarize orders, spend, sessions, views, last order date and main device for each customer in either table."""
    orders, views = (df.filter("customer_id IS NOT NULL") for df in (orders, views))
    order_stats = orders.groupBy("customer_id").agg(
        count_distinct("order_id").alias("total_orders"),
        F.sum(line_revenue()).alias("lifetime_value"),
        F.max(arrival_day()).alias("last_order_date"),
    )
    session_counts = views.groupBy("customer_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    device_stats = (
        views.groupBy("customer_id", "device_type")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("page_views"),
            expr(
                "min(struct(device_type IS NULL, -count, device_type)).device_type AS main_device"
            ),
        )
    )
    metric_cols = ["total_orders", "lifetime_value", "sessions", "page_views"]
    customers = order_stats.join(
        session_counts.join(device_stats, "customer_id"), "customer_id", "full"
    )
    return customers.select(
        "customer_id", *metric_cols, "last_order_date", "main_device"
    ).fillna(0, metric_cols)


def order_view_pairs(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Count (order, view) pairs from the same customer, by category and device.

    An order whose customer has no views counts as one pair with ``matched`` set to false.
    """
    order_counts = orders.groupBy("customer_id", "category").agg(
        count("*").alias("orders")
    )
    view_counts = views.groupBy("customer_id", "device_type").agg(
        count("*").alias("views")
    )
    return (
        order_counts.join(view_counts, "customer_id", "left")
        .groupBy("category", "device_type", isnotnull("views").alias("matched"))
        .agg(
            expr("sum(orders * coalesce(views, 1)) AS pairs"),
            count("customer_id").alias("customers"),
        )
    )


def last_view_attribution(
    orders: DataFrame, views: DataFrame, window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each order to the customer's latest view of that product within the lookback ``window``.

    Orders and views are unioned into one timeline per customer and product, and the latest view is forward-filled.
    """
    keys = ["customer_id", "product_id"]
    view_cols = ["session_id", "device_type"]
    # The minimum of this struct is the latest view, with ties broken by the smallest session ID and device type.
    view_struct = struct(
        expr("-micros AS age"), *nulls_last("session_id"), *nulls_last("device_type")
    )
    is_in_window = col("micros") + col("running.age") <= window // timedelta(
        microseconds=1
    )

    def attribute_orders(events: DataFrame, is_skewed: bool) -> DataFrame:
        timeline = _build_timeline(events, [*keys, *view_cols]).withColumn(
            "view", when(~col("is_order"), view_struct)
        )
        return (
            running(
                timeline,
                keys,
                ["micros", "is_order"],
                time_block(is_skewed),
                "view",
                F.min,
            )
            .filter("is_order")
            .withColumn("view", when(is_in_window, col("running")))
            .select(
                "order_id",
                *keys,
                from_micros(col("micros")).alias("placed_at"),
                from_micros(-col("view.age")).alias("viewed_at"),
                *(f"view.{name}" for name in view_cols),
            )
        )

    return apply_with_skew_split(
        _union_orders_and_views(orders, views, keys), keys, attribute_orders
    )


def views_before_order(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Count the customer's page views in the hour and in the day before each order.

    Each count is the difference between the cumulative view count at order time and at the start of the window.
    """
    keys = ["customer_id"]
    lookbacks = {"views_1h": HOUR, "views_24h": DAY}
    lookback_offsets = when(col("is_order"), lit([0, *lookbacks.values()])).otherwise(
        lit([0])
    )
    view_count_exprs = [
        expr(
            f"sum(CASE back WHEN 0 THEN running WHEN {offset} THEN -running END)"
        ).alias(name)
        for name, offset in lookbacks.items()
    ]

    def count_views(events: DataFrame, is_skewed: bool) -> DataFrame:
        timeline = (
            _build_timeline(events, keys)
            .withColumn("back", explode(lookback_offsets))
            .withColumn("micros", col("micros") - col("back"))
        )
        # Order rows have views = 0, so they sort before views with the same timestamp and do not count them.
        return (
            running(
                timeline,
                keys,
                ["micros", "views"],
                time_block(is_skewed),
                "views",
                F.sum,
            )
            .filter("is_order")
            .groupBy(
                "order_id",
                *keys,
                from_micros(col("micros") + col("back")).alias("placed_at"),
            )
            .agg(*view_count_exprs)
        )

    return apply_with_skew_split(
        _union_orders_and_views(orders, views, keys), keys, count_views
    )


def product_funnel(
    views: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Count customers per product at each successive funnel stage: viewed, ordered, shipped."""
    keys = ["customer_id", "product_id"]
    first_views = (
        with_valid_event_time(views.dropna(subset=keys))
        .groupBy(*keys)
        .agg(F.min("event_time").alias("first_view"))
    )
    last_shipments = (
        with_valid_event_time(shipments)
        .groupBy("order_id")
        .agg(F.max("event_time").alias("last_dispatch"))
    )
    last_orders = (
        with_valid_event_time(
            join_lookup(orders.dropna(subset=keys), last_shipments, ["order_id"])
        )
        .groupBy(*keys)
        .agg(
            expr("max(event_time) AS last_order"),
            expr(
                "max(IF(last_dispatch >= event_time, event_time, NULL)) AS last_served_order"
            ),
        )
    )
    return (
        first_views.join(last_orders, keys, "left")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS viewers"),
            expr("count_if(last_order >= first_view) AS buyers"),
            expr("count_if(last_served_order >= first_view) AS served"),
        )
        .selectExpr("*", "buyers / viewers AS conversion")
    )


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new customers that orders again in each later week."""
    customer_weeks = with_valid_event_time(
        orders.filter("customer_id IS NOT NULL")
    ).select("customer_id", week_start(col("event_time")).alias("week"))
    return (
        customer_weeks.distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_number")
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def _union_orders_and_views(
    orders: DataFrame, views: DataFrame, keys: list[str]
) -> DataFrame:
    """Union orders and views, dropping rows with a null in any of ``keys``. Only order rows have an ``order_id``."""
    return union_by_name([orders.filter("order_id IS NOT NULL"), views]).dropna(
        subset=keys
    )


def _build_timeline(events: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return one row per order at its earliest time (``micros``), and one per view timestamp with a ``views`` count."""
    is_order = isnotnull("order_id")
    return (
        with_valid_event_time(events)
        .groupBy(
            *group_cols, "order_id", when(~is_order, col("event_time")).alias("instant")
        )
        .agg(
            to_micros(F.min("event_time")).alias("micros"),
            count_if(~is_order).alias("views"),
        )
        .select(*group_cols, "order_id", is_order.alias("is_order"), "micros", "views")
    )
