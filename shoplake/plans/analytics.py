"""Sales, fulfilment, customer and browsing analytics that supplement the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import browsing, co_viewing, customers, sales
from shoplake.sources.tables import read_table, read_tables


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and distinct buyers by day and category, with subtotals and a grand total."""
    return sales.revenue_rollup(read_table(spark, data_dir, "orders_placed"))


def redelivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered (duplicate) order events inflate the daily sales report."""
    return sales.redelivered_revenue(read_table(spark, data_dir, "orders_placed"))


def daily_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per day and category, with their previous day's rank."""
    return sales.daily_top_products(read_table(spark, data_dir, "orders_placed"))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with shipments."""
    return sales.order_fulfilment(
        *read_tables(spark, data_dir, "orders_placed", "orders_shipped")
    )


def carrier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize estimated delivery lead times per carrier and week."""
    return sales.carrier_lead_times(read_table(spark, data_dir, "orders_shipped"))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and browsing metrics per customer, without join fan-out."""
    return customers.customer_value(
        *read_tables(spark, data_dir, "orders_placed", "page_views")
    )


def order_view_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-customer (order, page view) pairs by order category and device type."""
    return customers.order_view_pairs(
        *read_tables(spark, data_dir, "orders_placed", "page_views")
    )


def last_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the session and device of the customer's last view of the product."""
    return customers.last_view_attribution(
        *read_tables(spark, data_dir, "orders_placed", "page_views")
    )


def views_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's page views in the 1-hour and 24-hour windows before each order."""
    return customers.views_before_order(
        *read_tables(spark, data_dir, "orders_placed", "page_views")
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per product at each funnel stage: viewed, ordered and shipped."""
    return customers.product_funnel(
        *read_tables(spark, data_dir, "page_views", "orders_placed", "orders_shipped")
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new buyers who order again in later weeks."""
    return customers.weekly_retention(read_table(spark, data_dir, "orders_placed"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each browsing session's time span, page depth, and entry and exit URLs."""
    return browsing.session_summary(read_table(spark, data_dir, "page_views"))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often viewed in the same session as each product."""
    return co_viewing.co_viewed_products(read_table(spark, data_dir, "page_views"))


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that share sessions, such as households and guests who sign in."""
    return browsing.linked_customers(read_table(spark, data_dir, "page_views"))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the navigation graph."""
    return browsing.navigation_rank(read_table(spark, data_dir, "page_views"))
