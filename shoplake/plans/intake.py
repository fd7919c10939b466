"""Intake queries: validate ``raw_events``, publish them, and handle rejected events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from shoplake.events import ORDER_PLACED, ORDER_SHIPPED, PAGE_VIEW, Check, Normalizer
from shoplake.functions.times import parse_time
from shoplake.jobs.dead_letters import DeadLetterTable
from shoplake.operators.frames import with_json_object
from shoplake.operators.messages import serialize
from shoplake.operators.validation import (
    get_valid_events,
    apply_rules,
    get_validation_results,
)
from shoplake.session import new_work_folder
from shoplake.sources.broker import FileBroker
from shoplake.sources.tables import read_table, stream_table
from shoplake.streaming.publishing import PublishingJob

# Shop-specific rules on top of the order schema: trim and validate customer IDs, and enforce a price range.
HOUSE_RULES = {
    "customer_id": (
        Normalizer(trim),
        Check(lambda customer_id: customer_id.rlike(r"\Acust_[0-9]+\z")),
    ),
    "price": (Check(lambda price: price.between(0.01, 100_000)),),
}


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and errors for each incoming order."""
    return get_validation_results(
        read_table(spark, data_dir, "raw_events"), ORDER_PLACED
    )


def validate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and errors (e.g. a past delivery date) for each incoming shipment."""
    return get_validation_results(
        read_table(spark, data_dir, "raw_events"), ORDER_SHIPPED
    )


def validate_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and errors for each incoming page view."""
    return get_validation_results(read_table(spark, data_dir, "raw_events"), PAGE_VIEW)


def normalize_accepted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders as typed rows, with missing IDs and timestamps filled in and prices rounded to cents."""
    return get_valid_events(
        read_table(spark, data_dir, "raw_events"), ORDER_PLACED
    ).selectExpr(
        *(
            "intake_id",
            "event_type",
            "string(sent.order_id) AS sent_order_id",
            "order_id",
        ),
        *(
            "customer_id",
            "product_id",
            "category",
            "quantity",
            "price",
            "timestamp AS event_time",
        ),
    )


def custom_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``HOUSE_RULES`` to the orders that pass schema validation."""
    orders = get_valid_events(read_table(spark, data_dir, "raw_events"), ORDER_PLACED)
    return apply_rules(orders, HOUSE_RULES).select(
        "intake_id", "customer_id", "price", "valid", "errors"
    )


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all incoming events to their topics and return the published messages."""
    work_dir = new_work_folder(spark, "publishing")
    broker = FileBroker(f"{work_dir}/topics")
    PublishingJob(spark, broker, f"{work_dir}/state").drain(
        stream_table(spark, data_dir, "raw_events")
    )
    published = with_json_object(
        broker.published(spark),
        "STRUCT<event_type STRING, timestamp STRING, price DOUBLE>",
    )
    return published.select(
        col("msg_offset").alias("intake_id"),
        "topic",
        "event.event_type",
        parse_time(col("event.timestamp")).alias("event_time"),
        "event.price",
        col("payload").alias("message"),
    )


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected events, with their errors and payloads, to a dead-letter table and return its rows."""
    return _build_dead_letter_table(spark, data_dir).read()


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish events rejected only for padding or letter case, and return the outcome of every dead letter."""
    dlq_table = _build_dead_letter_table(spark, data_dir)
    broker = FileBroker(new_work_folder(spark, "replayed"))
    dlq_table.replay(broker)
    return dlq_table.outcomes(broker)


def serialize_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the lake's page views to wire format so they can be republished to their topic."""
    return serialize(read_table(spark, data_dir, "page_views"), PAGE_VIEW)


def _build_dead_letter_table(spark: SparkSession, data_dir: str) -> DeadLetterTable:
    dlq_table = DeadLetterTable(spark, new_work_folder(spark, "dead-letters"))
    dlq_table.collect_rejects(stream_table(spark, data_dir, "raw_events"))
    return dlq_table
