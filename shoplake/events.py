"""Event schemas: the fields, validation rules, topic and lake table for each event type."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from shoplake.functions.values import round_price, stable_uuid


class FieldType(Enum):
    """Supported field types, mapped to the Spark type of the validated value."""

    TEXT = "string"
    INTEGER = "int"
    NUMBER = "double"
    TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Check:
    """A validation predicate on a field's value. If it is false or null, the field fails with error ``code``."""

    holds: Callable[[Column], Column]
    code: str = "custom"


@dataclass(frozen=True)
class Normalizer:
    """A transformation of a field's value. Subsequent rules receive the transformed value."""

    apply: Callable[[Column], Column]


Rule = Check | Normalizer


@dataclass(frozen=True)
class Field:
    """A non-nullable event field, required unless it has a ``default``."""

    name: str
    type: FieldType = FieldType.TEXT
    allowed: tuple[str, ...] = ()
    default: Callable[[], Column] | None = None
    rules: tuple[Rule, ...] = ()
    lake_name: str | None = None

    @property
    def lake_column(self) -> str:
        """The field's column name in the lake tables."""
        return self.lake_name or self.name

    @property
    def lake_type(self) -> str:
        """The Spark type of the lake column. Timestamps are stored as their original strings."""
        return "string" if self.type is FieldType.TIME else self.type.value


@dataclass(frozen=True)
class EventSchema:
    """The schema of one event type, with fields in serialization order."""

    kind: str
    topic: str
    table: str
    fields: tuple[Field, ...]


def _received_at() -> Column:
    return col("received_at")


def _new_order_id() -> Column:
    return stable_uuid(col("intake_id"), _received_at())


def _event(event_type: str, topic: str, table: str, *fields: Field) -> EventSchema:
    type_field = Field(
        "event_type", allowed=(event_type,), default=lambda: lit(event_type)
    )
    timestamp_field = Field(
        "timestamp", FieldType.TIME, default=_received_at, lake_name="event_ts"
    )
    return EventSchema(event_type, topic, table, (type_field, *fields, timestamp_field))


# Allowed values for event producers.
CATEGORIES = ("electronics", "clothing", "home", "sports", "books", "beauty")
CARRIERS = ("UPS", "FedEx", "USPS", "DHL")
DEVICES = ("desktop", "mobile", "tablet")
MAX_QUANTITY = 100

ORDER_PLACED = _event(
    "order_placed",
    "orders.placed",
    "orders_placed",
    Field("order_id", default=_new_order_id),
    Field("customer_id"),
    Field("product_id"),
    Field("category", allowed=CATEGORIES),
    Field(
        "quantity",
        FieldType.INTEGER,
        rules=(Check(lambda quantity: quantity.between(1, MAX_QUANTITY), "range"),),
    ),
    Field(
        "price",
        FieldType.NUMBER,
        rules=(Check(lambda price: price > 0, "range"), Normalizer(round_price)),
    ),
)
ORDER_SHIPPED = _event(
    "order_shipped",
    "orders.shipped",
    "orders_shipped",
    Field("order_id"),
    Field("carrier", allowed=CARRIERS),
    Field("tracking_number"),
    Field(
        "estimated_delivery",
        FieldType.TIME,
        rules=(Check(lambda eta: eta > _received_at(), "past"),),
    ),
)
PAGE_VIEW = _event(
    "page_view",
    "page.views",
    "page_views",
    Field("session_id"),
    Field("customer_id"),
    Field("product_id"),
    Field("page_url"),
    Field("device_type", allowed=DEVICES),
)
DEAD_LETTER = EventSchema(
    "dead_letter",
    "orders.dlq",
    "dlq",
    (Field("event_type"), Field("error", lake_name="error_text")),
)

EVENT_SCHEMAS = (ORDER_PLACED, ORDER_SHIPPED, PAGE_VIEW)
LAKE_SCHEMAS = {schema.table: schema for schema in (*EVENT_SCHEMAS, DEAD_LETTER)}
TOPICS = tuple(schema.topic for schema in LAKE_SCHEMAS.values())
