"""Serialize events into broker messages and route invalid events to the dead letter queue."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from shoplake.events import DEAD_LETTER, EVENT_SCHEMAS, EventSchema, FieldType
from shoplake.functions.times import format_time, parse_time
from shoplake.operators.validation import is_valid

_ERROR_MESSAGES = {
    "unknown": "is not a known kind of event",
    "malformed": "is not a JSON object",
    "missing": "is required",
    "null": "must not be null",
    "enum": "is not an allowed value",
    "type": "has the wrong type",
    "range": "is out of range",
    "past": "is not in the future",
}


def serialize_event(
    schema: EventSchema, values: Mapping[str, Column] | Column
) -> Column:
    """Serialize an event to JSON with exactly the schema's fields, in schema order, including nulls."""
    fields = []
    for field in schema.fields:
        value = values[field.name]
        fields.append(
            (format_time(value) if field.type is FieldType.TIME else value).alias(
                field.name
            )
        )
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def error_text() -> Column:
    """Format an event's validation errors as readable text, one ``field: message [code=name]`` line per error."""
    lines = regexp_replace(
        "errors", r"([^:,]+):([^,]+),?", "\n$1: fails a check [code=$2]"
    )
    for code, message in _ERROR_MESSAGES.items():
        lines = replace(
            lines, lit(f"fails a check [code={code}]"), lit(f"{message} [code={code}]")
        )
    return concat(lit("Event rejected"), lines)


def route_events(
    validated_events: DataFrame, schemas: Sequence[EventSchema] = EVENT_SCHEMAS
) -> DataFrame:
    """Build one message per event, routed to its event type's topic if valid or the dead letter topic otherwise."""
    dead_letter = serialize_event(
        DEAD_LETTER, {"event_type": col("kind"), "error": error_text()}
    )
    topic = when(~is_valid(), DEAD_LETTER.topic)
    payload = when(~is_valid(), dead_letter)
    for schema in schemas:
        matches_kind = col("kind") == schema.kind
        topic = topic.when(matches_kind, schema.topic)
        payload = payload.when(matches_kind, serialize_event(schema, col(schema.kind)))
    return validated_events.select(
        "intake_id",
        "kind",
        "received_at",
        topic.alias("topic"),
        payload.alias("payload"),
    )


def dead_letters(validated_events: DataFrame) -> DataFrame:
    """Return the rejected events with their errors and the columns needed to revalidate them."""
    return validated_events.filter(~is_valid()).select(
        "intake_id",
        col("kind").alias("event_type"),
        regexp_replace("errors", ":[^,]*", "").alias("bad_fields"),
        error_text().alias("error_text"),
        "payload",
        "received_at",
    )


def serialize(df: DataFrame, schema: EventSchema) -> DataFrame:
    """Serialize lake table rows back into messages without validation, normalizing timestamps to UTC."""
    values = {field.name: col(field.lake_column) for field in schema.fields}
    time_columns = {
        field.lake_column for field in schema.fields if field.type is FieldType.TIME
    }
    parsed_df = df.withColumns(
        {column: parse_time(col(column)) for column in time_columns}
    )
    return parsed_df.select(
        lit(schema.topic).alias("topic"),
        serialize_event(schema, values).alias("message"),
    )
