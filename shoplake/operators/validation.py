"""Validation of incoming events against their schemas.

The input has the columns of ``raw_events``: ``intake_id``, ``kind``, ``received_at`` and ``payload``.
All steps are row-level, need no shuffle and support both batch and streaming. ``received_at`` is used as
the current time, so revalidating an event later gives the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shoplake.events import (
    EVENT_SCHEMAS,
    Check,
    EventSchema,
    Field,
    FieldType,
    Normalizer,
    Rule,
)
from shoplake.functions.times import parse_time
from shoplake.functions.values import pushdown_barrier, json_string, parse_number
from shoplake.operators.frames import with_json_object


def validate(
    raw_events: DataFrame,
    schemas: Sequence[EventSchema] = EVENT_SCHEMAS,
    repair: bool = False,
) -> DataFrame:
    """Validate each event against the schema for its kind, parsing the payload once.

    Adds ``errors``, a comma-separated list of ``field:code`` in schema field order (empty for valid events),
    and one struct column per schema, named after its kind. For a valid event of that kind, the struct holds
    the typed, normalized fields with defaults applied. ``sent`` holds the raw field values as variants.

    If ``repair`` is true, padding and case in ``kind`` and enum values are normalized before validation.
    """
    if repair:
        raw_events = raw_events.withColumn("kind", normalize_kind(col("kind"), schemas))
    fields = {
        _typed_name(field): field for schema in schemas for field in schema.fields
    }
    fields_ddl = ", ".join(
        dict.fromkeys(f"`{field.name}` VARIANT" for field in fields.values())
    )
    parsed = with_json_object(raw_events, f"STRUCT<{fields_ddl}>").withColumns(
        {name: _typed_value(field) for name, field in fields.items()}
    )

    kind = col("kind")
    is_known_kind = kind.isNotNull() & kind.isin([schema.kind for schema in schemas])
    errors = when(~is_known_kind, "kind:unknown").when(
        isnull("event"), "payload:malformed"
    )
    field_results = {
        field: _validate_field(field, repair)
        for field in {f for schema in schemas for f in schema.fields}
    }
    event_structs = []
    for schema in schemas:
        values, field_errors = zip(*(field_results[field] for field in schema.fields))
        errors = errors.when(kind == schema.kind, concat_ws(",", *field_errors))
        is_accepted = (kind == schema.kind) & is_valid()
        event_structs.append(when(is_accepted, struct(*values)).alias(schema.kind))
    validated = parsed.withColumn("errors", pushdown_barrier(errors))
    return validated.select(
        *raw_events.columns, col("event").alias("sent"), "errors", *event_structs
    )


def is_valid() -> Column:
    """Return a predicate that is true for validated events with no errors."""
    return expr("errors = ''")


def normalize_kind(
    kind: Column, schemas: Sequence[EventSchema] = EVENT_SCHEMAS
) -> Column:
    """Normalize the padding and case of a known ``kind``, leaving unrecognized values unchanged."""
    return _normalize_enum_value(kind, [schema.kind for schema in schemas])


def get_validation_results(raw_events: DataFrame, schema: EventSchema) -> DataFrame:
    """Return the ``valid`` flag and ``errors`` for each event of the schema's kind."""
    validated = validate(raw_events.filter(col("kind") == schema.kind), [schema])
    return validated.select("intake_id", is_valid().alias("valid"), "errors")


def get_valid_events(raw_events: DataFrame, schema: EventSchema) -> DataFrame:
    """Return valid events of the schema's kind as typed rows, with ``intake_id``, ``received_at`` and ``sent``."""
    validated = validate(raw_events.filter(col("kind") == schema.kind), [schema])
    return validated.filter(is_valid()).select(
        "intake_id", "received_at", "sent", f"{schema.kind}.*"
    )


def apply_rules(events: DataFrame, rules: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Apply each field's custom rules to typed events in order, adding ``errors`` and ``valid`` columns."""
    values, field_errors = {}, []
    for name, field_rules in rules.items():
        values[name], failures = _run_rules(col(name), field_rules)
        field_errors.append(_first_error(name, failures))
    return events.withColumns(
        {**values, "errors": concat_ws(",", *field_errors)}
    ).withColumn("valid", is_valid())


def _typed_name(field: Field) -> str:
    return f"_{field.name}_as_{field.type.value}"


def _typed_value(field: Field) -> Column:
    """Parse a field's raw value as its declared type, returning null on a mismatch. Numbers may be quoted."""
    raw_value = col(f"event.`{field.name}`")
    if field.type is FieldType.TEXT:
        return json_string(raw_value)
    text = raw_value.try_cast("string")
    if field.type is FieldType.TIME:
        return parse_time(text)
    number = parse_number(text)
    return when(number % 1 == 0, number) if field.type is FieldType.INTEGER else number


def _validate_field(field: Field, repair: bool) -> tuple[Column, Column]:
    """Return a field's final value and its first error (null if the field is valid)."""
    raw_value = col(f"event.`{field.name}`")
    value = col(_typed_name(field))
    if field.allowed:
        value = _normalize_enum_value(value, field.allowed) if repair else value
        base_check = Check(lambda text: text.isin(*field.allowed), "enum")
    else:
        base_check = Check(isnotnull, "type")
    value, failures = _run_rules(value, (base_check, *field.rules))
    value = value.try_cast(field.type.value)
    is_missing = isnull(raw_value)
    if field.default:
        value = when(is_missing, field.default()).otherwise(value)
    presence_cases = [
        (is_missing, None if field.default else "missing"),
        (is_variant_null(raw_value), "null"),
    ]
    return value.alias(field.name), _first_error(field.name, presence_cases + failures)


def _run_rules(
    value: Column, rules: Sequence[Rule]
) -> tuple[Column, list[tuple[Column, str | None]]]:
    """Return the normalized value and a (failure condition, error code) pair for each check."""
    failures = []
    for rule in rules:
        if isinstance(rule, Normalizer):
            value = rule.apply(value)
        else:
            failures.append((~rule.holds(value).eqNullSafe(True), rule.code))
    return value, failures


def _first_error(field_name: str, cases: Sequence[tuple[Column, str | None]]) -> Column:
    """Return ``field_name:code`` for the first matching case, or null if none matches or that case has no code."""
    error = when(lit(False), "")
    for condition, code in cases:
        error = error.when(condition, code and f"{field_name}:{code}")
    return error


def _normalize_enum_value(text: Column, allowed_values: Sequence[str]) -> Column:
    """Return the allowed value matching ``text``, ignoring surrounding spaces and ASCII case, or else ``text``."""
    matches = (
        when(text.rlike(rf"(?i)\A *+\Q{value}\E *\z"), value)
        for value in allowed_values
    )
    return coalesce(*matches, text)
