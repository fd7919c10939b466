"""Scalar column expressions for JSON types, numbers, monetary amounts and IDs."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    substring,
    when,
)

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, string, boolean, array, object or number."""
    type_by_prefix = expr(
        "map('VO', 'null', 'ST', 'string', 'BO', 'boolean', 'AR', 'array', 'OB', 'object',"
        " 'BI', 'number', 'DE', 'number', 'DO', 'number')"
    )
    return type_by_prefix[substring(schema_of_variant(value), 1, 2)]


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is an unquoted JSON number; otherwise return null."""
    return when(json_type(value) == "number", value.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite."""
    return F.abs(number) <= sys.float_info.max


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double. Return null unless it is a finite number in JSON syntax."""
    number = text.try_cast("double")
    return when(text.rlike(_JSON_NUMBER_PATTERN) & is_finite(number), number)


def round_price(price: Column) -> Column:
    """Round a double's exact binary value to cents using half-even rounding, so 2.675 becomes 2.67.

    ``round`` and ``bround`` use the shortest decimal representation instead and return 2.68.
    """
    return call_function("format_number", price, lit("0.00")).try_cast("double")


def line_revenue() -> Column:
    """Return an order row's revenue (price times quantity), or null if either input is null."""
    return col("price") * col("quantity")


def has_text(text: Column) -> Column:
    """Return whether ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def nulls_last(col_name: str) -> list[Column]:
    """Return struct fields that order a column's nulls last in ``min(struct(...))``."""
    return [isnull(col_name).alias(f"{col_name}_is_null"), col(col_name)]


def stable_uuid(*identity: Column) -> Column:
    """Hash ``identity`` into a deterministic UUID in version 4 format, so task retries produce the same ID."""
    digest = sha2(concat_ws("|", *(column.cast("string") for column in identity)), 256)
    return regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown. Use it in a separate ``select``.

    Spark pushes a filter below a projection by inlining the projected expression. For parsing expressions, that
    repeats the most expensive part of the job. Filters on a generator's output cannot be pushed below it.
    """
    return explode(array(value))
