"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, lit, row_number, struct

from shoplake.functions.times import event_time
from shoplake.functions.values import pushdown_barrier

# Parser options that disable the non-standard JSON extensions Spark accepts by default.
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Unwraps the ``parse_wrapped_json_sql`` result in ``_parsed``. Null unless the payload was exactly one object.
UNWRAP_JSON_SQL = (
    "IF(_parsed._corrupt_record IS NULL AND size(_parsed.frame) = 2 AND size(get(_parsed.frame, 0)) = 1"
    " AND size(get(_parsed.frame, 1)) = 0, get(get(_parsed.frame, 0), 0), NULL)"
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_valid_event_time(df: DataFrame) -> DataFrame:
    """Parse the timestamp of each lake row into ``event_time``, dropping rows where it is missing or invalid."""
    return df.withColumn("event_time", pushdown_barrier(event_time())).filter(
        "event_time IS NOT NULL"
    )


def parse_wrapped_json_sql(object_type: str) -> str:
    """Build SQL that parses ``payload`` as a struct or map type inside a fixed JSON wrapper.

    On its own, ``from_json`` ignores anything after the first value and returns partial results for malformed input.
    The wrapper makes it possible to check that the payload was exactly one complete object.
    """
    # A payload containing ']' could close the array wrapper early, but would then be invalid in an object wrapper.
    is_safe_to_wrap = """NOT contains(payload, ']') OR json_object_keys('{"frame":' || payload || '}') IS NOT NULL"""
    wrapped_payload = """'{"frame":[[' || payload || '],[]]}'"""
    wrapper_schema = f"frame ARRAY<ARRAY<{object_type}>>, _corrupt_record STRING"
    return f"from_json(IF({is_safe_to_wrap}, {wrapped_payload}, NULL), '{wrapper_schema}', {_STRICT_JSON})"


def with_json_object(df: DataFrame, object_type: str) -> DataFrame:
    """Parse ``payload`` into a struct or map column ``event``, which is null unless the payload is one JSON object."""
    parsed = df.withColumn(
        "_parsed", pushdown_barrier(expr(parse_wrapped_json_sql(object_type)))
    )
    return parsed.withColumn("event", expr(UNWRAP_JSON_SQL)).drop("_parsed")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a large group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def explode_records(records: Iterable[dict[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values may be columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))
