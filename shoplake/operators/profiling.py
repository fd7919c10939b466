"""Data profiling for the lake: file inventory, payload fields, column statistics, late arrivals and dead letters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    format_string,
    lag,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    when,
)

from shoplake.events import LAKE_SCHEMAS, TOPICS
from shoplake.functions.times import (
    ARRIVAL_COLUMNS,
    HOUR,
    arrival_day,
    arrival_hour,
    event_time,
    floor_div,
    hours_between,
    parse_time,
    to_micros,
)
from shoplake.functions.values import json_type
from shoplake.operators.frames import union_by_name, with_json_object

# Object key layout of a landed file: topic, year, month, day, hour and file name.
OBJECT_KEY_PATTERN = r"(?s)\A(.+)/year=(.+)/month=(.+)/day=(.+)/hour=(.+)/(.+)\.json\z"

JSON_TYPES = ("array", "boolean", "number", "object", "string")

# Matches one line of a dead letter's error text: "field: message [code=name]".
_ERROR_LINE_PATTERN = r"(?md)^(\w+): .* \[code=(\w+)\]$"


def build_inventory(objects: DataFrame) -> DataFrame:
    """Count files and bytes per topic and hourly partition. Unrecognized keys share one row with null group columns."""
    # Keys in a directory differ only by file name, so group first to run the regex per directory, not per file.
    directory = expr(
        "IF(endswith(object_key, '.json') AND NOT endswith(object_key, '/.json'),"
        " left(object_key, length(object_key) - length(substring_index(object_key, '/', -1))) || '*.json', object_key)"
    )
    directory_stats = objects.groupBy(directory.alias("folder")).agg(
        count("*").alias("files"),
        expr("count_if(size_bytes = 0) AS empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    partition_columns = (
        nullif(regexp_extract("folder", OBJECT_KEY_PATTERN, group), lit("")).alias(name)
        for group, name in enumerate(("topic", *ARRIVAL_COLUMNS), start=1)
    )
    sums = (F.sum(name).alias(name) for name in ("files", "empty_files", "total_bytes"))
    return directory_stats.groupBy(*partition_columns).agg(
        *sums, F.max("last_modified").alias("last_modified")
    )


def find_landing_gaps(objects: DataFrame) -> DataFrame:
    """Find the periods in which no data landed for a topic, from ``gap_start`` until ``resumed_at``.

    Only non-empty partitions that are visible to the lake tables are considered.
    """
    hour = parse_time(format_string("%s-%s-%sT%s:00:00", *ARRIVAL_COLUMNS))
    previous_hour = lag("resumed_at").over(
        Window.partitionBy("topic").orderBy("resumed_at")
    )
    return (
        build_inventory(objects)
        .filter(col("topic").isin(*TOPICS) & (col("total_bytes") > 0))
        .withColumn("resumed_at", hour)
        .select(
            "topic",
            (previous_hour + expr("INTERVAL '1' HOUR")).alias("gap_start"),
            "resumed_at",
        )
        .withColumn(
            "missing_hours",
            hours_between(col("gap_start"), col("resumed_at")).cast("bigint"),
        )
        .filter("missing_hours > 0")
    )


def profile_fields_by_day(messages: DataFrame) -> DataFrame:
    """Profile every observed or declared payload field and its JSON types, per topic and arrival day."""
    parsed_messages = with_json_object(messages, "MAP<STRING, VARIANT>").filter(
        "event IS NOT NULL"
    )
    land_date = col("consumed_at").cast("date").alias("land_date")
    field_counts = (
        parsed_messages.select(
            "topic", land_date, explode_outer("event").alias("key", "value")
        )
        .groupBy("topic", "land_date", "key", json_type(col("value")).alias("type"))
        .count()
    )
    expected_fields = coalesce(
        *(
            when(
                col("topic") == schema.topic,
                lit([field.name for field in schema.fields]),
            )
            for schema in LAKE_SCHEMAS.values()
        ),
        array(),
    )
    # Explode each count over its topic's declared fields too, so fields missing from every payload still get a row.
    type_exprs = (
        f"IF(bool_or(key <=> field_name AND type = '{name}'), '{name}', NULL)"
        for name in JSON_TYPES
    )
    return (
        field_counts.withColumn("expected", expected_fields)
        .selectExpr("*", "explode(array_union(expected, array(key))) AS field_name")
        .filter("field_name IS NOT NULL")
        .groupBy("topic", "land_date", "field_name")
        .agg(
            expr("bool_or(array_contains(expected, field_name)) AS declared"),
            expr("sum(IF(key = field_name, count, 0)) AS present_rows"),
            expr("sum(IF(key = field_name AND type = 'null', count, 0)) AS null_rows"),
            expr("bool_or(key <=> field_name) AS column_exists"),
            concat_ws(",", *map(expr, type_exprs)).alias("json_types"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, exact distinct count, top value frequency, range and mean of every event column.

    Range and mean use the values of numeric columns and the lengths of string columns.
    """
    counts = union_by_name(
        _value_counts(table).withColumn("table_name", lit(name))
        for name, table in tables.items()
    )
    return (
        counts.selectExpr("*", "coalesce(number, length(text)) AS measure")
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(measure IS NULL, count, 0)) AS null_count"),
            expr("count(measure) AS distinct_count"),
            expr("max(IF(measure IS NULL, 0, count)) AS top_count"),
            expr("min(measure) AS low"),
            expr("max(measure) AS high"),
            expr(
                "sum(measure * count) / sum(IF(measure IS NULL, NULL, count)) AS mean"
            ),
        )
    )


def _value_counts(table: DataFrame) -> DataFrame:
    """Count value frequencies per event column in a single scan. Columns are listed even if the table is empty."""
    column_types = dict(table.drop(*ARRIVAL_COLUMNS).dtypes)
    stack_args = (
        (
            f"'{name}', `{name}`, double(NULL)"
            if data_type == "string"
            else f"'{name}', string(NULL), double(`{name}`)"
        )
        for name, data_type in column_types.items()
    )
    unpivoted_df = table.selectExpr(
        f"stack({len(column_types)}, {', '.join(stack_args)}) AS (column_name, text, number)"
    )
    column_names_df = table.sparkSession.range(1).select(
        explode(lit(list(column_types))).alias("column_name")
    )
    return union_by_name(
        [
            unpivoted_df.groupBy(*unpivoted_df.columns).count(),
            column_names_df.withColumn("count", lit(0)),
        ]
    )


def profile_late_arrivals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the delay between event hour and arrival hour, per table and arrival day."""
    events = union_by_name(
        table.select(lit(name).alias("table_name"), "event_ts", *ARRIVAL_COLUMNS)
        for name, table in tables.items()
    )
    delay_hours = floor_div(
        to_micros(arrival_hour()) - to_micros(col("event_time")) + (HOUR - 1), HOUR
    )
    return (
        events.withColumn("event_time", event_time())
        .withColumns({"land_date": arrival_day(), "delay": delay_hours})
        .groupBy("table_name", "land_date")
        .agg(
            expr("count_if(delay IS NULL) AS no_time"),
            expr("count_if(delay < 0) AS early"),
            expr("count_if(delay = 0) AS same_hour"),
            expr("count_if(delay > 0 AND delay <= int(land_hour)) AS same_day"),
            expr("count_if(delay > int(land_hour)) AS earlier_day"),
            expr("max(delay) AS max_delay_hours"),
        )
    )


def count_dead_letter_causes(dead_letters: DataFrame) -> DataFrame:
    """Compute the count and share of dead letters by field and error code, per arrival day and event type.

    A dead letter with no parsable error line is counted once, under a null field and code.
    """
    fields, codes = (
        regexp_extract_all("error_text", lit(_ERROR_LINE_PATTERN), group)
        for group in (1, 2)
    )
    errors = array_distinct(
        arrays_zip(fields.alias("field_name"), codes.alias("error_code"))
    )
    group_keys = ("land_date", "event_type")
    return (
        dead_letters.select(
            arrival_day().alias("land_date"), "event_type", posexplode_outer(errors)
        )
        .groupBy(*group_keys, "col.field_name", "col.error_code")
        .agg(
            count("*").alias("dead_letters"),
            expr("count_if(coalesce(pos, 0) = 0) AS named_first"),
        )
        .withColumn(
            "share",
            col("dead_letters")
            / F.sum("named_first").over(Window.partitionBy(*group_keys)),
        )
        .drop("named_first")
    )
