"""Evaluate data quality suites on lake tables. Each result takes one table scan, regardless of the number of checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from shoplake.events import LAKE_SCHEMAS
from shoplake.functions.times import arrival_day, format_time, time_literal
from shoplake.operators.expectations import Expectation, Suite
from shoplake.operators.frames import explode_records, top_per_group, union_by_name
from shoplake.session import checkpointed

_RULES_PER_SCAN = 250
_SCANS_PER_PLAN = 16


def evaluate_suite_by_day(table: DataFrame, suite: Suite) -> DataFrame:
    """Count total, null and unexpected rows per arrival day and expectation.

    An expectation that cannot be evaluated fails with a null ``unexpected_count``.
    """
    unknown_count = expr("bigint(NULL)")
    results = []
    for expectation in suite.expectations:
        value = expectation.value(table)
        is_unexpected = expectation.broken(table)
        results.append(
            struct(
                lit(expectation.kind).alias("check_kind"),
                lit(expectation.column).alias("column_name"),
                (unknown_count if value is None else count(value)).alias("present"),
                (
                    unknown_count if is_unexpected is None else count_if(is_unexpected)
                ).alias("unexpected_count"),
            )
        )
    return (
        table.groupBy(arrival_day().alias("land_date"))
        .agg(count("*").alias("element_count"), array(*results).alias("results"))
        .select("land_date", "element_count", inline("results"))
        .selectExpr(
            "land_date",
            "check_kind",
            "column_name",
            "element_count",
            "element_count - present AS missing_count",
            "unexpected_count",
            "try_divide(100 * unexpected_count, IF(check_kind IN ('exists', 'not_null'), element_count, present))"
            " AS unexpected_percent",
            "unexpected_count <=> 0 AS success",
        )
    )


def summarize_suite(table: DataFrame, suite: Suite, run_time: datetime) -> DataFrame:
    """Return one row with the passed and failed expectation counts, or no rows if ``table`` is empty.

    The ``failures`` array has one entry per expectation, which is true if that expectation failed.
    """
    conditions = [expectation.broken(table) for expectation in suite.expectations]
    failures = [
        lit(True) if is_unexpected is None else bool_or(is_unexpected)
        for is_unexpected in conditions
    ]
    runs = table.agg(
        count("*").alias("rows"), array(*failures).alias("failures")
    ).filter("rows > 0")
    return _summarize(runs.withColumn("run_time", time_literal(run_time)), suite)


def summarize_suite_by_hour(table: DataFrame, suite: Suite) -> DataFrame:
    """Compute the ``summarize_suite`` counts for each hour, over the arrival day's rows up to the end of that hour.

    A failed check stays failed for the rest of the day, so only the first failing hour of each check is needed.
    """
    hour = col("land_hour").cast("int")
    conditions = [expectation.broken(table) for expectation in suite.expectations]
    first_failure_hours = [
        lit(0) if is_unexpected is None else F.min(when(is_unexpected, hour))
        for is_unexpected in conditions
    ]
    runs = (
        table.groupBy(arrival_day().alias("land_date"))
        .agg(
            F.min(hour).alias("first_hour"),
            array(*first_failure_hours).alias("first_bad_hours"),
        )
        .selectExpr("*", "explode(sequence(first_hour, 23)) AS hour")
        .selectExpr(
            "CAST(land_date AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour AS run_time",
            "transform(first_bad_hours, first_bad -> first_bad <= hour) AS failures",
        )
    )
    return _summarize(runs, suite).drop("failures")


def _summarize(runs: DataFrame, suite: Suite) -> DataFrame:
    runs_with_counts = runs.selectExpr(
        "*",
        "bigint(size(failures)) AS evaluated",
        "bigint(size(filter(failures, fails -> fails))) AS failed",
    )
    return runs_with_counts.select(
        lit(suite.name).alias("suite"),
        format_time(col("run_time")).alias("run_date"),
        expr("failed = 0 AS success"),
        "evaluated",
        expr("evaluated - failed AS passed"),
        "failed",
        "failures",
    )


def get_top_unexpected_values(
    table: DataFrame, suite: Suite, top: int = 20
) -> DataFrame:
    """Return the most frequent non-null values that fail the suite, per arrival day and column."""
    conditions = _failure_conditions_by_column(table, suite)
    unexpected_records = []
    for name, is_unexpected in conditions.items():
        is_numeric = isinstance(table.schema[name].dataType, NumericType)
        value = when(is_unexpected, table[name])
        null_value = lit(None)
        unexpected_records.append(
            {
                "column_name": name,
                "bad_text": (null_value if is_numeric else value).cast("string"),
                "bad_number": (value if is_numeric else null_value).cast("double"),
            }
        )
    counts = (
        table.filter(reduce(or_, conditions.values()))
        .select(arrival_day().alias("land_date"), explode_records(unexpected_records))
        .filter("bad_text IS NOT NULL OR bad_number IS NOT NULL")
        .groupBy("land_date", "column_name", "bad_text", "bad_number")
        .agg(count("*").alias("occurrences"))
    )
    order_by = [desc("occurrences"), "bad_number", "bad_text"]
    return top_per_group(
        counts, ["land_date", "column_name"], order_by, top, "value_rank"
    ).select(
        lit(suite.name).alias("suite"),
        *(
            "land_date",
            "column_name",
            "value_rank",
            "bad_text",
            "bad_number",
            "occurrences",
        ),
    )


def with_failure_reasons(table: DataFrame, suite: Suite) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the columns that fail the suite. It is empty for valid rows."""
    failed_columns = (
        when(is_unexpected, name)
        for name, is_unexpected in _failure_conditions_by_column(table, suite).items()
    )
    return table.withColumn("reasons", concat_ws(",", *failed_columns))


def _failure_conditions_by_column(table: DataFrame, suite: Suite) -> dict[str, Column]:
    """Map each checked column, in table order, to a predicate matching rows that fail any of its expectations."""
    conditions = defaultdict(list)
    for expectation in suite.expectations:
        if (is_unexpected := expectation.broken(table)) is not None:
            conditions[expectation.column].append(is_unexpected)
    if not conditions:
        raise ValueError(
            f"No expectation of the suite {suite.name} applies to the table."
        )
    return {
        name: reduce(or_, conditions[name])
        for name in table.columns
        if name in conditions
    }


def evaluate_rules(
    rules: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Evaluate user-defined rules (``suite_rules``) against the lake tables that ``read_table`` loads by name.

    Rules are configuration rows compiled into expressions, in batches that limit each query plan to a few
    thousand. A rule that cannot be evaluated fails with a null count and does not affect the others.
    """
    rule_rows = (
        rules.filter(col("lake_table").isin(*LAKE_SCHEMAS))
        .orderBy("lake_table", "rule_id")
        .toLocalIterator()
    )
    results = [rules.selectExpr("rule_id", "suite", "bigint(NULL) AS unexpected_count")]
    for name, table_rules in groupby(rule_rows, attrgetter("lake_table")):
        table = read_table(name)
        for batch in batched(
            _count_rule_violations(table, table_rules), _RULES_PER_SCAN
        ):
            results.append(
                table.agg(array(*batch).alias("counts")).select(inline("counts"))
            )
            if len(results) > _SCANS_PER_PLAN:
                results = [checkpointed(union_by_name(results))]
    return (
        union_by_name(results)
        .groupBy("rule_id")
        .agg(
            F.max("suite").alias("suite"),
            F.max("unexpected_count").alias("unexpected_count"),
        )
        .withColumn("success", expr("unexpected_count <=> 0"))
        .withColumn(
            "suite_success", bool_and("success").over(Window.partitionBy("suite"))
        )
    )


def _count_rule_violations(table: DataFrame, rules: Iterable[Row]) -> Iterator[Column]:
    """Yield a ``(rule_id, unexpected_count)`` aggregate expression for each rule that can be evaluated."""
    for rule in rules:
        if (
            is_unexpected := Expectation.from_text(
                rule.expectation_type, rule.kwargs
            ).broken(table)
        ) is not None:
            yield struct(
                expr(f"{rule.rule_id}L AS rule_id"),
                count_if(is_unexpected).alias("unexpected_count"),
            )
