"""The data quality queries in DuckDB SQL."""

from shoplake.plans.common_sql import ARRIVAL_DAY, ARRIVAL_HOUR, with_event_time

# Standard checks per table, as (check kind, column, predicate that matches failing rows).
_CHECKS = {
    "orders_placed": [
        ("exists", "order_id", "false"),
        ("exists", "customer_id", "false"),
        ("not_null", "order_id", "order_id IS NULL"),
        ("not_null", "customer_id", "customer_id IS NULL"),
        ("not_null", "price", "price IS NULL"),
        ("between", "price", "price NOT BETWEEN 0.01 AND 100000"),
        ("between", "quantity", "quantity NOT BETWEEN 1 AND 100"),
        (
            "in_set",
            "category",
            "category NOT IN ('electronics', 'clothing', 'home', 'sports', 'books', 'beauty')",
        ),
        ("in_set", "event_type", "event_type <> 'order_placed'"),
    ],
    "orders_shipped": [
        ("exists", "order_id", "false"),
        ("not_null", "order_id", "order_id IS NULL"),
        ("not_null", "tracking_number", "tracking_number IS NULL"),
        ("not_null", "estimated_delivery", "estimated_delivery IS NULL"),
        ("in_set", "carrier", "carrier NOT IN ('UPS', 'FedEx', 'USPS', 'DHL')"),
        ("in_set", "event_type", "event_type <> 'order_shipped'"),
        (
            "length_between",
            "tracking_number",
            "length(tracking_number) NOT BETWEEN 5 AND 50",
        ),
    ],
    "page_views": [
        ("exists", "session_id", "false"),
        ("not_null", "session_id", "session_id IS NULL"),
        ("not_null", "customer_id", "customer_id IS NULL"),
        ("not_null", "page_url", "page_url IS NULL"),
        ("in_set", "device_type", "device_type NOT IN ('desktop', 'mobile', 'tablet')"),
        ("in_set", "event_type", "event_type <> 'page_view'"),
        (
            "match_regex",
            "page_url",
            r"NOT regexp_full_match(page_url, '/products/prod_\p{Nd}+\n?')",
        ),
    ],
}
_NUMERIC_COLUMNS = ("price", "quantity")
_LAKE_TABLES = (*_CHECKS, "dlq")


def _check_results_sql(*tables: str) -> str:
    """Build a subquery with one result per input row and check."""
    selects = (
        f"""SELECT '{table}' AS suite, {ARRIVAL_DAY} AS land_date, land_hour::INT AS landed, '{kind}' AS check_kind,
               '{column}' AS column_name, {column} IS NULL AS missing, coalesce({failure_predicate}, false) AS broken,
               {"NULL" if column in _NUMERIC_COLUMNS else column}::VARCHAR AS bad_text,
               {column if column in _NUMERIC_COLUMNS else "NULL"}::DOUBLE AS bad_number FROM {table}"""
        for table in tables
        for kind, column, failure_predicate in _CHECKS[table]
    )
    return f"({' UNION ALL '.join(selects)})"


def _daily_results_sql(table: str) -> str:
    return f"""
    SELECT land_date, check_kind, column_name, count(*) AS element_count, count(*) FILTER (missing) AS missing_count,
           count(*) FILTER (broken) AS unexpected_count,
           100 * unexpected_count / nullif(count(*) FILTER (check_kind IN ('exists', 'not_null') OR NOT missing), 0)
               AS unexpected_percent,
           unexpected_count = 0 AS success
    FROM {_check_results_sql(table)} GROUP BY land_date, check_kind, column_name"""


# All lake tables unpivoted to one row per value, cast to VARCHAR.
_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})"
    " UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"
    for table in _LAKE_TABLES
)

ORDERS_SUITE_RESULTS = _daily_results_sql("orders_placed")
SHIPMENTS_SUITE_RESULTS = _daily_results_sql("orders_shipped")
PAGE_VIEWS_SUITE_RESULTS = _daily_results_sql("page_views")

HOURLY_QUALITY_RUN = f"""
SELECT suite, strftime(land_date + to_hours(run_hour), '%Y-%m-%dT%H:%M:%S') AS run_date, NOT bool_or(broken) AS success,
       count(*) AS evaluated, count(*) FILTER (NOT broken) AS passed, count(*) FILTER (broken) AS failed
FROM (SELECT suite, land_date, run_hour, check_kind, column_name, bool_or(broken) AS broken
      FROM {_check_results_sql(*_CHECKS)} JOIN range(24) AS runs(run_hour) ON landed <= run_hour GROUP BY ALL)
GROUP BY ALL
"""

UNEXPECTED_VALUE_LISTS = f"""
SELECT suite, land_date, column_name,
       row_number() OVER (PARTITION BY suite, land_date, column_name ORDER BY count(*) DESC, bad_number, bad_text)::INT
           AS value_rank,
       bad_text, bad_number, count(*) AS occurrences
FROM {_check_results_sql(*_CHECKS)} WHERE broken AND NOT missing
GROUP BY suite, land_date, column_name, bad_text, bad_number QUALIFY value_rank <= 20
"""

CUSTOM_SUITE_RESULTS = rf"""
WITH rules AS (
    SELECT rule_id, suite, lake_table AS table_name, expectation_type, kwargs ->> '$.column' AS column_name,
           coalesce((kwargs ->> '$.min_value')::DOUBLE, '-inf') AS low,
           coalesce((kwargs ->> '$.max_value')::DOUBLE, 'inf') AS high,
           kwargs ->> '$.value_set[*]' AS members, kwargs ->> '$.regex' AS pattern
    FROM suite_rules),
counts AS (
    SELECT rule_id, sum((CASE expectation_type
        WHEN 'expect_column_to_exist' THEN false
        WHEN 'expect_column_values_to_not_be_null' THEN cell IS NULL
        WHEN 'expect_column_values_to_be_between' THEN (cell::DOUBLE NOT BETWEEN low AND high) IS TRUE
        WHEN 'expect_column_value_lengths_to_be_between' THEN (length(cell) NOT BETWEEN low AND high) IS TRUE
        WHEN 'expect_column_values_to_be_in_set' THEN list_contains(members, cell) IS FALSE
        WHEN 'expect_column_values_to_match_regex'
            THEN regexp_matches(cell, regexp_replace(pattern, '\$$', '\\n?$')) IS FALSE
        END)::INT)::BIGINT AS unexpected_count
    FROM rules JOIN ({_UNPIVOTED_VALUES}) USING (table_name, column_name) GROUP BY rule_id)
SELECT rule_id, suite, unexpected_count, (unexpected_count = 0) IS TRUE AS success,
       bool_and(success) OVER (PARTITION BY suite) AS suite_success
FROM rules LEFT JOIN counts USING (rule_id)
"""

QUARANTINE_BAD_ORDERS = f"""
SELECT event_type, order_id, customer_id, product_id, category, quantity, price, event_ts,
       {ARRIVAL_HOUR} AS landed_hour,
       concat_ws(',',
           CASE WHEN event_type <> 'order_placed' THEN 'event_type' END,
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN category NOT IN ('electronics', 'clothing', 'home', 'sports', 'books', 'beauty')
               THEN 'category' END,
           CASE WHEN quantity NOT BETWEEN 1 AND 100 THEN 'quantity' END,
           CASE WHEN price IS NULL OR price NOT BETWEEN 0.01 AND 100000 THEN 'price' END) AS reasons
FROM orders_placed WHERE reasons <> ''
"""

DLQ_ERROR_BREAKDOWN = rf"""
WITH letters AS (
    SELECT {ARRIVAL_DAY} AS land_date, event_type, count(*) OVER (PARTITION BY land_date, event_type) AS total,
           list_distinct([regexp_replace(line, '^(\w+): .* \[code=(\w+)\]$', '\1 \2')
                          FOR line IN string_split(error_text, chr(10))
                          IF regexp_full_match(line, '\w+: .* \[code=\w+\]')]) AS problems
    FROM dlq)
SELECT land_date, event_type, string_split(problem, ' ')[1] AS field_name, string_split(problem, ' ')[2] AS error_code,
       count(*) AS dead_letters, count(*) / max(total) AS share
FROM (SELECT *, unnest(CASE WHEN len(problems) > 0 THEN problems ELSE [NULL] END) AS problem FROM letters)
GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, land_date, count(*) FILTER (event_time IS NULL) AS no_time,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay = 0) AS same_hour,
           count(*) FILTER (delay > 0 AND event_time::DATE = land_date) AS same_day,
           count(*) FILTER (event_time::DATE < land_date) AS earlier_day, max(delay) AS max_delay_hours
    FROM (SELECT event_time, {ARRIVAL_DAY} AS land_date,
                 date_diff('hour', date_trunc('hour', event_time), {ARRIVAL_HOUR}) AS delay FROM {with_event_time(table)})
    GROUP BY land_date""" for table in _CHECKS)

LAKE_COLUMN_PROFILE = f"""
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(holders) AS top_count,
       min(measure) AS low, max(measure) AS high, avg(measure) AS mean
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS holders,
             CASE WHEN column_name IN {_NUMERIC_COLUMNS} THEN cell::DOUBLE ELSE length(cell) END AS measure
      FROM ({_UNPIVOTED_VALUES}) WHERE NOT starts_with(column_name, 'land_'))
GROUP BY ALL
"""
