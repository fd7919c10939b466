"""DuckDB SQL for the landing queries, computed directly from the messages without writing any files."""

from shoplake.plans import reports_sql
from shoplake.plans.common_sql import (
    MESSAGES,
    NUMBER_TYPES,
    threshold_status,
    extract_json_number,
    parse_timestamp,
)
from shoplake.plans.intake_sql import ACCEPTED_ORDERS, PUBLISHED_EVENTS_WITHOUT_TEXT

_PARTITION_COLUMNS = """strftime(consumed_at, '%Y') AS land_year, strftime(consumed_at, '%m') AS land_month,
       strftime(consumed_at, '%d') AS land_day, strftime(consumed_at, '%H') AS land_hour"""
_LINES = f"(SELECT * FROM {MESSAGES} WHERE payload IS NOT NULL)"
_TABLES = """(VALUES
    ('orders_placed', 'orders.placed',
     ['event_type', 'order_id', 'customer_id', 'product_id', 'category', 'quantity', 'price', 'timestamp']),
    ('orders_shipped', 'orders.shipped',
     ['event_type', 'order_id', 'carrier', 'tracking_number', 'estimated_delivery', 'timestamp']),
    ('page_views', 'page.views',
     ['event_type', 'session_id', 'customer_id', 'product_id', 'page_url', 'device_type', 'timestamp']),
    ('dlq', 'orders.dlq', ['event_type', 'error'])) AS declared_tables(table_name, topic, fields)"""


def _extract_string_fields(*keys: str) -> str:
    return ", ".join(
        f"CASE WHEN list_contains(fields, '{key}') THEN doc ->> '$.{key}' END AS {key}"
        for key in keys
    )


LAND_TOPICS = f"SELECT topic, {_PARTITION_COLUMNS}, payload FROM topic_messages WHERE payload IS NOT NULL"

LAND_TOPICS_AFTER_CRASH = """
SELECT topic, date_trunc('hour', consumed_at) AS landed_hour, count(*) AS line_count,
       count(DISTINCT payload) AS distinct_lines, sum(strlen(payload))::BIGINT AS payload_bytes
FROM topic_messages WHERE payload IS NOT NULL GROUP BY ALL
"""

LANDING_JOB_LAG = f"""
SELECT *, end_offset - committed_offset AS lag_messages, {threshold_status("lag_messages", 1000, 10000)} AS status
FROM (SELECT run_no, 'lake-writer' AS consumer_group, topic, partition_id, max(msg_offset) + 1 AS end_offset,
             max(msg_offset) FILTER (run_no = 2 OR early) + 1 AS committed_offset
      FROM (SELECT *, consumed_at::DATE = min(consumed_at::DATE) OVER () AS early FROM topic_messages),
           (VALUES (1), (2)) AS runs(run_no)
      GROUP BY ALL)
"""

FLOW_COUNTERS_WITHOUT_BATCHES = f"""
SELECT topic, event_type, count(*) FILTER (topic <> 'orders.dlq') AS produced,
       count(*) FILTER (topic = 'orders.dlq') AS failed, sum(count(*)) OVER (PARTITION BY topic) AS topic_consumed
FROM ({PUBLISHED_EVENTS_WITHOUT_TEXT}) GROUP BY topic, event_type
"""

REGISTER_LAKE_TABLES = f"""
SELECT table_name, (len(fields) + 4)::INT AS column_count,
       count(DISTINCT date_trunc('hour', consumed_at)) AS partition_count, count(doc ->> '$.event_type') AS tagged_rows
FROM {_TABLES} LEFT JOIN {_LINES} USING (topic) GROUP BY ALL
"""

REFRESH_LAKE_PARTITIONS = f"""
SELECT table_name, {_PARTITION_COLUMNS}, bool_and(consumed_at::DATE = (SELECT max(consumed_at)::DATE FROM {_LINES})) AS added,
       count(doc ->> '$.event_type') AS tagged_rows
FROM {_TABLES} JOIN {_LINES} USING (topic) GROUP BY ALL
"""

READ_LANDED_EVENTS = f"""
SELECT topic, {_extract_string_fields("event_type", "order_id", "customer_id", "product_id", "category")},
       CASE WHEN topic = 'orders.placed' AND json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.quantity' AS INT) END AS quantity,
       CASE WHEN topic = 'orders.placed' THEN {extract_json_number("price")} END AS price,
       {_extract_string_fields("carrier", "tracking_number", "estimated_delivery", "session_id", "page_url", "device_type")},
       doc ->> '$.timestamp' AS event_ts
FROM {_TABLES} JOIN {_LINES} USING (topic) WHERE doc IS NOT NULL AND topic <> 'orders.dlq'
"""


def _unpivot_report_metrics(report: str, group_columns: str, *metrics: str) -> str:
    return f"""
    SELECT '{report}', {group_columns}, unnest({list(metrics)}), unnest([{", ".join(metrics)}]::DOUBLE[])
    FROM ({getattr(reports_sql, f"EXPORT_{report.upper()}")})"""


DATABASE_EXPORT_RUN = f"""
WITH landed AS MATERIALIZED ({READ_LANDED_EVENTS}),
orders_placed AS (SELECT * EXCLUDE (session_id) FROM landed WHERE topic = 'orders.placed'),
orders_shipped AS (FROM landed WHERE topic = 'orders.shipped'),
page_views AS (SELECT customer_id, session_id, device_type FROM landed WHERE topic = 'page.views')
FROM ({_unpivot_report_metrics("order_volume_daily", "order_date, category", "order_count", "revenue", "avg_price")}
UNION ALL {_unpivot_report_metrics("product_performance", "product_id, category", "orders", "units_sold", "revenue", "avg_price")}
UNION ALL {_unpivot_report_metrics("device_breakdown", "device_type, NULL", "view_count", "sessions", "unique_customers")}
UNION ALL {_unpivot_report_metrics("carrier_performance", "carrier, NULL", "shipments", "unique_orders")}
UNION ALL
{_unpivot_report_metrics("customer_behavior", "customer_id, NULL", "total_orders", "lifetime_value", "sessions", "page_views")}
) AS figures(report, group_1, group_2, measure, figure)
"""

LANDED_SCHEMA_BY_DAY = f"""
WITH cells AS (
    SELECT topic, consumed_at::DATE AS land_date, fields, doc,
           unnest(list_distinct(fields || json_keys(doc))) AS field_name
    FROM {_TABLES} JOIN {_LINES} USING (topic) WHERE doc IS NOT NULL),
typed AS (
    SELECT *, json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS stored,
           CASE WHEN stored IN {NUMBER_TYPES} THEN 'number' WHEN stored = 'VARCHAR' THEN 'string'
                WHEN stored <> 'NULL' THEN lower(stored) END AS type_name
    FROM cells)
SELECT topic, land_date, field_name, list_contains(fields, field_name) AS declared, count(stored) AS present_rows,
       count(*) FILTER (stored = 'NULL') AS null_rows, count(stored) > 0 AS column_exists,
       coalesce(string_agg(DISTINCT type_name, ',' ORDER BY type_name), '') AS json_types
FROM typed GROUP BY ALL
"""

LAKE_INVENTORY = r"""
SELECT nullif(part.t, '') AS topic, nullif(part.y, '') AS land_year, nullif(part.m, '') AS land_month,
       nullif(part.d, '') AS land_day, nullif(part.h, '') AS land_hour, count(*) AS files,
       count(*) FILTER (size_bytes = 0) AS empty_files, sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM (SELECT *, regexp_extract(object_key, '(?s)^(.+)/year=(.+)/month=(.+)/day=(.+)/hour=(.+)/(.+)\.json$',
                               ['t', 'y', 'm', 'd', 'h']) AS part FROM lake_objects)
GROUP BY ALL
"""

LANDING_GAPS = f"""
WITH hours AS (
    SELECT topic, {parse_timestamp("format('{}-{}-{}T{}:00:00', land_year, land_month, land_day, land_hour)")} AS landed
    FROM ({LAKE_INVENTORY})
    WHERE files > empty_files AND topic IN ('orders.placed', 'orders.shipped', 'page.views', 'orders.dlq'))
SELECT topic, earlier.landed + INTERVAL 1 HOUR AS gap_start, min(later.landed) AS resumed_at,
       date_diff('hour', gap_start, resumed_at) AS missing_hours
FROM hours AS earlier JOIN hours AS later USING (topic)
WHERE later.landed > earlier.landed
GROUP BY topic, earlier.landed
HAVING missing_hours > 0
"""

INTAKE_TO_REPORT = f"""
SELECT strftime(coalesce(sent_at, received_at), '%Y-%m-%d') AS order_date, doc ->> '$.category' AS category,
       count(*) AS order_count, sum(rounded_price * quantity) AS revenue, avg(rounded_price) AS avg_price
FROM {ACCEPTED_ORDERS} GROUP BY ALL
"""
