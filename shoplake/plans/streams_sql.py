"""Batch queries in DuckDB SQL that compute the final results of the streaming queries."""

from shoplake.plans.common_sql import (
    MESSAGES,
    SCORE,
    SCORE_STATUS,
    threshold_status,
    extract_json_number,
    extract_json_string,
    parse_timestamp,
    with_non_null_event_time,
)

STREAM_EVENT_COUNTERS = """
SELECT topic, count(*) AS consumed, count(*) FILTER (topic = 'orders.dlq') AS dlq_size,
       max(consumed_at) AS last_consumed_at
FROM topic_messages GROUP BY topic
"""

STREAM_WINDOWED_HEALTH = f"""
SELECT *, valid_events / range_s AS valid_per_s, invalid_events / range_s AS invalid_per_s, {SCORE} AS score,
       {SCORE_STATUS} AS status
FROM (SELECT range_s, time_bucket(INTERVAL 15 SECOND, consumed_at) + to_seconds(ahead) AS window_end,
             count(*) FILTER (topic <> 'orders.dlq') AS valid_events,
             count(*) FILTER (topic = 'orders.dlq') AS invalid_events
      FROM (SELECT *, unnest(generate_series(15, range_s, 15)) AS ahead
            FROM (SELECT topic, consumed_at, unnest([60, 300]) AS range_s FROM topic_messages))
      GROUP BY ALL)
"""

STREAM_DLQ_SPIKES = """
SELECT window_start, dead_letters,
       coalesce(sum(dead_letters) OVER (
           ORDER BY window_start RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING), 0)::BIGINT
           AS previous_hour,
       dead_letters >= 3 AND 4 * dead_letters > previous_hour AS spike
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, consumed_at) AS window_start, count(*) AS dead_letters
      FROM topic_messages WHERE topic = 'orders.dlq' GROUP BY ALL)
"""

STREAM_CURRENT_LAG = f"""
SELECT consumer_group, topic, partition_id, committed_offset, end_offset, end_offset - committed_offset AS lag_messages,
       {threshold_status("lag_messages", 1000, 10000)} AS status, greatest(c.ts, e.ts) AS updated_at
FROM (SELECT DISTINCT ON (consumer_group, topic, partition_id) * FROM committed_offsets
      WHERE committed_offset IS NOT NULL ORDER BY ts DESC) AS c
LEFT JOIN (SELECT DISTINCT ON (topic, partition_id) * FROM end_offsets
           WHERE end_offset IS NOT NULL ORDER BY ts DESC) AS e
USING (topic, partition_id)
"""

STREAM_DROP_REDELIVERIES = """
SELECT DISTINCT ON (topic, partition_id, msg_offset) * FROM topic_messages ORDER BY consumed_at
"""

STREAM_HOURLY_REVENUE = f"""
SELECT hour_start, category, count(*) FILTER (NOT late) AS order_count,
       coalesce(sum(amount) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_orders
FROM (SELECT date_trunc('hour', {parse_timestamp(extract_json_string("timestamp"))}) AS hour_start, {extract_json_string("category")} AS category,
             {extract_json_number("price")} * {extract_json_number("quantity")} AS amount,
             consumed_at >= hour_start + INTERVAL 70 MINUTE AS late
      FROM {MESSAGES} WHERE topic = 'orders.placed')
WHERE hour_start IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_SHIPMENT_MATCH = f"""
WITH events AS (
    SELECT topic, {extract_json_string("order_id")} AS order_id, {parse_timestamp(extract_json_string("timestamp"))} AS event_time FROM {MESSAGES}
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL)
SELECT o.order_id, placed_at, min(event_time) AS shipped_at,
       CASE WHEN shipped_at IS NOT NULL THEN 'shipped'
            WHEN placed_at + INTERVAL 12 HOUR < (SELECT max(consumed_at) FROM topic_messages) THEN 'overdue'
            ELSE 'waiting' END AS status
FROM (SELECT order_id, min(event_time) AS placed_at FROM events WHERE topic = 'orders.placed' GROUP BY ALL) AS o
LEFT JOIN events AS s ON s.topic = 'orders.shipped' AND s.order_id = o.order_id
     AND event_time BETWEEN placed_at AND placed_at + INTERVAL 12 HOUR
GROUP BY o.order_id, placed_at
"""

STREAM_CUSTOMER_VISITS = f"""
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS views,
       count(DISTINCT product_id) AS products
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
      FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS pause
            FROM {with_non_null_event_time("page_views")} WHERE customer_id IS NOT NULL))
GROUP BY customer_id, visit
"""
