"""DuckDB SQL for the maintenance queries, each computed over the full table rather than incrementally."""

from shoplake.plans.common_sql import ARRIVAL_DAY, ARRIVAL_HOUR, with_event_time

UPSERT_CURRENT_ORDERS = f"""
SELECT order_id, customer_id, product_id, category, quantity, price, event_time,
       count(*) OVER (PARTITION BY order_id) AS rows_seen
FROM {with_event_time("orders_placed")} WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_time DESC NULLS LAST, {ARRIVAL_HOUR} DESC, quantity DESC NULLS LAST, price DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, category DESC NULLS LAST) = 1
"""

MERGE_DAILY_VOLUME = f"""
SELECT left(event_ts, 10) AS order_date, category, count(*) AS order_count, sum(price * quantity) AS revenue,
       avg(price) AS avg_price,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new)
           THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM (SELECT *, {ARRIVAL_DAY} = max({ARRIVAL_DAY}) OVER () AS is_new FROM orders_placed) GROUP BY ALL
"""

COMPACT_PAGE_VIEWS = f"""
SELECT event_time::DATE AS event_date, sum(copies)::BIGINT AS rows_in, count(*) AS rows_kept,
       count(DISTINCT landed) AS source_hours, max(landed) AS last_arrival
FROM (SELECT * EXCLUDE (land_year, land_month, land_day, land_hour), count(*) AS copies, min({ARRIVAL_HOUR}) AS landed
      FROM {with_event_time("page_views")} GROUP BY ALL)
GROUP BY ALL
"""
