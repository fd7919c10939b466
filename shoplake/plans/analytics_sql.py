"""DuckDB reference SQL for the analytics queries, using the naive joins that the Spark implementations avoid."""

from shoplake.plans.common_sql import (
    ARRIVAL_DAY,
    parse_timestamp,
    with_non_null_event_time,
    with_event_time,
)

_EVENT_COLUMNS = "* EXCLUDE (land_year, land_month, land_day, land_hour)"

REVENUE_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {day} AS order_date, {category} AS category, count(*) AS order_count,
               sum(quantity)::BIGINT AS units, sum(price * quantity) AS revenue, count(DISTINCT customer_id) AS buyers
        FROM orders_placed GROUP BY 1, 2, 3"""
    for grain, day, category in (
        ("day_category", "left(event_ts, 10)", "category"),
        ("day", "left(event_ts, 10)", "NULL"),
        ("category", "NULL", "category"),
        ("total", "NULL", "NULL"),
    )
)

REDELIVERED_REVENUE = """
SELECT left(event_ts, 10) AS order_date, category, count(*) AS order_count, count(*) FILTER (landing > 1) AS copies,
       sum(price * quantity) AS revenue, sum(price * quantity * (landing > 1)::INT) AS revenue_of_copies
FROM (SELECT *, row_number() OVER (
          PARTITION BY event_type, order_id, customer_id, product_id, category, quantity, price, event_ts) AS landing
      FROM orders_placed)
GROUP BY ALL
"""

DAILY_TOP_PRODUCTS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, category ORDER BY round(revenue, 2) DESC,
           product_id)::INT AS place
    FROM (SELECT event_time::DATE AS event_date, category, product_id, sum(price * quantity) AS revenue
          FROM {with_non_null_event_time("orders_placed")}
          WHERE product_id IS NOT NULL AND category IS NOT NULL AND price * quantity IS NOT NULL GROUP BY ALL))
SELECT a.event_date, a.category, a.place AS product_rank, a.product_id, a.revenue, b.place AS previous_rank
FROM ranked AS a
LEFT JOIN ranked AS b ON b.event_date = a.event_date - 1 AND b.category = a.category AND b.product_id = a.product_id
WHERE a.place <= 10
"""

ORDER_FULFILMENT = f"""
SELECT order_id,
       CASE WHEN count(o.land_day) = 0 THEN 'unknown_order' WHEN count(s.land_day) = 0 THEN 'open' ELSE 'shipped' END
           AS status,
       min(o.event_time) AS placed_at, min(s.event_time) AS first_shipped_at,
       count(DISTINCT tracking_number) AS parcels,
       (epoch_us(first_shipped_at) - epoch_us(placed_at)) / 3600e6 AS hours_to_ship
FROM {with_event_time("orders_placed")} AS o FULL JOIN {with_event_time("orders_shipped")} AS s USING (order_id)
WHERE order_id IS NOT NULL GROUP BY order_id
"""

CARRIER_LEAD_TIMES = f"""
SELECT carrier, date_trunc('week', event_time)::DATE AS week_start, count(*) AS shipments,
       count(*) FILTER (hours <= 0) AS not_future, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (SELECT DISTINCT {_EVENT_COLUMNS},
             (epoch_us({parse_timestamp("estimated_delivery")}) - epoch_us(event_time)) / 3600e6 AS hours
      FROM {with_non_null_event_time("orders_shipped")})
WHERE hours IS NOT NULL GROUP BY ALL
"""

CUSTOMER_VALUE = f"""
SELECT customer_id,
       (SELECT count(DISTINCT order_id) FROM orders_placed WHERE customer_id = c.customer_id) AS total_orders,
       (SELECT coalesce(sum(price * quantity), 0) FROM orders_placed
        WHERE customer_id = c.customer_id) AS lifetime_value,
       (SELECT count(DISTINCT session_id) FROM page_views WHERE customer_id = c.customer_id) AS sessions,
       (SELECT count(*) FROM page_views WHERE customer_id = c.customer_id) AS page_views,
       (SELECT max({ARRIVAL_DAY}) FROM orders_placed WHERE customer_id = c.customer_id) AS last_order_date,
       (SELECT device_type FROM page_views WHERE customer_id = c.customer_id AND device_type IS NOT NULL
        GROUP BY device_type ORDER BY count(*) DESC, device_type LIMIT 1) AS main_device
FROM (SELECT customer_id FROM orders_placed UNION SELECT customer_id FROM page_views) AS c WHERE customer_id IS NOT NULL
"""

ORDER_VIEW_PAIRS = """
SELECT category, device_type, v.land_day IS NOT NULL AS matched, count(*) AS pairs,
       count(DISTINCT customer_id) AS customers
FROM orders_placed LEFT JOIN page_views AS v USING (customer_id) GROUP BY ALL
"""

LAST_VIEW_ATTRIBUTION = f"""
SELECT o.*, v.event_time AS viewed_at, session_id, device_type
FROM (SELECT order_id, customer_id, product_id, min(event_time) AS placed_at FROM {with_non_null_event_time("orders_placed")}
      WHERE order_id || customer_id || product_id IS NOT NULL GROUP BY ALL) AS o
LEFT JOIN {with_non_null_event_time("page_views")} AS v ON v.customer_id = o.customer_id AND v.product_id = o.product_id
     AND v.event_time BETWEEN placed_at - INTERVAL 7 DAY AND placed_at
QUALIFY row_number() OVER (PARTITION BY order_id, o.customer_id, o.product_id
                           ORDER BY viewed_at DESC, session_id NULLS LAST, device_type NULLS LAST) = 1
"""

VIEWS_BEFORE_ORDER = f"""
SELECT order_id, o.customer_id, placed_at, count(*) FILTER (event_time >= placed_at - INTERVAL 1 HOUR) AS views_1h,
       count(event_time) AS views_24h
FROM (SELECT order_id, customer_id, min(event_time) AS placed_at FROM {with_non_null_event_time("orders_placed")}
      WHERE order_id || customer_id IS NOT NULL GROUP BY ALL) AS o
LEFT JOIN {with_non_null_event_time("page_views")} AS v ON v.customer_id = o.customer_id
     AND event_time >= placed_at - INTERVAL 24 HOUR AND event_time < placed_at
GROUP BY ALL
"""

PRODUCT_FUNNEL = f"""
SELECT v.product_id, count(DISTINCT v.customer_id) AS viewers, count(DISTINCT o.customer_id) AS buyers,
       count(DISTINCT o.customer_id) FILTER (s.order_id IS NOT NULL) AS served, buyers / viewers AS conversion
FROM (SELECT product_id, customer_id, min(event_time) AS first_view FROM {with_non_null_event_time("page_views")}
      WHERE product_id || customer_id IS NOT NULL GROUP BY ALL) AS v
LEFT JOIN {with_non_null_event_time("orders_placed")} AS o
     ON o.product_id = v.product_id AND o.customer_id = v.customer_id AND o.event_time >= first_view
LEFT JOIN {with_non_null_event_time("orders_shipped")} AS s ON s.order_id = o.order_id AND s.event_time >= o.event_time
GROUP BY v.product_id
"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT customer_id, date_trunc('week', event_time)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {with_non_null_event_time("orders_placed")} WHERE customer_id IS NOT NULL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_number, count(DISTINCT customer_id) AS active_customers,
       cohort_size, active_customers / cohort_size AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""

SESSION_SUMMARY = f"""
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS views,
       count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers,
       first(page_url ORDER BY event_time, page_url NULLS LAST) AS entry_url,
       first(page_url ORDER BY event_time DESC, page_url NULLS LAST) AS exit_url, count(*) = 1 AS bounced
FROM (SELECT DISTINCT {_EVENT_COLUMNS} FROM {with_non_null_event_time("page_views")} WHERE session_id <> '') GROUP BY ALL
"""

CO_VIEWED_PRODUCTS = """
WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (SELECT DISTINCT session_id, product_id FROM page_views WHERE session_id <> '' AND product_id <> ''))
SELECT a.product_id, row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC,
       b.product_id)::INT AS pair_rank,
       b.product_id AS other_product_id, count(*) AS shared_sessions,
       count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
FROM viewed AS a JOIN viewed AS b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.sessions, b.sessions HAVING count(*) >= 2 QUALIFY pair_rank <= 10
"""

LINKED_CUSTOMERS = """
WITH RECURSIVE seen AS (SELECT DISTINCT session_id, customer_id FROM page_views WHERE customer_id <> ''),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM seen AS a JOIN seen AS b USING (session_id) WHERE session_id <> ''),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM seen WHERE customer_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE there > origin)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
"""
