"""The report queries in DuckDB SQL."""

from shoplake.plans.common_sql import ARRIVAL_HOUR

_ORDERS = "(SELECT *, left(event_ts, 10) AS order_date, price * quantity AS amount FROM orders_placed)"

EXPORT_ORDER_VOLUME_DAILY = f"""
SELECT order_date, category, count(*) AS order_count, sum(amount) AS revenue, avg(price) AS avg_price
FROM {_ORDERS} GROUP BY ALL
"""

EXPORT_PRODUCT_PERFORMANCE = f"""
SELECT product_id, category, count(*) AS orders, sum(quantity)::BIGINT AS units_sold, sum(amount) AS revenue,
       avg(price) AS avg_price
FROM {_ORDERS} GROUP BY product_id, category
QUALIFY row_number() OVER (ORDER BY round(revenue, 2) DESC NULLS LAST, product_id NULLS LAST,
category NULLS LAST) <= 200
"""

# Join every order to its customer's page views to verify the Spark query, which multiplies to avoid this fan-out.
EXPORT_CUSTOMER_BEHAVIOR = f"""
WITH pairs AS (SELECT customer_id, order_id, amount, session_id FROM {_ORDERS} LEFT JOIN page_views USING (customer_id))
SELECT customer_id, count(DISTINCT order_id) AS total_orders, fsum(amount) AS lifetime_value,
       count(DISTINCT session_id) AS sessions, count(session_id) AS page_views
FROM pairs GROUP BY customer_id
QUALIFY row_number() OVER (ORDER BY round(lifetime_value, 2) DESC NULLS LAST, customer_id NULLS LAST) <= 500
"""

EXPORT_DEVICE_BREAKDOWN = """
SELECT device_type, count(*) AS view_count, count(DISTINCT session_id) AS sessions,
       count(DISTINCT customer_id) AS unique_customers
FROM page_views GROUP BY ALL
"""

EXPORT_CARRIER_PERFORMANCE = """
SELECT carrier, count(*) AS shipments, count(DISTINCT order_id) AS unique_orders FROM orders_shipped GROUP BY ALL
"""

DAILY_EXPORT_RUN = f"""
SELECT report, report || '/20260628.csv' AS file_name, header, data_rows
FROM (VALUES
    ('order_volume_daily', 'order_date,category,order_count,revenue,avg_price',
     (SELECT count(*) FROM ({EXPORT_ORDER_VOLUME_DAILY}))),
    ('product_performance', 'product_id,category,orders,units_sold,revenue,avg_price',
     (SELECT count(*) FROM ({EXPORT_PRODUCT_PERFORMANCE}))),
    ('customer_behavior', 'customer_id,total_orders,lifetime_value,sessions,page_views',
     (SELECT least(count(*), 500) FROM (SELECT DISTINCT customer_id FROM orders_placed))),
    ('device_breakdown', 'device_type,view_count,sessions,unique_customers',
     (SELECT count(*) FROM ({EXPORT_DEVICE_BREAKDOWN}))),
    ('carrier_performance', 'carrier,shipments,unique_orders',
     (SELECT count(*) FROM ({EXPORT_CARRIER_PERFORMANCE})))) AS files(report, header, data_rows)
"""

CUSTOM_REPORT_EXPORT = f"""
SELECT landed_hour, coalesce(o.n, 0) AS orders, coalesce(s.n, 0) AS shipments, coalesce(v.n, 0) AS views,
       coalesce(d.n, 0) AS dead_letters, revenue
FROM (SELECT {ARRIVAL_HOUR} AS landed_hour, count(*) AS n, sum(amount) AS revenue FROM {_ORDERS} GROUP BY ALL) AS o
FULL JOIN (SELECT {ARRIVAL_HOUR} AS landed_hour, count(*) AS n FROM orders_shipped GROUP BY ALL) AS s
    USING (landed_hour)
FULL JOIN (SELECT {ARRIVAL_HOUR} AS landed_hour, count(*) AS n FROM page_views GROUP BY ALL) AS v USING (landed_hour)
FULL JOIN (SELECT {ARRIVAL_HOUR} AS landed_hour, count(*) AS n FROM dlq GROUP BY ALL) AS d USING (landed_hour)
"""

LAKE_SANITY_CHECKS = """
SELECT 'order_total' AS check_name, NULL::VARCHAR AS group_value, count(*) AS row_count, NULL::DOUBLE AS avg_price
FROM orders_placed
UNION ALL SELECT 'by_category', category, count(*), avg(price) FROM orders_placed GROUP BY category
UNION ALL SELECT 'by_device', device_type, count(*), NULL FROM page_views GROUP BY device_type
"""
