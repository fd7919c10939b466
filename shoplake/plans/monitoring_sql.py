"""DuckDB SQL for the monitoring queries. Each evaluation timestamp naively collects every sample in its window."""

from shoplake.plans.common_sql import (
    MESSAGES,
    SCORE,
    SCORE_STATUS,
    threshold_status,
    extract_json_string,
)

_SERIES = "metric, instance_id, topic, event_type, le"
_READER = "consumer_group, topic, partition_id"
_PRODUCED = "metric = 'producer_events_total'"
_CONSUMED = "metric = 'consumer_events_total'"
_FAILED = "metric = 'producer_events_failed_total'"
_BATCHES = "metric = 'consumer_s3_writes_total'"
_DEAD_LETTERS = "metric = 'consumer_dlq_messages_total'"
_NOW = "(SELECT time_bucket(INTERVAL 15 SECOND, max(ts)) FROM metric_samples)"


def _ceil_to_tick(time: str) -> str:
    return f"time_bucket(INTERVAL 15 SECOND, {time} + INTERVAL 14999999 MICROSECOND)"


def _explode_to_ticks(
    table: str, value: str, seconds: int, condition: str = "true"
) -> str:
    """Build SQL that emits each distinct sample once per evaluation timestamp whose lookback window contains it."""
    return f"""(
        SELECT *, unnest(generate_series({_ceil_to_tick("ts")}, ts + INTERVAL {seconds} SECOND, INTERVAL 15 SECOND))
               AS eval_ts
        FROM (SELECT DISTINCT * FROM {table} WHERE {value} IS NOT NULL AND ({condition})))"""


def _latest_values_sql(
    table: str, series: str, value: str, condition: str = "true"
) -> str:
    samples_sql = _explode_to_ticks(table, value, 300, condition)
    return f"(SELECT {series}, eval_ts, arg_max({value}, ts) AS {value} FROM {samples_sql} GROUP BY ALL)"


def _rates_sql(seconds: int, condition: str = "true") -> str:
    return f"""(
    WITH gathered AS (
        SELECT {_SERIES}, eval_ts, list(sample_value ORDER BY ts) AS v, count(*) - 1 AS gaps,
               epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
               epoch_us(min(ts)) - epoch_us(eval_ts) + {seconds}000000 AS head,
               epoch_us(eval_ts) - epoch_us(max(ts)) AS tail
        FROM {_explode_to_ticks("metric_samples", "sample_value", seconds, condition)}
        GROUP BY {_SERIES}, eval_ts HAVING count(*) >= 2),
    extended AS (
        SELECT *, v[-1] - v[1] + coalesce(list_sum([v[i] FOR i IN range(1, len(v)) IF v[i + 1] < v[i]]), 0) AS growth,
               CASE WHEN head * gaps >= 1.1 * span THEN span / gaps / 2 ELSE head END AS a,
               CASE WHEN tail * gaps >= 1.1 * span THEN span / gaps / 2 ELSE tail END AS b
        FROM gathered)
    SELECT {_SERIES}, eval_ts,
           growth * (span + CASE WHEN growth > 0 THEN least(a, span * v[1] / growth) ELSE a END + b) / span / {seconds}
               AS rate
    FROM extended)"""


def _panel_sql(
    name: str,
    source: str,
    value: str,
    hours: int = 0,
    labels: str = "",
    status: str = "NULL",
) -> str:
    label_exprs = (f"coalesce({label}::VARCHAR, '')" for label in labels.split(", "))
    series = " || '/' || ".join(label_exprs) if labels else "'all'"
    return f"""
    SELECT '{name}' AS panel, {series} AS series, eval_ts, {value}::DOUBLE AS panel_value, {status}::VARCHAR AS status
    FROM ({source}) WHERE {value} IS NOT NULL AND eval_ts BETWEEN {_NOW} - INTERVAL {hours} HOUR AND {_NOW}"""


def _filter_sql(source: str, condition: str) -> str:
    return f"SELECT * FROM ({source}) WHERE {condition}"


TOPIC_RATES = f"""
SELECT metric, instance_id, topic, eval_ts, sum(rate) AS rate FROM {_rates_sql(60, f"{_PRODUCED} OR {_CONSUMED}")}
GROUP BY ALL
"""

END_TO_END_THROUGHPUT = f"""
SELECT eval_ts, sum(rate) FILTER ({_PRODUCED}) AS produced_per_s, sum(rate) FILTER ({_CONSUMED}) AS consumed_per_s,
       sum(rate) FILTER ({_FAILED}) AS invalid_per_s, 60 * sum(rate) FILTER ({_BATCHES}) AS batches_per_min
FROM {_rates_sql(60, f"{_PRODUCED} OR {_CONSUMED} OR {_FAILED} OR {_BATCHES}")} GROUP BY ALL
"""

DLQ_RATE_PER_MINUTE = f"""
SELECT instance_id, event_type, eval_ts, 60 * sum(rate) AS failures_per_min FROM {_rates_sql(60, _FAILED)} GROUP BY ALL
"""

QUALITY_SCORE = f"""
SELECT *, {SCORE} AS score, {SCORE_STATUS} AS status
FROM (SELECT eval_ts, coalesce(sum(rate) FILTER ({_PRODUCED}), 0) AS valid_per_s,
             coalesce(sum(rate) FILTER ({_FAILED}), 0) AS invalid_per_s
      FROM {_rates_sql(300, f"{_PRODUCED} OR {_FAILED}")} GROUP BY ALL)
"""

WRITE_LATENCY_QUANTILES = f"""
WITH buckets AS (
    SELECT instance_id, eval_ts, le::DOUBLE AS bound, sum(rate) AS rate
    FROM {_rates_sql(300, "metric = 'consumer_s3_write_seconds_bucket' AND try_cast(le AS DOUBLE) IS NOT NULL")}
        GROUP BY ALL),
histograms AS (
    SELECT instance_id, eval_ts, [0] || list(bound ORDER BY bound) AS bounds,
           [0] || list(raised ORDER BY bound) AS levels
    FROM (SELECT *, max(rate) OVER (PARTITION BY instance_id, eval_ts ORDER BY bound) AS raised FROM buckets)
    GROUP BY ALL HAVING isinf(max(bound)) AND count(*) > 1),
located AS (
    SELECT *, q * levels[-1] AS wanted, list_position([level >= wanted * (1 - 1e-9) FOR level IN levels[2:]], true) AS i
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q FROM histograms)),
interpolated AS (
    SELECT *, CASE WHEN wanted = 0 THEN NULL WHEN isinf(bounds[i + 1]) THEN bounds[i]
                   ELSE bounds[i] + (bounds[i + 1] - bounds[i]) * (wanted - levels[i]) / (levels[i + 1] - levels[i])
              END AS seconds
    FROM located)
SELECT instance_id, eval_ts, max(seconds) FILTER (q = 0.5) AS p50, max(seconds) FILTER (q = 0.95) AS p95,
       max(seconds) FILTER (q = 0.99) AS p99, {threshold_status("round(p99, 6)", 1, 5)} AS status
FROM interpolated GROUP BY instance_id, eval_ts
"""

COUNTER_TOTALS = f"""
SELECT metric, eval_ts, count(*) AS series_count, sum(sample_value) AS total,
       CASE WHEN {_FAILED} OR {_DEAD_LETTERS} THEN {threshold_status("total", 1, 1)} END AS status
FROM {_latest_values_sql("metric_samples", _SERIES, "sample_value", f"{_PRODUCED} OR {_FAILED} OR {_BATCHES} OR {_DEAD_LETTERS}")}
GROUP BY metric, eval_ts
"""

HOURLY_METRIC_ROLLUP = f"""
SELECT {_SERIES}, date_trunc('hour', ts) AS hour_start, count(*) AS samples,
       coalesce(sum(CASE WHEN sample_value < previous THEN sample_value ELSE sample_value - previous END),
       0) AS increase,
       count(*) FILTER (sample_value < previous) AS resets, max(gap) AS longest_gap_s,
       arg_max(sample_value, ts) AS closing_value
FROM (SELECT *, lag(sample_value) OVER w AS previous, epoch(ts - lag(ts) OVER w) AS gap
      FROM (SELECT DISTINCT * FROM metric_samples WHERE sample_value IS NOT NULL)
      WINDOW w AS (PARTITION BY {_SERIES} ORDER BY ts))
GROUP BY ALL
"""

CONSUMER_LAG = f"""
SELECT {_READER}, eval_ts, end_offset - committed_offset AS lag_messages, {threshold_status("lag_messages", 1000, 10000)} AS status
FROM {_latest_values_sql("committed_offsets", _READER, "committed_offset")}
JOIN {_latest_values_sql("end_offsets", "topic, partition_id", "end_offset")} USING (topic, partition_id, eval_ts)
"""

LAG_BY_TOPIC = f"""
SELECT topic, eval_ts, count(*) AS series_count, sum(lag_messages)::BIGINT AS lag_messages,
       {threshold_status("sum(lag_messages)", 5000, 50000)} AS status
FROM ({CONSUMER_LAG}) GROUP BY topic, eval_ts
"""

LAG_ALERT_EPISODES = f"""
SELECT {_READER}, min(eval_ts) AS started_at, max(eval_ts) AS ended_at, max(lag_messages) AS peak_lag,
       first(eval_ts ORDER BY lag_messages DESC, eval_ts) AS peak_at, {threshold_status("peak_lag", 1000, 10000)} AS worst_status
FROM (SELECT *, epoch(eval_ts) - 15 * row_number() OVER (PARTITION BY {_READER} ORDER BY eval_ts) AS episode
      FROM ({CONSUMER_LAG}) WHERE lag_messages >= 1000)
GROUP BY {_READER}, episode
"""

ACTIVE_TOPICS = f"""
SELECT eval_ts, count(DISTINCT topic) AS topics FROM {_explode_to_ticks("end_offsets", "end_offset", 300)} GROUP BY ALL
"""

THROUGHPUT_DASHBOARD = " UNION ALL ".join(
    [
        _panel_sql(
            "produced_rate",
            _filter_sql(TOPIC_RATES, _PRODUCED),
            "rate",
            1,
            "instance_id, topic",
        ),
        _panel_sql(
            "consumed_rate",
            _filter_sql(TOPIC_RATES, _CONSUMED),
            "rate",
            1,
            "instance_id, topic",
        ),
        _panel_sql("partition_lag", CONSUMER_LAG, "lag_messages", 1, _READER, "status"),
        _panel_sql("total_produced", _filter_sql(COUNTER_TOTALS, _PRODUCED), "total"),
        _panel_sql(
            "total_failed",
            _filter_sql(COUNTER_TOTALS, _FAILED),
            "total",
            status="status",
        ),
        _panel_sql("total_batches", _filter_sql(COUNTER_TOTALS, _BATCHES), "total"),
        _panel_sql(
            "write_p99",
            WRITE_LATENCY_QUANTILES,
            "p99",
            labels="instance_id",
            status="status",
        ),
    ]
)

_DEAD_LETTERS_BY_INSTANCE = f"""
SELECT instance_id, eval_ts, sum(sample_value) AS total
FROM {_latest_values_sql("metric_samples", _SERIES, "sample_value", _DEAD_LETTERS)} GROUP BY ALL
"""

DATA_QUALITY_DASHBOARD = " UNION ALL ".join(
    [
        _panel_sql(
            "dlq_count",
            _DEAD_LETTERS_BY_INSTANCE,
            "total",
            6,
            "instance_id",
            threshold_status("total", 1, 1),
        ),
        _panel_sql(
            "dlq_rate",
            DLQ_RATE_PER_MINUTE,
            "failures_per_min",
            6,
            "instance_id, event_type",
        ),
        _panel_sql("valid_rate", END_TO_END_THROUGHPUT, "produced_per_s", 6),
        _panel_sql("invalid_rate", END_TO_END_THROUGHPUT, "invalid_per_s", 6),
        _panel_sql(
            "dlq_size",
            _DEAD_LETTERS_BY_INSTANCE,
            "total",
            0,
            "instance_id",
            threshold_status("total", 1, 1),
        ),
        _panel_sql(
            "total_failed",
            _filter_sql(COUNTER_TOTALS, _FAILED),
            "total",
            status="status",
        ),
        _panel_sql("quality_score", QUALITY_SCORE, "score", status="status"),
    ]
)

INGEST_HEALTH_DASHBOARD = " UNION ALL ".join(
    [
        _panel_sql("produced", END_TO_END_THROUGHPUT, "produced_per_s", 3),
        _panel_sql("consumed", END_TO_END_THROUGHPUT, "consumed_per_s", 3),
        *(
            _panel_sql(f"write_{name}", WRITE_LATENCY_QUANTILES, name, 3, "instance_id")
            for name in ("p50", "p95", "p99")
        ),
        _panel_sql("topic_lag", LAG_BY_TOPIC, "lag_messages", 3, "topic", "status"),
        _panel_sql("producer_throughput", END_TO_END_THROUGHPUT, "produced_per_s"),
        _panel_sql("consumer_throughput", END_TO_END_THROUGHPUT, "consumed_per_s"),
        _panel_sql("batches_per_min", END_TO_END_THROUGHPUT, "batches_per_min"),
        _panel_sql("active_topics", ACTIVE_TOPICS, "topics"),
    ]
)

_FIRST_DELIVERIES = f"""(
    SELECT * FROM {MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset ORDER BY consumed_at) = 1)"""
_WRITES_PER_BOUND = """(
    SELECT *, unnest(string_split('0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf', ' ')) AS le
    FROM write_log WHERE write_seconds IS NOT NULL)"""

EVENT_COUNTERS = f"""
WITH messages AS {_FIRST_DELIVERIES}
SELECT metric, label, count(*) AS total
FROM (SELECT 'producer_events_total' AS metric, topic AS label FROM messages WHERE topic <> 'orders.dlq'
      UNION ALL SELECT 'producer_events_failed_total', {extract_json_string("event_type")} FROM messages
                WHERE topic = 'orders.dlq'
      UNION ALL SELECT 'consumer_events_total', topic FROM topic_messages
      UNION ALL SELECT 'consumer_s3_writes_total', topic FROM write_log)
GROUP BY ALL
"""

COUNTER_SAMPLES = f"""
WITH arrivals AS (SELECT topic, {_ceil_to_tick("consumed_at")} AS eval_ts, count(*) AS n FROM topic_messages
                  GROUP BY ALL),
grid AS (
    SELECT topic, unnest((SELECT generate_series(min(eval_ts), max(eval_ts), INTERVAL 15 SECOND)
    FROM arrivals)) AS eval_ts
    FROM (SELECT DISTINCT topic FROM arrivals))
SELECT topic, eval_ts, coalesce(sum(n) OVER (PARTITION BY topic ORDER BY eval_ts), 0)::BIGINT AS running_total,
       coalesce(n, 0) AS added, CASE WHEN topic = 'orders.dlq' THEN {threshold_status("running_total", 1, 1)} END AS status
FROM grid LEFT JOIN arrivals USING (topic, eval_ts)
"""

REBUILD_METRIC_SAMPLES = f"""
WITH messages AS {_FIRST_DELIVERIES},
writes AS (SELECT * FROM write_log WHERE write_seconds IS NOT NULL),
steps (metric, topic, event_type, le, happened, amount) AS (
    SELECT 'producer_events_total', topic, NULL, NULL, produced_at, 1 FROM messages WHERE topic <> 'orders.dlq'
    UNION ALL SELECT 'producer_events_failed_total', NULL, {extract_json_string("event_type")}, NULL, produced_at, 1
              FROM messages WHERE topic = 'orders.dlq'
    UNION ALL SELECT 'consumer_events_total', topic, NULL, NULL, consumed_at, 1 FROM topic_messages
    UNION ALL SELECT 'consumer_dlq_messages_total', NULL, NULL, NULL, consumed_at, 1
              FROM topic_messages WHERE topic = 'orders.dlq'
    UNION ALL SELECT 'consumer_s3_writes_total', topic, NULL, NULL, ts, 1 FROM write_log
    UNION ALL SELECT 'consumer_s3_write_seconds_bucket', NULL, NULL, le, ts, (write_seconds <= le::DOUBLE)::INT
              FROM {_WRITES_PER_BOUND}
    UNION ALL SELECT 'consumer_s3_write_seconds_count', NULL, NULL, NULL, ts, 1 FROM writes
    UNION ALL SELECT 'consumer_s3_write_seconds_sum', NULL, NULL, NULL, ts, write_seconds FROM writes),
seen AS (SELECT * EXCLUDE (happened), {_ceil_to_tick("happened")} AS ts FROM steps),
grid AS (
    SELECT *, 0 AS amount, unnest((SELECT generate_series(min(ts), max(ts), INTERVAL 15 SECOND) FROM seen)) AS ts
    FROM (SELECT DISTINCT metric, topic, event_type, le FROM seen))
SELECT metric, 'all' AS instance_id, topic, event_type, le, ts,
       sum(sum(amount)) OVER (PARTITION BY metric, topic, event_type, le ORDER BY ts) AS sample_value
FROM (SELECT * FROM seen UNION ALL SELECT * FROM grid)
GROUP BY metric, topic, event_type, le, ts
"""

DELIVERY_DELAYS = f"""
SELECT topic, date_trunc('hour', consumed_at) AS hour_start, count(*) AS messages,
       quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(consumed_at) - epoch_us(produced_at)) / 1e6 AS delay FROM {_FIRST_DELIVERIES})
GROUP BY ALL
"""

WRITE_LATENCY_HISTOGRAM = f"""
SELECT instance_id, le, count(*) FILTER (write_seconds <= le::DOUBLE) AS bucket_count, count(*) AS write_count,
       sum(write_seconds) AS seconds_sum
FROM {_WRITES_PER_BOUND}
GROUP BY ALL
"""

OFFSET_AUDIT = """
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS deliveries,
       count(DISTINCT msg_offset) AS messages, count(*) FILTER (skipped = -1) AS redeliveries,
       sum(greatest(skipped, 0))::BIGINT AS missing, count(*) FILTER (skipped > 0) AS gaps,
       max(greatest(skipped, 0)) AS longest_gap
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1 AS skipped
      FROM topic_messages)
GROUP BY ALL
"""
