"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

ARRIVAL_DAY = "make_date(land_year::INT, land_month::INT, land_day::INT)"
ARRIVAL_HOUR = "make_timestamp(land_year::INT, land_month::INT, land_day::INT, land_hour::INT, 0, 0)"

# The payload parsed as JSON, or null if it is not a JSON object.
PAYLOAD_OBJECT = "CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END"
MESSAGES = f"(SELECT *, {PAYLOAD_OBJECT} AS doc FROM topic_messages)"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a string expression as a UTC timestamp, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN
        try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
            CASE WHEN regexp_matches({expr}, '[+-]\d\d:\d\d$')
                 THEN (({expr})[-6] || '1')::INT * (({expr})[-5:-4]::INT * 60 + ({expr})[-2:]::INT)
                 ELSE 0 END) END"""


def with_event_time(table: str) -> str:
    """Return a subquery that adds a nullable ``event_time`` column to a lake table."""
    return f"(SELECT *, {parse_timestamp('event_ts')} AS event_time FROM {table})"


def with_non_null_event_time(table: str) -> str:
    """Return a subquery that adds ``event_time`` to a lake table and drops rows where it is null."""
    return f"(SELECT * FROM {with_event_time(table)} WHERE event_time IS NOT NULL)"


def extract_json_string(key: str) -> str:
    """Return SQL that extracts ``key`` from ``doc``, yielding null unless the value is a JSON string."""
    return (
        f"(CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END)"
    )


def extract_json_number(key: str) -> str:
    """Return SQL that extracts ``key`` from ``doc``, yielding null unless the value is an unquoted number."""
    return f"(CASE WHEN json_type(doc, '$.{key}') IN {NUMBER_TYPES} THEN (doc ->> '$.{key}')::DOUBLE END)"


def threshold_status(expr: str, yellow_threshold: float, red_threshold: float) -> str:
    """Return SQL that maps a metric to a green, yellow or red status, where higher values are worse."""
    return (
        f"CASE WHEN {expr} >= {red_threshold} THEN 'red' WHEN {expr} >= {yellow_threshold} THEN 'yellow'"
        f" WHEN {expr} IS NOT NULL THEN 'green' END"
    )


SCORE = "100 * valid_per_s / (valid_per_s + invalid_per_s + 0.0001)"
SCORE_STATUS = (
    "CASE WHEN score >= 99 THEN 'green' WHEN score >= 95 THEN 'yellow' ELSE 'red' END"
)
