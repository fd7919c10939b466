"""Column expressions for UTC ``timestamp_ntz`` values. All are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    current_timestamp,
    date_sub,
    expr,
    left,
    lit,
    pmod,
    replace,
    rpad,
    substring,
    unix_micros,
    weekday,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The lake's partition directory levels and their corresponding table columns.
PARTITION_LEVELS = ("year", "month", "day", "hour")
ARRIVAL_COLUMNS = ("land_year", "land_month", "land_day", "land_hour")

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`` to UTC. Other formats and invalid dates return null."""
    local_time = left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    has_offset = substring(text, -6, 1).isin("+", "-")
    parsed = when(has_offset, local_time - offset).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), parsed)


def format_time(time: Column) -> Column:
    """Serialize a timestamp as ISO 8601 without a time zone, with six fractional digits unless all are zero."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def to_naive_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def time_literal(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for ``time``, normalized with ``to_naive_utc``."""
    return lit(to_naive_utc(time).isoformat()).cast("timestamp_ntz")


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", time - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def batch_time() -> Column:
    """Return the current timestamp. In a stream, this is the micro-batch timestamp, which Spark reuses on retry."""
    return from_micros(unix_micros(current_timestamp()))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def floor_time(time: Column, interval_micros: int) -> Column:
    """Round ``time`` down to a multiple of ``interval_micros``."""
    return time - expr(_MICROSECOND) * pmod(to_micros(time), lit(interval_micros))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return call_function("div", end - start, expr(_MICROSECOND)) / HOUR


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before ``time``."""
    day = time.cast("date")
    return date_sub(day, weekday(day))


def partition_values(time: Column) -> list[Column]:
    """Return the zero-padded year, month, day and hour of ``time``, as used in the lake's partition paths."""
    text = time.cast("string")
    return [
        substring(text, start, length)
        for start, length in ((1, 4), (6, 2), (9, 2), (12, 2))
    ]


def arrival_day() -> Column:
    """Return a lake row's arrival date from its partition columns."""
    return expr("make_date(int(land_year), int(land_month), int(land_day))")


def arrival_hour() -> Column:
    """Return a lake row's arrival time, truncated to the hour."""
    return arrival_day().cast("timestamp_ntz") + expr(
        "INTERVAL '1' HOUR * int(land_hour)"
    )


def arrived_on(days: Iterable[date]) -> Column:
    """Build a filter for rows that arrived on any of ``days``. Supports partition pruning and row group skipping."""
    iso_dates = sorted(day.isoformat() for day in days)
    condition = concat_ws("-", *ARRIVAL_COLUMNS[:3]).isin(iso_dates)
    for column, values in zip(
        ARRIVAL_COLUMNS, zip(*(day.split("-") for day in iso_dates))
    ):
        condition = col(column).isin(sorted(set(values))) & condition
    return condition


def event_time() -> Column:
    """Return a lake row's event time, or null if ``event_ts`` is missing or unparseable."""
    return parse_time(col("event_ts"))


def raw_event_date() -> Column:
    """Return the date prefix of ``event_ts`` as a string. Time zones are ignored and malformed values are kept."""
    return substring("event_ts", 1, 10)
