"""Test column expressions against their plain Python equivalents."""

import json
import random
import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql.functions import array

from shoplake.functions import status, times, values
from shoplake.operators.frames import with_json_object
from tests.helpers import ORDER, at, frame, make_order


def evaluate(spark, column_type, inputs, column_fn):
    df = frame(spark, f"x {column_type}", [(value,) for value in inputs])
    return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]


def test_parse_time_normalizes_to_utc(spark):
    cases = {
        "2026-06-10T12:00:00": datetime(2026, 6, 10, 12),
        "2026-06-10T12:00:00.5Z": datetime(2026, 6, 10, 12, 0, 0, 500000),
        "2026-06-10T02:00:00.000001+05:30": datetime(2026, 6, 9, 20, 30, 0, 1),
        "2026-06-10T20:00:00-07:00": datetime(2026, 6, 11, 3),
        "2026-06-10T12:00:00-00:30": datetime(2026, 6, 10, 12, 30),
        "2026-06-10T23:59:00+23:59": datetime(2026, 6, 10),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
        "1969-12-31T23:59:59.12345": datetime(1969, 12, 31, 23, 59, 59, 123450),
    }
    assert evaluate(spark, "string", cases, times.parse_time) == list(cases.values())


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "soon",
        "2026-06-10",
        "2026-06-10 12:00:00",
        "2026-06-31T10:15:00",
        "2026-02-29T00:00:00",
    ]
    invalid_inputs += [
        "2026-06-10T24:00:00",
        "2026-06-10T12:00:60",
        "0000-01-01T00:00:00",
        "２０２６-06-10T12:00:00",
    ]
    invalid_inputs += [
        f"2026-06-10T12:00:00{suffix}"
        for suffix in (".", ".1234567", "z", "+0530", "+05:60", "+24:00", " ", "\n")
    ]
    assert evaluate(spark, "string", invalid_inputs, times.parse_time) == [None] * len(
        invalid_inputs
    )


def test_time_functions_handle_pre_epoch_and_dst_timestamps(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 1, 120000),
        datetime(2026, 11, 1, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]

    def apply(column_fn):
        return evaluate(spark, "timestamp_ntz", timestamps, column_fn)

    assert apply(times.format_time) == [ts.isoformat() for ts in timestamps]
    assert apply(times.to_micros) == [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert apply(lambda col: times.from_micros(times.to_micros(col))) == timestamps
    assert apply(lambda col: times.floor_time(col, times.HOUR)) == [
        datetime(*ts.timetuple()[:4]) for ts in timestamps
    ]
    assert apply(times.week_start) == [
        ts.date() - timedelta(days=ts.weekday()) for ts in timestamps
    ]
    assert apply(lambda col: array(*times.partition_values(col))) == [
        f"{ts:%Y %m %d %H}".split() for ts in timestamps
    ]


def test_time_literal_converts_aware_datetime_to_utc(spark):
    aware_ts = datetime(2026, 6, 10, 1, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.time_literal(aware_ts)).first()[0] == datetime(
        2026, 6, 9, 23
    )


def test_arrived_on_matches_exact_dates_across_months(spark):
    arrival_times = [datetime(2026, month, day) for month in (6, 7) for day in (1, 30)]
    orders_df = frame(
        spark, "orders_placed", [make_order(at(), ts) for ts in arrival_times]
    )
    dates = [date(2026, 6, 30), date(2026, 7, 1)]
    assert [
        day
        for (day,) in orders_df.filter(times.arrived_on(dates))
        .select(times.arrival_day())
        .collect()
    ] == dates
    assert orders_df.filter(times.arrived_on([])).isEmpty()


def test_round_price_matches_python_float_rounding(spark):
    prices = [n / 1000 for n in range(20_000)] + [
        1234567.895,
        1e22,
        1e300,
        5e-324,
        0.0049999,
        0.00500001,
        0.0005,
    ]
    assert evaluate(spark, "double", prices, values.round_price) == [
        round(price, 2) for price in prices
    ]


def test_parse_number_follows_json_syntax(spark):
    cases = {"2": 2.0, "-0.5": -0.5, "1E2": 100.0, "1e-2": 0.01}
    cases |= dict.fromkeys(
        [
            "",
            "+1",
            "01",
            "1.",
            ".5",
            " 1",
            "1\n",
            "1d",
            "NaN",
            "Infinity",
            "1e999",
            "1,5",
            "٢",
        ]
    )
    assert evaluate(spark, "string", cases, values.parse_number) == list(cases.values())


def test_stable_uuid_returns_unique_deterministic_uuids(spark):
    first_run, second_run = (
        evaluate(spark, "bigint", range(500), values.stable_uuid) for _ in range(2)
    )
    assert first_run == second_run and len(set(first_run)) == 500
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 4
        for text in first_run
    )


def test_status_thresholds_are_inclusive_lower_bounds(spark):
    lag_statuses = evaluate(
        spark,
        "bigint",
        [-5, 999, 1000, 9999, 10000, None],
        status.PARTITION_LAG_THRESHOLDS.status,
    )
    assert lag_statuses == ["green", "green", "yellow", "yellow", "red", None]
    score_statuses = evaluate(
        spark,
        "double",
        [94.99, 95.0, 98.999901, 99.0],
        status.QUALITY_SCORE_THRESHOLDS.status,
    )
    assert score_statuses == ["red", "yellow", "yellow", "green"]
    assert evaluate(
        spark, "double", [0.9999, 1 - 1e-12], status.WRITE_P99_SECONDS_THRESHOLDS.status
    ) == ["green", "yellow"]


def test_only_single_valid_json_objects_are_parsed(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except (TypeError, ValueError):
            return False

    # Synthetic payloads, deliberately corrupted for this test.
    valid_json = json.dumps({**ORDER, "extra": {"tags": [1, "a\\b", None], "ok": True}})
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        f"[{valid_json}]",
        "{}",
        f" \n{valid_json}\t",
        "{'price':1}",
        '{"x":NaN}',
    ]
    payloads += [
        valid_json + suffix
        for suffix in (
            " x",
            "}",
            "]",
            "]]",
            "],[]",
            ",",
            f",{valid_json}",
            valid_json,
            ',"x":1',
        )
    ]
    payloads += [
        valid_json + suffix
        for suffix in ("],[]]}", "],[]]} x", '],[]],"x":[[{}', '],[]],"frame":[[{}')
    ]
    payloads += ['{"x":[[{}],[]]}', '{"x":"],[]]}"}']
    payloads += [valid_json[:i] for i in range(len(valid_json))] + [
        valid_json[i:] for i in range(len(valid_json))
    ]
    rng = random.Random(1)
    for _ in range(3000):
        position = rng.randrange(len(valid_json))
        payloads.append(
            valid_json[:position]
            + rng.choice('{}[]",:\\ x0\t')
            + valid_json[position + rng.randrange(2) :]
        )

    df = frame(spark, "payload string", [(text,) for text in payloads])
    for object_type in (
        "STRUCT<price VARIANT, category STRING>",
        "MAP<STRING, VARIANT>",
    ):
        results = (
            with_json_object(df, object_type)
            .selectExpr("payload", "event IS NOT NULL")
            .collect()
        )
        assert [
            text for text, is_parsed in results if is_parsed != is_json_object(text)
        ] == []
