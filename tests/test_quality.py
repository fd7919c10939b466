"""Tests for expectation suites, the hourly quality gate, quarantine and data profiling."""

import json
from datetime import date, datetime

import pytest

from shoplake.events import EVENT_SCHEMAS
from shoplake.jobs.quality import (
    QualityFailure,
    backfill_history,
    check_lake,
    quarantine,
    run_quality_gate,
)
from shoplake.operators import profiling, quality
from shoplake.operators.expectations import Expectation, Suite, standard_suites
from shoplake.plans import landing_sql, quality_sql
from shoplake.sources.lake import JsonLake, ParquetLake
from shoplake.sources.tables import read_table
from shoplake.streaming.landing import backfill
from tests.helpers import (
    ABSENT,
    ORDER,
    T0,
    VIEW,
    assert_same_rows,
    at,
    frame,
    message,
    make_order,
    payload,
    physical_plan,
    run_sql,
    shipment,
    view,
    write_tables,
)

SUITES = standard_suites()

# Per table: valid rows at the suite's boundary values, and invalid rows that together fail every value check.
BOUNDARY_ROWS = {
    "orders_placed": [
        make_order(price=0.01, quantity=1),
        make_order(price=1e5, quantity=100),
        make_order(category=None, quantity=None),
    ],
    "orders_shipped": [
        shipment(tracking_number="😀" * 50),
        shipment(tracking_number=" " * 5, estimated_delivery=""),
    ],
    "page_views": [
        view(page_url="/products/prod_٧\n", session_id=""),
        view(device_type=None, event_type=None),
    ],
}
INVALID_ROWS = {
    "orders_placed": [
        make_order(order_id=None, customer_id=None, price=float("nan"), quantity=101),
        make_order(price=100000.01, category="Home", event_type=""),
    ],
    "orders_shipped": [
        shipment(order_id=None, tracking_number=None, estimated_delivery=None),
        shipment(tracking_number="😀" * 4, carrier="DHL ", event_type="page_view"),
    ],
    "page_views": [
        view(session_id=None, customer_id=None, page_url=None),
        view(
            page_url="/products/prod_7\r", device_type="Mobile", event_type="pageview"
        ),
    ],
}


@pytest.mark.parametrize("table", SUITES)
def test_expectations_accept_boundary_values_and_reject_invalid_values(spark, table):
    def evaluate(rows):
        return quality.evaluate_suite_by_day(
            frame(spark, table, rows), SUITES[table]
        ).collect()

    assert all(row.success for row in evaluate(BOUNDARY_ROWS[table]))
    assert all(
        row.unexpected_count == (row.check_kind != "exists")
        for row in evaluate(BOUNDARY_ROWS[table] + INVALID_ROWS[table])
    )


@pytest.mark.parametrize("schema", EVENT_SCHEMAS, ids=lambda schema: schema.kind)
def test_suite_allowed_values_match_event_schema(schema):
    allowed_values = {
        expectation.column: tuple(expectation.kwargs["value_set"])
        for expectation in SUITES[schema.table].expectations
        if expectation.kind == "in_set"
    }
    assert allowed_values == {
        field.name: field.allowed for field in schema.fields if field.allowed
    }


def test_suite_scans_single_day_once(spark, tiny_data, capsys):
    daily_orders = ParquetLake(spark, tiny_data).as_stored(
        "orders_placed", date(2026, 6, 10)
    )
    daily_orders.explain("formatted")
    assert "EqualTo(land_day,10)" in capsys.readouterr().out
    assert (
        physical_plan(
            quality.summarize_suite(daily_orders, SUITES["orders_placed"], T0)
        ).count("FileScan")
        == 1
    )


def test_quality_gate_saves_all_summaries_before_raising(spark, tmp_path, caplog):
    lake = JsonLake(spark, str(tmp_path / "lake"))
    out_dir = tmp_path / "results"
    messages = [
        message("orders.placed", 0, T0, payload(ORDER)),
        message("orders.placed", 1, at(hours=1), payload(ORDER, price=0)),
        message("page.views", 0, T0, payload(VIEW, session_id=ABSENT)),
        message("page.views", 1, at(days=-1), payload(VIEW)),
    ]
    backfill(frame(spark, "topic_messages", messages), lake.root)
    for _ in range(2):
        with pytest.raises(QualityFailure, match=r"page_views \(2 of 7\)"):
            run_quality_gate(lake, T0, str(out_dir))
    summaries = {
        str(file.relative_to(out_dir)): tuple(json.loads(file.read_text()).values())
        for file in out_dir.glob("*/*")
    }
    assert summaries == {
        "orders_placed/20260610T120000.json": (
            "orders_placed",
            "2026-06-10T12:00:00",
            True,
            9,
            9,
            0,
        ),
        "page_views/20260610T120000.json": (
            "page_views",
            "2026-06-10T12:00:00",
            False,
            7,
            5,
            2,
        ),
    }
    assert (
        "fails exists on session_id" in caplog.text
        and "fails not_null on session_id" in caplog.text
    )
    assert run_quality_gate(lake, at(days=1), str(out_dir)) == []
    assert [
        summary["suite"]
        for summary in run_quality_gate(lake, at(days=-1), str(out_dir))
    ] == ["page_views"]


def test_backfilled_history_matches_individual_runs(spark, tiny_data, tmp_path):
    lake = ParquetLake(spark, tiny_data)
    run_times = [at(hours=hours) for hours in (-12, 0, 11, 59, 131)]
    history = backfill_history(lake, str(tmp_path / "history"))
    summaries = check_lake(lake, run_times, str(tmp_path / "results"))
    assert {summary["success"] for summary in summaries} == {True, False}
    matching_runs = history.filter(
        history.run_date.isin([time.isoformat() for time in run_times])
    )
    assert_same_rows(matching_runs, [summary.values() for summary in summaries])


def test_invalid_rule_fails_without_affecting_other_rules(spark):
    between = "expect_column_values_to_be_between"
    in_set = "expect_column_values_to_be_in_set"
    regex = "expect_column_values_to_match_regex"
    lengths = "expect_column_value_lengths_to_be_between"
    cases = [
        (between, {"column": "quantity", "max_value": 2.5}, 1),
        (between, {"column": "quantity", "min_value": None, "max_value": 10**30}, 0),
        (between, {"column": "price"}, 0),
        (in_set, {"column": "quantity", "value_set": [2.0, "3", None]}, 1),
        (in_set, {"column": "category", "value_set": [7]}, 2),
        (in_set, {"column": "category", "value_set": []}, 2),
        (regex, {"column": "category", "regex": "om"}, 1),
        (lengths, {"column": "category", "min_value": 2}, 1),
        (between, {"column": "quantity", "min_value": "1"}, None),
        (between, {"column": "quantity", "min_value": True}, None),
        (between, {"column": "category", "min_value": 1}, None),
        (between, {"column": "Price", "min_value": 1}, None),
        (in_set, {"column": "category", "value_set": "home"}, None),
        (regex, {"column": "category", "regex": "(unclosed"}, None),
        (regex, {"column": "price", "regex": "1"}, None),
        (lengths, {"column": ["category"]}, None),
        ("between", {"column": "price"}, None),
        (between, [], None),
    ]
    rules = [
        (index, f"s{index // 2}", "orders_placed", kind, json.dumps(kwargs))
        for index, (kind, kwargs, _) in enumerate(cases, 1)
    ]
    rules += [
        (98, "s98", "orders_placed", between, "{cut"),
        (99, "s99", "refunds", between, '{"column": "price"}'),
    ]
    orders = frame(
        spark,
        "orders_placed",
        [
            make_order(),
            make_order(quantity=3, category="7"),
            make_order(quantity=None, category=None),
        ],
    )
    results = (
        quality.evaluate_rules(frame(spark, "suite_rules", rules), lambda name: orders)
        .orderBy("rule_id")
        .collect()
    )
    assert [row.unexpected_count for row in results] == [
        count for *_, count in cases
    ] + [None, None]
    assert (
        [row.rule_id for row in results if row.suite_success]
        == [row.rule_id for row in results if row.success]
        == [2, 3]
    )


def test_repeated_regex_group_handles_long_strings_alongside_other_rules(spark):
    urls = ["/a-b%20" * 20_000, "/a-b%20" * 20_000 + "?", "/short\n", None]
    patterns = [r"^(\w|/|-|%\d\d)+$", "short", "(a|b)+("]
    rules = [
        (
            rule_id,
            "s",
            "page_views",
            "expect_column_values_to_match_regex",
            json.dumps(kwargs),
        )
        for rule_id, kwargs in enumerate(
            {"column": "page_url", "regex": pattern} for pattern in patterns
        )
    ]
    views = frame(spark, "page_views", [view(page_url=url) for url in urls])
    results = quality.evaluate_rules(
        frame(spark, "suite_rules", rules), lambda name: views
    ).orderBy("rule_id")
    assert [row.unexpected_count for row in results.collect()] == [1, 2, None]


def test_rules_are_evaluated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(quality, "_RULES_PER_SCAN", 3)
    monkeypatch.setattr(quality, "_SCANS_PER_PLAN", 2)
    between = "expect_column_values_to_be_between"
    rules = [
        (
            n,
            "s",
            "orders_placed",
            between,
            json.dumps({"column": "quantity", "min_value": n}),
        )
        for n in range(14)
    ]
    orders = frame(spark, "orders_placed", [make_order(quantity=n) for n in range(14)])
    results = quality.evaluate_rules(
        frame(spark, "suite_rules", rules), lambda name: orders
    )
    assert_same_rows(
        results.select("rule_id", "unexpected_count"), [(n, n) for n in range(14)]
    )


def test_rerun_of_earlier_hour_ignores_records_landed_later(spark, tmp_path):
    lake = JsonLake(spark, str(tmp_path / "lake"))
    summaries = []
    for arrival_ts, text in (
        (T0, payload(VIEW, session_id=ABSENT)),
        (at(hours=3), payload(VIEW)),
    ):
        backfill(
            frame(
                spark, "topic_messages", [message("page.views", 0, arrival_ts, text)]
            ),
            lake.root,
        )
        summaries += check_lake(lake, [T0], str(tmp_path / "results"))
    assert summaries[0] == summaries[1] and summaries[0]["failed"] == 2


def test_top_unexpected_values_break_ties_numerically(spark):
    suite = Suite(
        "s",
        "orders_placed",
        (
            Expectation(
                "expect_column_values_to_be_between",
                {"column": "price", "max_value": 1},
            ),
        ),
    )
    orders = frame(
        spark,
        "orders_placed",
        [make_order(price=price) for price in (10.0, 9.0, 100.0, 100.0, 1.0, None)],
    )
    actual = quality.get_top_unexpected_values(orders, suite, top=2).select(
        "value_rank", "bad_number", "occurrences"
    )
    assert_same_rows(actual, [(1, 100.0, 2), (2, 9.0, 1)])


def test_quarantine_rerun_overwrites_date_partitions_even_when_output_is_empty(
    spark, tmp_path
):
    def run_quarantine(*rows):
        paths = str(tmp_path / "clean"), str(tmp_path / "faulty")
        return quarantine(
            frame(spark, "orders_placed", rows), SUITES["orders_placed"], *paths
        )

    run_quarantine(
        make_order(order_id="bad", price=None),
        make_order(at(days=1), order_id=None, event_type="x", quantity=0),
        make_order(),
    )
    valid_df, quarantined_df = run_quarantine(make_order(order_id="mended"))
    assert_same_rows(valid_df.select("order_id", "landed_hour"), [("mended", T0)])
    assert_same_rows(
        quarantined_df.select("land_date", "reasons"),
        [(date(2026, 6, 11), "event_type,order_id,quantity")],
    )


def test_inventory_handles_object_key_edge_cases(spark, tmp_path):
    prefix = "t/year=2026/month=6/day=1/hour=0"
    keys = [
        f"{prefix}/{name}"
        for name in (
            "a.json",
            "b.json",
            ".json",
            "a/.json",
            "a/b.json",
            "a.JSON",
            "a.json\n",
            "\n.json",
        )
    ]
    keys += [
        f"old/{prefix}/{prefix}/a.json",
        f"{prefix}.json",
        prefix[1:] + "/a.json",
        "a.json",
        ".json",
        "",
    ]
    data_dir = write_tables(
        tmp_path, lake_objects=[(key, size, T0) for size, key in enumerate(keys)]
    )
    actual = profiling.build_inventory(read_table(spark, data_dir, "lake_objects"))
    assert_same_rows(actual, run_sql(data_dir, landing_sql.LAKE_INVENTORY)[1])


def test_field_profiling_handles_unusual_keys_and_empty_objects(spark, tmp_path):
    payloads = [
        '{"error":null,"Error":1,"":[],"a.b":{"nested":1}}',
        '{"error":"1","Error":true}',
        "[{}]",
        None,
    ]
    messages = [message("orders.dlq", 0, T0, text) for text in payloads]
    messages += [
        message("page.views", 0, T0, "{}"),
        message("orders.placed", 0, T0, "7"),
    ]
    data_dir = write_tables(tmp_path, topic_messages=messages)
    actual = profiling.profile_fields_by_day(
        read_table(spark, data_dir, "topic_messages")
    )
    assert_same_rows(actual, run_sql(data_dir, landing_sql.LANDED_SCHEMA_BY_DAY)[1])


def test_dead_letter_causes_require_full_line_match(spark, tmp_path):
    errors = [
        None,
        "",
        "a: x [code=b]\na: y [code=b]\nc:  [code=d]",
        "a: x [code=z] [code=b]",
        "a: x\ry  [code=b]",
    ]
    errors += [
        "a: x [code=b]\r",
        " a: x [code=b]",
        "é: x [code=b]",
        "a: [code=b]",
        "a: x\n [code=b]",
    ]
    data_dir = write_tables(
        tmp_path,
        dlq=[make_order(error_text=text) for text in errors]
        + [make_order(event_type=None)],
    )
    actual = profiling.count_dead_letter_causes(read_table(spark, data_dir, "dlq"))
    assert_same_rows(actual, run_sql(data_dir, quality_sql.DLQ_ERROR_BREAKDOWN)[1])


def test_column_profiling_handles_empty_table(spark):
    assert_same_rows(
        profiling.profile_columns({"dlq": frame(spark, "dlq", [])}),
        [
            ("dlq", name, 0, 0, 0, 0, None, None, None)
            for name in ("event_type", "error_text")
        ],
    )


def test_schema_includes_column_present_only_in_last_record(spark, tmp_path):
    partition_dir = tmp_path / "page.views/year=2026/month=06/day=10/hour=12"
    partition_dir.mkdir(parents=True)
    lines = [payload(VIEW, session_id=ABSENT)] * 500 + [payload(VIEW, session_id=None)]
    (partition_dir / "lines.json").write_text("\n".join(lines))
    columns = JsonLake(spark, str(tmp_path)).as_stored("page_views", T0.date()).columns
    assert "session_id" in columns and "event_ts" not in columns


def test_landing_gaps_ignore_empty_files_and_invalid_partition_paths(spark):
    files = [
        ("page.views", "06", "30", "22", 9),
        ("page.views", "06", "30", "23", 0),
        ("page.views", "7", "01", "00", 9),
        ("page.views", "06", "31", "00", 9),
        ("page.views", "07", "01", "01", 9),
        ("page.views", "07", "01", "02", 9),
        ("orders.dlq", "07", "01", "00", 9),
        *(("old/page.views", "07", "01", hour, 9) for hour in ("00", "09")),
    ]
    objects = [
        ("{}/year=2026/month={}/day={}/hour={}/a.json".format(*file), file[-1], T0)
        for file in files
    ]
    gaps = profiling.find_landing_gaps(frame(spark, "lake_objects", objects))
    assert gaps.collect() == [
        ("page.views", datetime(2026, 6, 30, 23), datetime(2026, 7, 1, 1), 2)
    ]
