"""Tests for validation, defaults, message serialization and dead letters. The invalid payloads are synthetic."""

import json
import uuid

import pytest
from pyspark.sql.functions import length, upper

from shoplake.events import (
    CARRIERS,
    CATEGORIES,
    DEVICES,
    ORDER_PLACED,
    PAGE_VIEW,
    Check,
    Normalizer,
)
from shoplake.jobs.dead_letters import DeadLetterTable
from shoplake.operators.messages import dead_letters, route_events, serialize
from shoplake.operators.profiling import count_dead_letter_causes
from shoplake.operators.validation import get_valid_events, apply_rules, validate
from shoplake.plans import intake, intake_sql
from shoplake.sources.broker import FileBroker
from shoplake.sources.tables import stream_files
from tests.helpers import (
    ABSENT,
    ORDER,
    SHIPMENT,
    T0,
    VIEW,
    assert_same_rows,
    at,
    write_stream_file,
    frame,
    payload,
    physical_plan,
    run_sql,
    view,
)


def raw_events(spark, events):
    return frame(
        spark,
        "raw_events",
        [(index, kind, T0, text) for index, (kind, text) in enumerate(events)],
    )


ORDER_CASES = [
    *(({"category": category}, "") for category in CATEGORIES),
    *(({"quantity": quantity}, "") for quantity in (1, 100, "2", 2.0, "2.0", "1e1")),
    *(({"quantity": quantity}, "quantity:range") for quantity in (0, 101, -1, 10**30)),
    *(
        ({"quantity": quantity}, "quantity:type")
        for quantity in (2.5, "1.5", "two", "", " 2", True, [1])
    ),
    *(({"price": price}, "") for price in (0.004, 3, "19.99", 1e300)),
    *(({"price": price}, "price:range") for price in (0, -5.0, "-1")),
    *(
        ({"price": price}, "price:type")
        for price in ("NaN", "1e999", "12,50", {"amount": 5}, 10**400)
    ),
    *(
        ({"category": category}, "category:enum")
        for category in ("garden", "Home", " home", "", 3, ["home"])
    ),
    (
        {
            "event_type": ABSENT,
            "order_id": ABSENT,
            "customer_id": "",
            "note": {"price": -1},
        },
        "",
    ),
    ({"event_type": "page_view"}, "event_type:enum"),
    (
        {"event_type": None, "order_id": None, "timestamp": None},
        "event_type:null,order_id:null,timestamp:null",
    ),
    ({"customer_id": ABSENT, "Customer_Id": "cust_2"}, "customer_id:missing"),
    ({"customer_id": 4711, "product_id": False}, "customer_id:type,product_id:type"),
    (
        {"timestamp": "2026-06-31T10:15:00", "price": ABSENT},
        "price:missing,timestamp:type",
    ),
]
SHIPMENT_CASES = [
    *(({"carrier": carrier}, "") for carrier in CARRIERS),
    ({"carrier": "ups"}, "carrier:enum"),
    ({"order_id": ABSENT}, "order_id:missing"),
    ({"tracking_number": ""}, ""),
    ({"estimated_delivery": at(microseconds=1)}, ""),
    ({"estimated_delivery": T0}, "estimated_delivery:past"),
    ({"estimated_delivery": at(days=-1)}, "estimated_delivery:past"),
    ({"estimated_delivery": "2026-06-10T13:00:00+02:00"}, "estimated_delivery:past"),
    ({"estimated_delivery": "2026-06-10T11:00:00-02:00"}, ""),
    ({"estimated_delivery": "tomorrow"}, "estimated_delivery:type"),
]
VIEW_CASES = [
    *(({"device_type": device}, "") for device in DEVICES),
    ({"device_type": "fridge"}, "device_type:enum"),
    ({"page_url": "/basket", "quantity": "ignored"}, ""),
    ({"session_id": None, "page_url": ABSENT}, "session_id:null,page_url:missing"),
]


@pytest.mark.parametrize(
    "event, cases",
    [(ORDER, ORDER_CASES), (SHIPMENT, SHIPMENT_CASES), (VIEW, VIEW_CASES)],
)
def test_validation_reports_each_field_error(spark, event, cases):
    expected = [(payload(event, **overrides), errors) for overrides, errors in cases]
    validated_df = validate(
        raw_events(spark, [(event["event_type"], text) for text, _ in expected])
    )
    assert_same_rows(validated_df.select("payload", "errors"), expected)


def test_valid_orders_are_cast_and_filled_with_defaults(spark):
    payloads = [
        payload(
            ORDER, quantity="3", price=2.675, timestamp="2026-06-10T02:00:00+05:30"
        ),
        *[payload(ORDER, event_type=ABSENT, order_id=ABSENT, price=9.999)] * 2,
        payload(ORDER, price=0.004),
    ]
    tz_order, defaulted, duplicate, sub_cent = get_valid_events(
        raw_events(spark, [("order_placed", text) for text in payloads]), ORDER_PLACED
    ).collect()
    assert (
        tz_order.order_id,
        tz_order.quantity,
        tz_order.price,
        tz_order.timestamp,
    ) == ("o1", 3, 2.67, at(hours=-15.5))
    assert (defaulted.event_type, defaulted.price, defaulted.timestamp) == (
        "order_placed",
        10.0,
        T0,
    )
    assert uuid.UUID(defaulted.order_id) != uuid.UUID(duplicate.order_id)
    assert sub_cent.price == 0


def test_custom_rules_run_in_order_and_report_first_failure(spark):
    rules = {
        "code": (
            Normalizer(upper),
            Check(lambda c: c.startswith("A"), "prefix"),
            Check(lambda c: length(c) == 2),
        ),
        "size": (Check(lambda size: size > 0),),
    }
    events_df = frame(
        spark, "code string, size int", [("ab", 1), ("xyz", 1), ("abc", None)]
    )
    assert_same_rows(
        apply_rules(events_df, rules),
        [
            ("AB", 1, "", True),
            ("XYZ", 1, "code:prefix", False),
            ("ABC", None, "code:custom,size:custom", False),
        ],
    )


def test_messages_contain_only_schema_fields_in_wire_order(spark):
    reordered_payload = payload(dict(reversed(ORDER.items())), note="x", quantity="2")
    events = [
        ("order_placed", reordered_payload),
        ("order_shipped", payload(SHIPMENT)),
        (None, payload(VIEW)),
    ]
    placed, shipped, dead_letter = route_events(
        validate(raw_events(spark, events))
    ).collect()
    assert [placed.topic, shipped.topic, dead_letter.topic] == [
        "orders.placed",
        "orders.shipped",
        "orders.dlq",
    ]
    assert list(json.loads(placed.payload).items()) == [
        *ORDER.items(),
        ("timestamp", T0.isoformat()),
    ]
    assert list(json.loads(shipped.payload).items()) == [
        *SHIPMENT.items(),
        ("timestamp", T0.isoformat()),
    ]
    assert list(json.loads(dead_letter.payload)) == ["event_type", "error"]


def test_routing_parses_each_payload_once_and_never_shuffles(spark, tiny_data):
    validated_df = validate(spark.read.parquet(f"{tiny_data}/raw_events.parquet"))
    for result_df in (route_events(validated_df), dead_letters(validated_df)):
        plan_json = result_df._jdf.queryExecution().optimizedPlan().toJSON()
        assert plan_json.count("JsonToStructs") == 1
        assert "Exchange" not in physical_plan(result_df)


def test_dead_letters_preserve_payload_and_can_be_counted_by_cause(spark):
    events = [
        ("order_placed", payload(ORDER)),
        ("order_placed", payload(ORDER, category="garden", quantity=0)),
        ("order_placed", '{"cut'),
        ("order_returned", None),
    ]
    dead_letters_df = dead_letters(validate(raw_events(spark, events)))
    assert_same_rows(
        dead_letters_df.select("event_type", "payload", "bad_fields"),
        [
            (*event, fields)
            for event, fields in zip(
                events[1:], ["category,quantity", "payload", "kind"]
            )
        ],
    )
    landed_df = dead_letters_df.selectExpr(
        "*", "'2026' AS land_year", "'06' AS land_month", "'10' AS land_day"
    )
    assert_same_rows(
        count_dead_letter_causes(landed_df).select("field_name", "error_code"),
        [
            ("category", "enum"),
            ("quantity", "range"),
            ("payload", "malformed"),
            ("kind", "unknown"),
        ],
    )


def test_pathological_payloads_go_to_dlq_without_failing_job(spark):
    payloads = [
        '{"price":' + "[" * 100_000,
        '{"price":' + "[" * 900 + "]" * 900 + "}",
        '{"price":' + "9" * 5000 + "}",
        '{"price":1e999999999999,"quantity":-1e-999999999999}',
        '{"price":{"twice":1,"twice":2}}',
        '{"customer_id":"\\ud800","category":"\\u0000"}',
        '{"customer_id":"' + "x" * 21_000_000 + '"}',
        "\x00\x00\x00{",
        "\N{ZERO WIDTH NO-BREAK SPACE}" + payload(ORDER),
    ]
    routed_rows = route_events(
        validate(raw_events(spark, [("order_placed", text) for text in payloads]))
    ).collect()
    assert [row.topic for row in routed_rows] == ["orders.dlq"] * len(payloads)


def test_serialized_rows_escape_only_what_json_requires(spark):
    rows = [
        view(at(microseconds=500), page_url='/é/😀"\\\n\t\x7f ', session_id=None),
        view(event_ts="junk"),
    ]
    expected = [
        {
            **VIEW,
            "page_url": rows[0]["page_url"],
            "session_id": None,
            "timestamp": "2026-06-10T12:00:00.000500",
        },
        {**VIEW, "timestamp": None},
    ]
    assert_same_rows(
        serialize(frame(spark, "page_views", rows), PAGE_VIEW),
        [
            ("page.views", json.dumps(event, ensure_ascii=False, separators=(",", ":")))
            for event in expected
        ],
    )


def test_replay_publishes_each_repaired_event_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    broker = FileBroker(str(tmp_path / "topics"))

    def collect_and_replay():
        table = DeadLetterTable(spark, str(tmp_path / "letters"))
        table.collect_rejects(stream_files(spark, str(input_dir), "raw_events"))
        table.replay(broker)
        return table

    initial_events = [
        (1, "order_shipped", T0, payload(SHIPMENT)),
        (2, "order_shipped", T0, payload(SHIPMENT, carrier=" fedex ")),
        (3, "order_placed", T0, payload(ORDER, category="boo\N{KELVIN SIGN}s")),
        (4, "order_placed", T0, payload(ORDER, category="HOME", price=0)),
        (5, "page_view", T0, payload(VIEW, device_type="\tmobile")),
    ]
    write_stream_file(input_dir, "raw_events", initial_events)
    collect_and_replay()
    write_stream_file(
        input_dir,
        "raw_events",
        [(6, "PAGE_VIEW ", T0, payload(VIEW, event_type="Page_View"))],
    )
    collect_and_replay()
    table = collect_and_replay()

    shipped, viewed = broker.published(spark).orderBy("msg_offset").collect()
    assert (
        shipped.msg_offset,
        shipped.topic,
        json.loads(shipped.payload)["carrier"],
    ) == (2, "orders.shipped", "FedEx")
    assert (
        viewed.msg_offset,
        viewed.topic,
        json.loads(viewed.payload)["event_type"],
    ) == (6, "page.views", "page_view")
    assert_same_rows(
        table.beyond_repair().select("intake_id", "bad_fields"),
        [(3, "category"), (4, "price"), (5, "device_type")],
    )


def test_normalized_orders_match_sql_and_generated_ids_are_unique(spark, data):
    orders_df = intake.normalize_accepted_orders(spark, data)
    assert_same_rows(
        orders_df.drop("order_id"),
        run_sql(data, intake_sql.NORMALIZED_ORDERS_WITHOUT_NEW_IDS)[1],
    )
    assert orders_df.filter("sent_order_id != order_id").isEmpty()
    generated_ids = [
        uuid.UUID(row.order_id)
        for row in orders_df.filter("sent_order_id IS NULL").collect()
    ]
    assert generated_ids and len(set(generated_ids)) == len(generated_ids)


def test_published_events_match_sql(spark, data):
    published_df = intake.publish_events(spark, data)
    assert_same_rows(
        published_df.drop("message"),
        run_sql(data, intake_sql.PUBLISHED_EVENTS_WITHOUT_TEXT)[1],
    )


def test_dead_letter_records_match_sql_and_error_text_lists_bad_fields(spark, data):
    dead_letters_df = intake.dead_letter_records(spark, data)
    assert_same_rows(
        dead_letters_df.drop("error_text"),
        run_sql(data, intake_sql.DEAD_LETTERS_WITHOUT_ERROR_TEXT)[1],
    )
    assert all(
        field in row.error_text
        for row in dead_letters_df.collect()
        for field in row.bad_fields.split(",")
    )
