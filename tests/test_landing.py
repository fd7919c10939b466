"""Tests for publishing, landing, the catalog and the end-to-end flow. Malformed records are synthetic."""

import json
import os
import uuid
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Observation

from shoplake.events import ORDER_PLACED
from shoplake.jobs.exports import export_sql
from shoplake.jobs.flow import run_flow
from shoplake.operators.lag import get_end_offsets
from shoplake.operators.profiling import build_inventory
from shoplake.plans import landing_sql, monitoring
from shoplake.plans.landing import stream_flow_counters
from shoplake.plans.reports import HOURLY_ACTIVITY_REPORT
from shoplake.session import using_settings
from shoplake.sources.broker import FileBroker, from_kafka_records, to_kafka_records
from shoplake.sources.catalog import CatalogLake, trial_lake
from shoplake.sources.lake import JsonLake, ParquetLake
from shoplake.sources.storage import StoragePath
from shoplake.sources.tables import BATCH_BYTES_SETTING, read_table, stream_files
from shoplake.streaming.drill import run_recovery_drill
from shoplake.streaming.job import start_query
from shoplake.streaming.landing import Landing, backfill
from shoplake.streaming.progress import LandingProgress, OffsetLog
from shoplake.streaming.publishing import PublishedCounts, PublishingJob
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
    message,
    make_order,
    payload,
    physical_plan,
    run_sql,
    write_tables,
)

NOON_PARTITION = "year=2026/month=06/day=10/hour=12"


def list_landed_files(root):
    return sorted(file for file in root.glob("[!_]*/**/*") if file.is_file())


def read_landed_lines(root):
    """Read the landed files without Spark and count each (partition directory, line) pair."""
    return Counter(
        (str(file.parent.relative_to(root)), line)
        for file in list_landed_files(root)
        for line in file.read_bytes().decode().split("\n")[:-1]
    )


@pytest.fixture
def land(spark, tmp_path):
    def run_landing_job(*messages, **job_options):
        if messages:
            write_stream_file(tmp_path / "topics", "topic_messages", messages)
        job = Landing(
            spark, str(tmp_path / "lake"), str(tmp_path / "state"), **job_options
        )
        job.drain(FileBroker(str(tmp_path / "topics")).subscribe(spark))
        return read_landed_lines(tmp_path / "lake")

    return run_landing_job


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogLake(spark, str(tmp_path / "shop's lake"), f"shop_{uuid.uuid4().hex}")


def test_published_counts_accumulate_across_batches_and_restarts(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    broker = FileBroker(str(tmp_path / "topics"))

    def publish(*events):
        for event in events:
            write_stream_file(source_dir, "raw_events", [event])
        with using_settings(
            spark,
            {BATCH_BYTES_SETTING: 1, "spark.sql.streaming.numRecentProgressUpdates": 1},
        ):
            PublishingJob(spark, broker, str(tmp_path / "state")).drain(
                stream_files(spark, str(source_dir), "raw_events")
            )
        return PublishedCounts(spark, str(tmp_path / "state")).read()

    expected = [
        ("orders.placed", "order_placed", 1, 0),
        ("orders.dlq", "page_view", 0, 1),
        ("orders.dlq", None, 0, 1),
    ]
    events = [
        (1, "order_placed", T0, payload(ORDER)),
        (2, "page_view", T0, "{"),
        (3, None, T0, None),
    ]
    assert_same_rows(publish(*events), expected)
    assert_same_rows(
        publish((4, "page_view", T0, payload(VIEW))),
        [*expected, ("page.views", "page_view", 1, 0)],
    )
    assert len(list(tmp_path.glob("state/checkpoint/commits/[0-9]"))) == 4
    assert_same_rows(
        broker.published(spark).select("msg_offset", "topic"),
        [(1, "orders.placed"), (2, "orders.dlq"), (3, "orders.dlq"), (4, "page.views")],
    )


def test_publish_retry_after_failed_file_move_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    broker = FileBroker(str(tmp_path / "topics"))
    original_move = StoragePath.move_to
    write_stream_file(
        tmp_path / "inbox",
        "raw_events",
        [(n, "page_view", T0, payload(VIEW)) for n in range(3)],
    )

    def publish():
        raw_df = stream_files(spark, str(tmp_path / "inbox"), "raw_events")
        return PublishingJob(spark, broker, str(tmp_path / "state")).drain(raw_df)

    def move_and_fail(self, target):
        original_move(self, target)
        if target.name.endswith(".parquet"):
            raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(StoragePath, "move_to", move_and_fail)
        publish()
    assert publish().counts.read().collect() == [("page.views", "page_view", 3, 0)]
    assert_same_rows(broker.published(spark).select("msg_offset"), [(0,), (1,), (2,)])


def test_messages_round_trip_through_kafka_records(spark):
    records_df = to_kafka_records(
        frame(
            spark,
            "intake_id bigint, topic string, payload string",
            [(7, "page.views", "é")],
        )
    )
    assert records_df.collect() == [("page.views", "é".encode(), [("intake_id", b"7")])]
    consumed_df = records_df.selectExpr(
        "*",
        "3 AS partition",
        "9L AS offset",
        "TIMESTAMP '2026-06-10 12:00:00Z' AS timestamp",
    )
    assert from_kafka_records(consumed_df).drop("consumed_at").collect() == [
        ("page.views", 3, 9, T0, "é")
    ]


def test_landing_preserves_payloads_and_partitions_by_arrival_hour(land):
    payloads = ["", "  padded\t", '{"cut', "顧客 😀 \x00", "same", "same"]
    late_payload = payload(ORDER, timestamp="2026-06-10T23:59:59")
    lines = land(
        *(
            message("page.views", offset, T0, text)
            for offset, text in enumerate(payloads)
        ),
        message("orders.placed", 0, at(hours=12, seconds=5), late_payload),
        message("orders.dlq", 0, T0, None),
        message("../elsewhere", 0, T0),
    )
    next_day_entry = ("orders.placed/year=2026/month=06/day=11/hour=00", late_payload)
    assert lines == Counter(
        [*((f"page.views/{NOON_PARTITION}", text) for text in payloads), next_day_entry]
    )


def test_batch_size_caps_records_per_file_and_empty_runs_write_no_files(land, tmp_path):
    land(*(message("page.views", offset, T0) for offset in range(1200)))
    files = list_landed_files(tmp_path / "lake")
    assert sorted(len(file.read_text().splitlines()) for file in files) == [
        200,
        500,
        500,
    ]
    land()
    land(message("page.views", 1200, T0, None))
    assert list_landed_files(tmp_path / "lake") == files
    assert [child.name for child in (tmp_path / "lake").iterdir()] == ["page.views"]


@pytest.mark.parametrize("moves_before_failure", [0, 1, 3])
def test_landing_writes_exactly_once_after_failed_file_move(
    spark, land, monkeypatch, tmp_path, moves_before_failure
):
    land(message("page.views", 0, T0, "0"))
    original_move = StoragePath.move_to
    remaining_moves = iter(range(moves_before_failure))

    def move_or_fail(self, target):
        if next(remaining_moves, None) is None:
            raise OSError("storage is away")
        original_move(self, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(StoragePath, "move_to", move_or_fail)
        land(
            *(
                message("page.views", hour, at(hours=hour), str(hour))
                for hour in range(1, 6)
            )
        )
    assert set(read_landed_lines(tmp_path / "lake").values()) == {1}
    assert sorted(line for _, line in land().elements()) == list("012345")
    assert LandingProgress(spark, str(tmp_path / "state")).read().collect() == [
        ("page.views", 6, 2)
    ]


def test_hot_partition_is_written_and_moved_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    moved_on_driver = []
    original_move = StoragePath.move_to
    lake_dir = tmp_path / "a busy lake"

    def spy_move(self, target):
        moved_on_driver.append(target.name)
        original_move(self, target)

    monkeypatch.setattr(StoragePath, "move_to", spy_move)
    write_stream_file(
        tmp_path / "topics",
        "topic_messages",
        (message("page.views", n, T0, str(n)) for n in range(600)),
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        job = Landing(spark, str(lake_dir), str(tmp_path / "state"), batch_size=2)
        job.drain(FileBroker(str(tmp_path / "topics")).subscribe(spark))
    assert read_landed_lines(lake_dir) == Counter(
        (f"page.views/{NOON_PARTITION}", str(n)) for n in range(600)
    )
    assert len({file.name.split("-")[1] for file in list_landed_files(lake_dir)}) > 3
    assert not [name for name in moved_on_driver if name.startswith("part-")]


def test_leading_byte_order_marks_are_preserved_across_file_boundaries(
    spark, land, tmp_path
):
    payloads = [
        "\ufeff" * bom_count + text
        for bom_count in (0, 1, 1, 2, 2)
        for text in (payload(VIEW), "")
    ]
    lines = land(
        *(message("page.views", n, T0, text) for n, text in enumerate(payloads)),
        batch_size=3,
    )
    assert lines == Counter((f"page.views/{NOON_PARTITION}", text) for text in payloads)
    catalog = CatalogLake(spark, str(tmp_path / "lake"), f"shop_{uuid.uuid4().hex}")
    catalog.register()
    assert_same_rows(catalog.all_lines().select("payload"), zip(payloads))
    assert (
        catalog.table("page_views").count()
        == JsonLake(spark, catalog.root).table("page_views").count()
        == 1
    )


def test_lag_queries_use_offsets_recorded_by_landing_job(spark, land, tmp_path):
    messages = [
        message("page.views", 4, T0, None),
        message("page.views", 2, T0),
        message("page.views", 2004, T0),
    ]
    messages.append(message("orders.dlq", 0, T0))
    offsets = OffsetLog(
        spark,
        str(tmp_path),
        "writer",
        lambda: get_end_offsets(frame(spark, "topic_messages", messages)),
    )
    for consumed_message in messages[:2]:
        land(consumed_message, offsets=offsets)
    assert_same_rows(
        offsets.lag(),
        [
            ("writer", "page.views", 0, 2005, 5, 2000, "yellow"),
            ("writer", "orders.dlq", 0, 1, None, None, None),
        ],
    )
    lag_history_df = (
        monitoring.consumer_lag(spark, str(tmp_path)).drop("eval_ts").distinct()
    )
    assert lag_history_df.collect() == [("writer", "page.views", 0, 2000, "yellow")]
    assert read_table(spark, str(tmp_path), "committed_offsets").count() == 4


def test_streaming_flow_counters_match_reference_sql(spark, data):
    totals_df = stream_flow_counters(spark, data)
    assert_same_rows(
        totals_df.drop("topic_batches"),
        run_sql(data, landing_sql.FLOW_COUNTERS_WITHOUT_BATCHES)[1],
    )
    assert {row.topic_batches for row in totals_df.collect()} == {2}


def test_write_log_has_one_row_per_topic_and_batch(spark, land, tmp_path):
    log_path = str(tmp_path / "write_log.parquet")
    land(
        message("page.views", 0, T0),
        message("page.views", 1, at(days=1)),
        message("orders.dlq", 0, T0),
        write_log=log_path,
    )
    land(
        message("page.views", 2, T0),
        message("orders.placed", 0, T0, None),
        write_log=log_path,
    )
    log_df = (
        read_table(spark, str(tmp_path), "write_log")
        .dropna()
        .filter("write_seconds > 0")
    )
    assert_same_rows(
        log_df.groupBy("topic").count(), [("page.views", 2), ("orders.dlq", 1)]
    )


def test_stream_can_be_created_on_empty_lake(spark, land, tmp_path):
    lake = JsonLake(spark, str(tmp_path / "lake"))
    writer = lake.stream("page_views").writeStream.option(
        "path", str(tmp_path / "copy")
    )
    land(message("page.views", 0, T0, payload(VIEW)), message("page.views", 1, T0, "{"))
    start_query(writer, str(tmp_path / "copying"), None).awaitTermination()
    (landed_row,) = lake.table("page_views").collect()
    assert spark.read.parquet(str(tmp_path / "copy")).collect() == [landed_row]


def test_stop_flushes_pending_messages(spark, tmp_path):
    job = Landing(spark, str(tmp_path / "lake"), str(tmp_path / "state"))
    stream_df = FileBroker(str(tmp_path / "topics")).subscribe(spark)
    write_stream_file(
        tmp_path / "topics", "topic_messages", [message("page.views", 0, T0, "first")]
    )
    query = job.start(stream_df, flush_seconds=3600)
    write_stream_file(
        tmp_path / "topics", "topic_messages", [message("page.views", 1, T0, "last")]
    )
    job.stop(query, stream_df)
    assert sorted(
        line for _, line in read_landed_lines(tmp_path / "lake").elements()
    ) == ["first", "last"]


def test_recovery_drill_retries_only_failed_batch(spark, tmp_path, monkeypatch):
    applied_batch_ids = []
    original_apply = Landing.apply

    def spy_apply(self, df, batch):
        applied_batch_ids.append(batch.number)
        original_apply(self, df, batch)

    monkeypatch.setattr(Landing, "apply", spy_apply)
    messages_df = frame(
        spark,
        "topic_messages",
        [message("page.views", n, T0, str(n)) for n in range(9)],
    ).coalesce(1)
    root = run_recovery_drill(messages_df, str(tmp_path))
    assert applied_batch_ids == [0, 1, 1, 2]
    assert_same_rows(
        JsonLake(spark, root).all_lines().select("payload"),
        [(str(n),) for n in range(9)],
    )


def test_type_mismatch_does_not_affect_other_fields(spark, tmp_path):
    cases = {
        payload(ORDER, customer_id=4711, price=3): ("4711", 2, 3.0),
        payload(ORDER, customer_id={"b": 1, "a": [True]}, quantity=2.0, price="12.5"): (
            '{"b":1,"a":[true]}',
            None,
            None,
        ),
        payload(ORDER, customer_id=None, quantity=2**31, price="NaN"): (
            None,
            None,
            None,
        ),
        payload(ORDER, customer_id=ABSENT, CUSTOMER_ID="x", quantity="2"): (
            None,
            None,
            12.5,
        ),
    }
    malformed = ["", "7", f"[{payload(ORDER)}]", payload(ORDER)[:-1]]
    lake = JsonLake(spark, str(tmp_path))
    backfill(
        frame(
            spark,
            "topic_messages",
            [message("orders.placed", 0, T0, t) for t in [*cases, *malformed]],
        ),
        lake.root,
    )
    assert_same_rows(
        lake.table("orders_placed").select(
            "category", "land_month", "customer_id", "quantity", "price"
        ),
        [("home", "06", *values) for values in cases.values()],
    )
    assert lake.typed_lines(ORDER_PLACED).filter("NOT readable").count() == len(
        malformed
    )
    observation = Observation()
    assert lake.events(observation).count() == len(cases)
    assert observation.get == {"unreadable_lines": len(malformed)}
    assert lake.table("page_views").isEmpty()


def test_inventory_summarizes_landed_files(spark, land, tmp_path):
    land(*(message("page.views", n, T0, "abc") for n in range(3)), batch_size=2)
    inventory_df = build_inventory(JsonLake(spark, str(tmp_path / "lake")).objects())
    assert_same_rows(
        inventory_df.drop("last_modified"),
        [("page.views", "2026", "06", "10", "12", 2, 0, 12)],
    )


def test_new_partitions_are_visible_only_after_refresh(spark, catalog):
    def backfill_messages(*messages):
        backfill(frame(spark, "topic_messages", messages), catalog.root)

    backfill_messages(
        message("orders.placed", 0, T0, payload(ORDER)),
        message("orders.dlq", 0, T0, '{"event_type":"cut'),
    )
    catalog.register()
    backfill_messages(
        message("orders.placed", 1, at(hours=1), payload(ORDER, quantity="two"))
    )
    assert catalog.table("orders_placed").count() == 1
    expected = [
        ("orders_placed", 12, 2, 2),
        ("orders_shipped", 10, 0, 0),
        ("page_views", 11, 0, 0),
        ("dlq", 6, 1, 0),
    ]
    for sync_catalog in (catalog.refresh, catalog.register):
        sync_catalog()
        assert_same_rows(catalog.table_status(), expected)
    result_df = spark.sql(
        f"SELECT month, quantity, price FROM {catalog.database}.orders_placed WHERE hour = '13'"
    )
    assert result_df.collect() == [("06", None, 12.5)]


def test_catalog_tables_include_only_single_valid_json_objects(spark, catalog):
    valid_json = payload(ORDER, price="12.5", customer_id=7)
    lines = [
        valid_json,
        f"[{valid_json},{valid_json}]",
        f"{valid_json} junk",
        valid_json * 2,
        valid_json[:-1],
        f"{valid_json}\r{valid_json}",
    ]
    backfill(
        frame(
            spark,
            "topic_messages",
            [message("orders.placed", 0, T0, line) for line in lines],
        ),
        catalog.root,
    )
    catalog.register()
    assert (
        catalog.table_status()
        .filter("table_name = 'orders_placed'")
        .first()
        .tagged_rows
        == 1
    )
    assert (
        catalog.table("orders_placed").collect()
        == JsonLake(spark, catalog.root).table("orders_placed").collect()
    )
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(
            spark.table(f"{catalog.database}.orders_placed").filter("hour = '12'")
        )
    assert (
        "PartitionFilters: [isnotnull(hour), (hour = 12)]" in plan
        and plan.count("from_json(") == 1
    )


def test_same_sql_runs_on_all_lake_implementations(spark, tmp_path):
    with trial_lake(spark) as catalog:
        backfill(
            frame(
                spark,
                "topic_messages",
                [message("orders.placed", 0, T0, payload(ORDER))],
            ),
            catalog.root,
        )
        catalog.register()
        parquet_lake = ParquetLake(
            spark, write_tables(tmp_path / "tables", orders_placed=[make_order()])
        )
        for lake in (
            CatalogLake.registered(spark, catalog.database),
            JsonLake(spark, catalog.root),
            parquet_lake,
        ):
            report = export_sql(
                lake, "activity", HOURLY_ACTIVITY_REPORT, str(tmp_path), T0.date()
            )
            assert report.read().collect() == [(T0, 1, 0, 0, 0, 25.0)]
    assert not StoragePath(spark, catalog.root).exists()


def test_relative_lake_path_resolves_against_working_directory(spark, tmp_path):
    root = os.path.relpath(tmp_path)
    backfill(
        frame(spark, "topic_messages", [message("page.views", 0, T0, payload(VIEW))]),
        root,
    )
    catalog = CatalogLake(spark, root, f"shop_{uuid.uuid4().hex}")
    catalog.register()
    assert catalog.table("page_views").count() == 1


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError):
        CatalogLake(spark, "unused", "shop` CASCADE")


def test_flow_exports_despite_failed_suites_and_lands_no_duplicates(
    spark, catalog, tmp_path
):
    def run_once():
        raw_df = stream_files(spark, str(tmp_path / "inbox"), "raw_events")
        return run_flow(raw_df, catalog, str(tmp_path / "flow"), date(2026, 6, 11))

    events = [
        (1, "order_placed", T0, payload(ORDER, price=200_000)),
        (2, "order_placed", T0, payload(ORDER, timestamp=datetime(2026, 6, 9, 23))),
        (3, "order_placed", T0, payload(ORDER, quantity=0)),
        (4, "order_shipped", T0, payload(SHIPMENT)),
    ]
    write_stream_file(tmp_path / "inbox", "raw_events", events)
    run_once()
    report = run_once()
    assert report.path.endswith("/exports/order_volume_daily/20260611.csv")
    assert report.read().collect() == [
        ("2026-06-10", "home", 1, 400_000, 200_000),
        ("2026-06-09", "home", 1, 25, 12.5),
    ]
    assert catalog.all_lines().count() == 4 and catalog.table("dlq").count() == 1
    summaries = [
        json.loads(file.read_text())
        for file in (tmp_path / "flow/quality").glob("*/*.json")
    ]
    assert {item["suite"]: item["success"] for item in summaries} == {
        "orders_placed": False,
        "orders_shipped": True,
    }


def test_flow_validates_only_days_with_new_data_and_retries_after_failure(
    spark, catalog, tmp_path, monkeypatch
):
    checked_days = []

    def fake_check_lake(lake, run_times, results):
        checked_days.append([run_time.day for run_time in run_times])
        if len(checked_days) == 2:
            raise OSError("storage is away")

    def run_for_days(*days):
        write_stream_file(
            tmp_path / "inbox",
            "raw_events",
            [(day, "page_view", at(days=day), payload(VIEW)) for day in days],
        )
        run_flow(
            stream_files(spark, str(tmp_path / "inbox"), "raw_events"),
            catalog,
            str(tmp_path / "flow"),
            T0.date(),
        )

    monkeypatch.setattr("shoplake.jobs.flow.check_lake", fake_check_lake)
    run_for_days(0, 1)
    with pytest.raises(OSError):
        run_for_days(1)
    run_for_days(2)
    assert checked_days == [[10, 11], [11], [11, 12]]
