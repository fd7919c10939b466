"""Streaming jobs match the batch result for any micro-batch split, and across failures and restarts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from shoplake.operators import ranges, skew
from shoplake.plans import streams, streams_sql
from shoplake.session import checkpointed, using_settings
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.store import BatchTable
from shoplake.sources.tables import BATCH_BYTES_SETTING, stream_files
from shoplake.streaming import flush_points
from shoplake.streaming.flushing import WriteBatches
from shoplake.streaming.health import (
    CurrentLag,
    DeadLetterSpikes,
    EventCounters,
    WindowedHealth,
    union_offset_streams,
)
from shoplake.streaming.orders import HourlyRevenue, OrderShipmentMatch
from shoplake.streaming.redeliveries import UniqueMessages
from shoplake.streaming.visits import CustomerVisits
from tests.helpers import (
    ORDER,
    SHIPMENT,
    T0,
    assert_same_rows,
    at,
    write_stream_file,
    frame,
    message,
    payload,
    recorded_stages,
    run_sql,
    read_table_rows,
    view,
    write_tables,
)

ARRIVAL_SORT_KEYS = {
    "topic_messages": itemgetter("consumed_at"),
    "page_views": itemgetter("land_year", "land_month", "land_day", "land_hour"),
}
DELIVERY_SORT_KEY = itemgetter("consumed_at", "topic", "partition_id", "msg_offset")


@pytest.fixture
def feed(spark, tmp_path):
    """Write a batch of rows to the stream source and process it with a new job instance."""

    def run_batch(job_type, rows, table="topic_messages"):
        if rows:
            write_stream_file(tmp_path / "inbox", table, rows)
        return job_type(spark, str(tmp_path / "state")).drain(
            stream_files(spark, str(tmp_path / "inbox"), table)
        )

    return run_batch


@pytest.mark.parametrize(
    "job_type, table, sql",
    [
        (EventCounters, "topic_messages", "STREAM_EVENT_COUNTERS"),
        (WindowedHealth, "topic_messages", "STREAM_WINDOWED_HEALTH"),
        (DeadLetterSpikes, "topic_messages", "STREAM_DLQ_SPIKES"),
        (UniqueMessages, "topic_messages", "STREAM_DROP_REDELIVERIES"),
        (HourlyRevenue, "topic_messages", "STREAM_HOURLY_REVENUE"),
        (OrderShipmentMatch, "topic_messages", "STREAM_ORDER_SHIPMENT_MATCH"),
        (CustomerVisits, "page_views", "STREAM_CUSTOMER_VISITS"),
    ],
)
def test_job_matches_batch_result_despite_failure_after_each_write(
    feed, data, monkeypatch, job_type, table, sql
):
    rows = sorted(read_table_rows(data, table), key=ARRIVAL_SORT_KEYS[table])
    third = len(rows) // 3
    original_commit = BatchTable._commit
    original_append = AppendOnlyTable.add
    appended_batches = set()

    def commit_and_fail(self, rows, kept_parts, batches):
        if self.pending(batches):
            original_commit(self, rows, kept_parts, batches)
            raise OSError("lost after writing")

    def append_and_fail(self, rows, batch):
        original_append(self, rows, batch)
        if batch not in appended_batches:
            appended_batches.add(batch)
            raise OSError("lost after writing")

    feed(job_type, rows[:third], table)
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_commit", commit_and_fail)
        patch.setattr(AppendOnlyTable, "add", append_and_fail)
        with pytest.raises(StreamingQueryException, match="lost after writing"):
            feed(job_type, rows[third:-third], table)
        while True:
            try:
                feed(job_type, [], table)
                break
            except StreamingQueryException as exc:
                assert "lost after writing" in str(exc)
    job = feed(job_type, rows[-third:], table)
    assert_same_rows(job.read(), run_sql(data, getattr(streams_sql, sql))[1])


def test_current_lag_is_independent_of_arrival_order(spark, tmp_path, tiny_data):
    tables = {
        name: read_table_rows(tiny_data, name)
        for name in ("end_offsets", "committed_offsets")
    }
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    for batch_index in (0, 1):
        for name, rows in tables.items():
            write_stream_file(tmp_path / name, name, rows[batch_index::2])
        offsets_df = union_offset_streams(
            *(stream_files(spark, str(tmp_path / name), name) for name in tables)
        )
        job = CurrentLag(spark, str(tmp_path / "state")).drain(offsets_df)
    assert_same_rows(job.read(), run_sql(tiny_data, streams_sql.STREAM_CURRENT_LAG)[1])


def test_current_lag_updates_from_either_stream(spark, tmp_path):
    def run_batch(end_offsets, committed_offsets):
        streams = []
        for name, rows in (
            ("end_offsets", end_offsets),
            ("committed_offsets", committed_offsets),
        ):
            write_stream_file(tmp_path / name, name, rows)
            streams.append(stream_files(spark, str(tmp_path / name), name))
        return (
            CurrentLag(spark, str(tmp_path / "state"))
            .drain(union_offset_streams(*streams))
            .read()
            .collect()
        )

    assert run_batch([], [("g", "t", 0, T0, 900), ("idle", "t", 0, T0, None)]) == [
        ("g", "t", 0, 900, None, None, None, T0)
    ]
    assert run_batch([("t", 0, at(hours=-1), 1500)], []) == [
        ("g", "t", 0, 900, 1500, 600, "green", T0)
    ]
    rewound_commits = [
        ("g", "t", 0, at(seconds=15), 500),
        ("g", "t", 0, at(seconds=-15), 1400),
    ]
    assert run_batch([], rewound_commits) == [
        ("g", "t", 0, 500, 1500, 1000, "yellow", at(seconds=15))
    ]


def test_late_message_updates_its_windows(feed):
    feed(
        WindowedHealth,
        [message("page.views", 0, T0), message("page.views", 1, at(days=1))],
    )
    windows_df = feed(WindowedHealth, [message("orders.dlq", 0, at(seconds=-1))]).read()
    assert_same_rows(
        windows_df.filter("range_s = 60 AND day(window_end) = 10").select(
            "window_end", "valid_events", "invalid_events"
        ),
        [(at(seconds=end), int(end > 0), int(end < 60)) for end in (0, 15, 30, 45, 60)],
    )


def test_growing_dead_letter_spike_alerts_once(feed):
    def dlq_messages(count, **delta):
        return [message("orders.dlq", 0, at(**delta))] * count

    assert feed(DeadLetterSpikes, dlq_messages(2)).alerts.read().isEmpty()
    feed(DeadLetterSpikes, dlq_messages(1, minutes=1))
    job = feed(
        DeadLetterSpikes,
        dlq_messages(9, minutes=4)
        + dlq_messages(3, minutes=60)
        + dlq_messages(3, minutes=65),
    )
    assert_same_rows(job.alerts.read(), [(T0, 3, 0), (at(minutes=65), 3, 3)])
    assert_same_rows(
        job.read(),
        [
            (T0, 12, 0, True),
            (at(minutes=60), 3, 12, False),
            (at(minutes=65), 3, 3, True),
        ],
    )


def test_redeliveries_are_deduplicated_regardless_of_lateness(feed):
    offsets = [-1, 0, 63, 64, 2**40 + 63]
    originals = [message("page.views", offset, T0, None) for offset in offsets]
    feed(
        UniqueMessages, [message("page.views", 0, at(seconds=9), "second"), *originals]
    )
    new_messages = [
        message("page.views", 62, at(days=400)),
        message("page.views", 0, at(days=400), partition=1),
    ]
    job = feed(
        UniqueMessages,
        [message("page.views", offset, at(days=400)) for offset in offsets]
        + new_messages,
    )
    assert_same_rows(job.read(), originals + new_messages)


def test_hourly_window_closes_after_ten_minute_grace_period(feed):
    def order_message(offset, consumed_at, **overrides):
        return message(
            "orders.placed",
            offset,
            consumed_at,
            payload(ORDER | {"timestamp": T0}, **overrides),
        )

    invalid = [
        order_message(3, T0, price="12.5"),
        order_message(4, T0, category=3),
        order_message(5, T0, timestamp="noon"),
    ]
    invalid.append(
        message(
            "orders.placed",
            6,
            T0,
            payload(ORDER, timestamp=T0).replace("12.5", "1e999"),
        )
    )
    job = feed(
        HourlyRevenue,
        [
            order_message(1, at(minutes=70, microseconds=-1), quantity=1.5),
            order_message(2, at(minutes=70)),
            *invalid,
        ],
    )
    assert_same_rows(job.read(), [(T0, "home", 1, 18.75, 1)])
    assert_same_rows(
        job.late_orders.read().select("msg_offset", "payload"),
        [(2, payload(ORDER, timestamp=T0))],
    )


def test_order_status_updates_with_stream_time_and_late_duplicates(feed):
    def event(order_id, event_hours, arrival_hours, template=ORDER):
        topic = "orders.placed" if template is ORDER else "orders.shipped"
        return message(
            topic,
            0,
            at(hours=arrival_hours),
            payload(template, order_id=order_id, timestamp=at(hours=event_hours)),
        )

    def run_batch(*messages):
        return {
            row.order_id: (row.status, row.shipped_at)
            for row in feed(OrderShipmentMatch, messages).read().collect()
        }

    assert (
        run_batch(event("early", 12, 0, SHIPMENT), event("moved", -1, 0, SHIPMENT))
        == {}
    )
    expected = {
        "early": ("shipped", at(hours=12)),
        "moved": ("waiting", None),
        "slow": ("waiting", None),
    }
    assert (
        run_batch(
            event("early", 0, 1),
            event("moved", 0, 1),
            event("slow", 0, 12),
            event(7, 0, 1),
        )
        == expected
    )
    expected |= {"moved": ("overdue", None), "slow": ("overdue", None)}
    assert (
        run_batch(message("page.views", 0, at(hours=12, seconds=1), None)) == expected
    )
    assert run_batch(event("moved", -2, 13)) == expected | {
        "moved": ("shipped", at(hours=-1))
    }


def test_late_views_extend_and_merge_visits(feed):
    def run_batch(*views):
        visits_df = (
            feed(CustomerVisits, views, "page_views").read().orderBy("started_at")
        )
        return [tuple(row)[1:] for row in visits_df.collect()]

    prior_visit = (at(days=-1), at(days=-1), 1, 1)
    initial_views = [
        view(at(days=-1)),
        view(T0),
        view(at(minutes=60), product_id=None),
        view(T0, customer_id=None),
    ]
    assert run_batch(*initial_views) == [
        prior_visit,
        (T0, T0, 1, 1),
        (at(minutes=60), at(minutes=60), 1, 0),
    ]
    after_gap = at(minutes=90, microseconds=1)
    late_views = [
        view(at(minutes=30)),
        view(at(minutes=-30), product_id="prod_4"),
        view(after_gap),
        view(event_ts="junk"),
    ]
    assert run_batch(*late_views) == [
        prior_visit,
        (at(minutes=-30), at(minutes=60), 4, 2),
        (after_gap, after_gap, 1, 1),
    ]


def test_visits_with_skewed_customer_keys_match_sql(
    feed, tiny_data, low_crowding_threshold
):
    views = read_table_rows(tiny_data, "page_views")
    feed(CustomerVisits, views[::2], "page_views")
    visits_df = feed(CustomerVisits, views[1::2], "page_views").read()
    assert_same_rows(
        visits_df, run_sql(tiny_data, streams_sql.STREAM_CUSTOMER_VISITS)[1]
    )


def test_page_view_batch_has_bounded_scans_and_shuffles(spark, feed):
    views = [
        view(at(seconds=n), customer_id=f"c{n % 50}", product_id=f"p{n}")
        for n in range(3000)
    ]
    with recorded_stages(spark) as stages:
        feed(CustomerVisits, views, "page_views")
    # The file is scanned once. Views, products and visits are each sampled and then repartitioned.
    assert sum(stage.scanned > 0 for stage in stages) <= 7
    # One shuffle partitions the views by customer, and one sorts the products for storage.
    assert sum(stage.shuffled >= len(views) for stage in stages) == 2


@pytest.mark.parametrize("crowded_from", [4, 30_000])
def test_visits_match_sql_for_edge_case_duplicate_and_invalid_views(
    spark, feed, tmp_path, crowded_from
):
    # The edge-case IDs and the malformed timestamp are synthetic test data.
    invalid_views = [view(customer_id=None), view(event_ts=None), view(event_ts="junk")]
    null_product_views = [
        view(at(minutes=minute), customer_id="", product_id=None)
        for minute in (0, 0, 60)
    ]
    later_views = [
        view(at(minutes=minute), customer_id=customer, product_id=product)
        for minute in (-1, 29, 30, 200)
        for customer in ("", "c", "C")
        for product in (None, "", "p", "p")
    ]
    all_views = []
    with using_settings(spark, {skew.CROWDED_ROWS_SETTING: crowded_from}):
        for batch in (
            invalid_views,
            null_product_views,
            later_views,
            later_views + invalid_views,
        ):
            all_views += batch
            data_dir = write_tables(tmp_path / "data", page_views=all_views)
            visits_df = feed(CustomerVisits, batch, "page_views").read()
            assert_same_rows(
                visits_df, run_sql(data_dir, streams_sql.STREAM_CUSTOMER_VISITS)[1]
            )


def test_skewed_order_matches_earliest_on_time_shipment(feed, low_crowding_threshold):
    shipments = [
        message(
            "orders.shipped", n, T0, payload(SHIPMENT, timestamp=at(hours=2 * n + 1))
        )
        for n in range(-9, 9)
    ]
    orders = [
        message("orders.placed", 0, T0, payload(ORDER, order_id=order_id, timestamp=T0))
        for order_id in ("o1", "o2")
    ]
    status_df = feed(OrderShipmentMatch, shipments + orders).read()
    assert_same_rows(
        status_df, [("o1", T0, at(hours=1), "shipped"), ("o2", T0, None, "waiting")]
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_drop_redeliveries", "topic_messages"),
        ("stream_order_shipment_match", "topic_messages"),
        ("stream_customer_visits", "page_views"),
    ],
)
def test_backlog_of_unordered_files_is_processed_in_bounded_batches(
    spark, tmp_path, data, name, table
):
    rows = read_table_rows(data, table)
    random.Random(5).shuffle(rows)
    for file_index in range(3):
        write_stream_file(tmp_path / f"{table}.parquet", table, rows[file_index::3])
    with using_settings(spark, {BATCH_BYTES_SETTING: 1}):
        result_df = getattr(streams, name)(spark, str(tmp_path))
    assert len(result_df.inputFiles()) >= 3
    assert_same_rows(result_df, run_sql(data, getattr(streams_sql, name.upper()))[1])


def get_rows_scanned_by_stage(spark):
    """Return the number of rows read from files and caches so far in this session, keyed by stage ID."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        sc.statusStore().stageList(None, False, False, no_quantiles, None).take(150)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


def numbered_message(number):
    return message("page.views", 64 * number, at(minutes=number))


def numbered_shipment_or_order(number):
    """Build an order or shipment message. Each order falls between two shipments, forcing a read of stored ones."""
    topic, template = (
        ("orders.placed", ORDER) if number % 3 == 1 else ("orders.shipped", SHIPMENT)
    )
    return message(
        topic,
        number,
        T0,
        payload(template, order_id=str(number // 3), timestamp=at(minutes=number)),
    )


def numbered_view(number):
    return view(
        at(minutes=number), customer_id="guest" if number % 2 else f"c{number % 500}"
    )


@pytest.mark.parametrize(
    "job_type, table, numbered_row",
    [
        (UniqueMessages, "topic_messages", numbered_message),
        (OrderShipmentMatch, "topic_messages", numbered_shipment_or_order),
        (CustomerVisits, "page_views", numbered_view),
    ],
)
def test_small_batch_scan_cost_does_not_scale_with_history(
    spark, feed, job_type, table, numbered_row
):
    rows_scanned = []
    for start, end in ((0, 6000), (6030, 66_030)):
        feed(job_type, list(map(numbered_row, range(start, end))), table)
        last_stage = max(get_rows_scanned_by_stage(spark))
        feed(job_type, list(map(numbered_row, [1, *range(end, end + 30)])), table)
        rows_scanned.append(
            sum(
                count
                for stage, count in get_rows_scanned_by_stage(spark).items()
                if stage > last_stage
            )
        )
    assert 0 < rows_scanned[1] < 2 * rows_scanned[0]


def test_range_filter_has_no_false_negatives_regardless_of_range_count(
    spark, monkeypatch
):
    ranges_df = frame(
        spark,
        "low bigint, high bigint",
        [(n * n, n * n + 1) for n in range(-30, 30)] + [(-50, -48)],
    )
    ids_df = spark.range(-100, 1000)
    expected = {-50, -49, -48, *(n * n + d for n in range(31) for d in (0, 1))}
    assert {
        row.id
        for row in ids_df.filter(
            ranges.build_overlap_filter(ranges_df, "id", 1)
        ).collect()
    } == expected
    monkeypatch.setattr(ranges, "_MAX_RANGES", 4)
    assert {
        row.id
        for row in ids_df.filter(
            ranges.build_overlap_filter(ranges_df, "id", 1)
        ).collect()
    } > expected


def simulate_flushes(data_dir, size, interval):
    """Yield the expected flushes for each consumer by replaying all deliveries sequentially."""
    assignments = sorted(
        read_table_rows(data_dir, "partition_owners"), key=itemgetter("assigned_at")
    )
    partition_key = itemgetter("topic", "partition_id")
    rows_by_owner = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "topic_messages"), key=DELIVERY_SORT_KEY
    ):
        prior_assignments = (
            a
            for a in assignments
            if partition_key(a) == partition_key(row)
            and a["assigned_at"] <= row["consumed_at"]
        )
        if row["payload"] is not None:
            rows_by_owner[
                [None, *(a["instance_id"] for a in prior_assignments)][-1] or "unknown"
            ].append(row)
    for owner, rows in rows_by_owner.items():
        flush_number, last_flush_at, record_counts, byte_counts = (
            0,
            rows[0]["consumed_at"],
            Counter(),
            Counter(),
        )
        for row in rows:
            record_counts[row["topic"]] += 1
            byte_counts[row["topic"]] += len(row["payload"].encode())
            triggers = {
                "size": size in record_counts.values(),
                "time": row["consumed_at"] - last_flush_at >= interval,
            }
            if reason := next(
                (name for name in triggers if triggers[name]),
                row is rows[-1] and "stop",
            ):
                flush_number, last_flush_at = flush_number + 1, row["consumed_at"]
                yield from (
                    (
                        owner,
                        flush_number,
                        topic,
                        last_flush_at,
                        reason,
                        record_counts[topic],
                        byte_counts[topic],
                    )
                    for topic in record_counts
                )
                record_counts, byte_counts = Counter(), Counter()


def test_write_batches_match_sequential_simulation(spark, data):
    assert_same_rows(
        streams.stream_flush_batches(spark, data),
        simulate_flushes(data, 500, timedelta(seconds=30)),
    )


def test_buffered_records_survive_crash_without_duplicate_flushes(
    feed, tiny_data, monkeypatch
):
    limits = {"batch_size": 3, "interval": timedelta(minutes=40)}
    job_type = partial(
        WriteBatches, owners=f"{tiny_data}/partition_owners.parquet", **limits
    )
    rows = sorted(read_table_rows(tiny_data, "topic_messages"), key=DELIVERY_SORT_KEY)

    def raise_storage_error(*_):
        raise OSError("storage is away")

    feed(job_type, rows[:100])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(BatchTable, "replace", raise_storage_error)
        feed(job_type, rows[100:200])
    job = feed(job_type, rows[200:]).flush_rest().flush_rest()
    expected = list(simulate_flushes(tiny_data, *limits.values()))
    assert {"size", "time"} <= {flush[4] for flush in expected}
    assert_same_rows(job.read(), expected)
    payloads = [row["payload"] for row in rows if row["payload"] is not None]
    assert_same_rows(job.table.read().select("payload"), zip(payloads))


@pytest.mark.parametrize("size, reasons", [(4, {"size", "time"}), (10**9, {"time"})])
def test_skewed_consumer_is_split_into_blocks(
    feed, tmp_path, monkeypatch, low_crowding_threshold, size, reasons
):
    rng = random.Random(3)
    seconds = 0
    rows = []
    checkpoints = []
    for offset in range(3000):
        seconds += rng.choice([0, 0, 1, 9, 10, 30])
        rows.append(
            message(
                rng.choice(["page.views", "orders.placed"]), offset, at(seconds=seconds)
            )
        )

    def record_checkpoint(df):
        checkpoints.append(checkpointed(df))
        return checkpoints[-1]

    monkeypatch.setattr(flush_points, "checkpointed", record_checkpoint)
    job = feed(partial(WriteBatches, batch_size=size), rows).flush_rest()
    expected = list(
        simulate_flushes(
            write_tables(tmp_path / "data", topic_messages=rows),
            size,
            timedelta(seconds=30),
        )
    )
    assert reasons <= {flush[4] for flush in expected}
    assert_same_rows(job.read(), expected)
    # The only per-consumer step processes one row per block rather than one per delivery.
    assert 3 <= checkpoints[0].count() <= 30
