"""Test that derived tables stay correct when daily merges are out of order, repeated or retried after a failure."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from shoplake.jobs.maintenance import (
    CurrentOrders,
    DailyVolume,
    arrival_days,
    compact,
    merge_day,
)
from shoplake.operators.skew import CROWDED_ROWS_SETTING
from shoplake.plans import maintenance, maintenance_sql
from shoplake.session import using_settings
from shoplake.sources.lake import ParquetLake
from shoplake.sources.tables import read_table
from tests.helpers import (
    T0,
    assert_same_rows,
    at,
    frame,
    make_order,
    recorded_stages,
    run_sql,
    view,
    write_tables,
)

TODAY = date(2026, 6, 10)
TOMORROW = date(2026, 6, 11)


def test_current_orders_upsert_is_independent_of_batching(spark, tiny_data, tmp_path):
    orders_df = read_table(spark, tiny_data, "orders_placed")
    days = arrival_days(orders_df)
    for batch in (days[20:], days[:9], days[:9], days[5:25]):
        CurrentOrders(spark, str(tmp_path)).merge(orders_df, batch)
    assert_same_rows(
        CurrentOrders(spark, str(tmp_path)).read(),
        run_sql(tiny_data, maintenance_sql.UPSERT_CURRENT_ORDERS)[1],
    )


def test_stale_version_and_failed_merge_do_not_overwrite_current_order(spark, tmp_path):
    late_orders = [
        make_order(at(hours=-1), at(days=1), quantity=9),
        make_order(T0, at(days=1), event_ts="junk"),
        make_order(order_id=None),
    ]
    orders_df = frame(
        spark,
        "orders_placed",
        [make_order(quantity=3, price=None), make_order(quantity=2), *late_orders],
    )
    table = CurrentOrders(spark, str(tmp_path))
    table.merge(orders_df, [TODAY])
    with pytest.raises(Exception, match="unreadable"):
        table.merge(
            orders_df.withColumn("price", raise_error("unreadable").cast("double")),
            [TOMORROW],
        )
    assert table.read().select("quantity", "price", "rows_seen").collect() == [
        (3, None, 2)
    ]
    table.merge(orders_df, [TODAY, TOMORROW])
    assert table.read().select("quantity", "price", "rows_seen").collect() == [
        (3, None, 4)
    ]
    assert table.unidentified.read().count() == 1


def test_daily_volume_merges_late_orders_idempotently(spark, tmp_path):
    report = DailyVolume(spark, str(tmp_path))
    report.merge(
        frame(
            spark,
            "orders_placed",
            [make_order(price=10.0), make_order(category=None, price=None)],
        ),
        [TODAY],
    )
    next_day_df = frame(
        spark,
        "orders_placed",
        [make_order(T0, at(days=1), price=20.0), make_order(at(days=1))],
    )
    for _ in range(2):
        report.merge(next_day_df, [TOMORROW])
        assert_same_rows(
            report.read(),
            [
                ("2026-06-10", "home", 2, 60.0, 15.0, "updated"),
                ("2026-06-10", None, 1, None, None, "unchanged"),
                ("2026-06-11", "home", 1, 25.0, 12.5, "inserted"),
            ],
        )


def test_compaction_deduplicates_by_earliest_arrival_and_is_idempotent(spark, tmp_path):
    views = [
        view(T0, at(days=2)),
        view(T0, at(hours=1)),
        view(session_id=None),
        *[view(event_ts=None)] * 2,
    ]
    compacted_df = compact(frame(spark, "page_views", views), str(tmp_path / "once"))
    assert_same_rows(
        compacted_df.select(
            "event_date", "session_id", "land_day", "land_hour", "deliveries"
        ),
        [
            (TODAY, "s1", "10", "13", 2),
            (TODAY, None, "10", "12", 1),
            (None, "s1", "10", "12", 2),
        ],
    )
    recompacted_df = compact(compacted_df, str(tmp_path / "twice"))
    assert_same_rows(
        recompacted_df.drop("deliveries"), compacted_df.drop("deliveries").collect()
    )


def test_compaction_respects_target_file_size_and_overwrites_only_its_own_output(
    spark, tmp_path
):
    (tmp_path / "_notes.txt").write_text("kept")
    compact(
        frame(spark, "page_views", [view(at(days=-3)), view(event_ts=None)]),
        str(tmp_path),
    )
    views_df = frame(spark, "page_views", [view(at(seconds=n)) for n in range(100)])
    assert compact(views_df, str(tmp_path), target_file_bytes=1000).count() == 100
    assert len(list(tmp_path.glob("event_date=2026-06-10/*.parquet"))) >= 4
    assert (tmp_path / "_notes.txt").exists()


def test_compaction_shuffles_rows_once(spark, tmp_path):
    views_df = frame(spark, "page_views", [view(at(minutes=n)) for n in range(3000)])
    with recorded_stages(spark) as stages:
        compact(views_df, str(tmp_path))
    assert 3000 <= sum(stage.shuffled for stage in stages) < 3300
    assert [
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("event_date=*")
    ] == [1, 1, 1]


def test_compaction_splits_skewed_partition_and_deduplicates_before_shuffle(
    spark, tmp_path
):
    skewed_rows = [view(event_ts=None, session_id=f"s{n}") for n in range(4000)]
    duplicates = [view(T0, at(hours=1 + n % 5)) for n in range(10_000)]
    with using_settings(spark, {CROWDED_ROWS_SETTING: 1000}), recorded_stages(
        spark
    ) as stages:
        compacted_df = compact(
            frame(spark, "page_views", skewed_rows + duplicates + skewed_rows),
            str(tmp_path),
            target_file_bytes=200_000,
        )
    assert sum(stage.shuffled for stage in stages) < len(duplicates)
    assert (
        max(
            count
            for _, count in compacted_df.groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        < len(skewed_rows) / 2
    )
    assert_same_rows(
        compacted_df.groupBy("event_date", "land_hour", "deliveries").count(),
        [(None, "12", 2, len(skewed_rows)), (TODAY, "13", len(duplicates), 1)],
    )


@pytest.mark.parametrize("crowded_from", [2, 30_000])
def test_compaction_matches_reference_sql_for_edge_cases_and_empty_table(
    spark, tmp_path, crowded_from
):
    # The edge-case IDs and malformed timestamps are synthetic test data.
    views = [
        view(
            T0,
            at(hours=3),
            event_ts=event_ts,
            session_id=session_id,
            customer_id=customer_id,
        )
        for event_ts in (
            None,
            "",
            "junk",
            "2026-06-31T00:00:00",
            "2026-06-10T23:30:00-01:00",
            "2026-06-11T00:30:00",
        )
        for session_id, customer_id in (
            (None, "a"),
            ("a", None),
            ("A", None),
            ("", ""),
            (None, None),
        )
    ]
    duplicates = [
        row | {"land_hour": hour} for row in views[::2] for hour in ("09", None)
    ]
    for rows in (views + duplicates, []):
        data_dir = write_tables(tmp_path / str(len(rows)), page_views=rows)
        with using_settings(spark, {CROWDED_ROWS_SETTING: crowded_from}):
            result_df = maintenance.compact_page_views(spark, data_dir)
        assert_same_rows(
            result_df, run_sql(data_dir, maintenance_sql.COMPACT_PAGE_VIEWS)[1]
        )


def test_compaction_rejects_output_directory_with_unrelated_data(spark, tmp_path):
    unrelated_file = tmp_path / "event_date=2026-06-10" / "rows.parquet"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(FileExistsError):
        compact(frame(spark, "page_views", [view()]), str(tmp_path))
    assert unrelated_file.exists()


def test_day_is_marked_merged_only_when_complete_and_non_empty(spark, tmp_path):
    def merge_orders(day, *orders):
        merge_day(
            ParquetLake(spark, write_tables(tmp_path / "lake", orders_placed=orders)),
            day,
            str(tmp_path / "daily"),
        )

    with pytest.raises(ValueError, match="can still arrive"):
        merge_orders(date.max)
    past_ts = at(days=-3000)
    merge_orders(past_ts.date())
    merge_orders(past_ts.date(), make_order(past_ts))
    assert (
        CurrentOrders(spark, str(tmp_path / "daily/current-orders")).read().count() == 1
    )
