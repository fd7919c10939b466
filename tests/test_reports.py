"""Tests for business reports and their CSV exports."""

import csv
import random
from datetime import date

import pytest

from shoplake.jobs.exports import (
    REPORTS,
    export,
    export_report,
    export_sql,
    run_daily_exports,
)
from shoplake.operators import reports
from shoplake.operators.customers import customer_value
from shoplake.session import using_settings
from shoplake.sources import outputs
from shoplake.sources.lake import ParquetLake
from tests.helpers import (
    assert_same_rows,
    at,
    frame,
    make_order,
    physical_plan,
    shipment,
    view,
    write_tables,
)

DAY = date(2026, 6, 28)


def test_join_fanout_inflates_customer_behavior_but_not_customer_value(spark):
    order_rows = [
        make_order(price=10.0, quantity=2),
        make_order(order_id="o2", price=5.0, quantity=1),
        make_order(customer_id="quiet", price=40.0, quantity=1),
        make_order(customer_id=None, price=None),
    ]
    view_rows = [
        view(),
        view(),
        view(session_id="s2"),
        view(customer_id="browser", device_type=None),
        view(customer_id=None),
    ]
    orders = frame(spark, "orders_placed", order_rows)
    views = frame(spark, "page_views", view_rows)
    assert reports.customer_behavior(orders, views).collect() == [
        ("cust_2", 2, 75.0, 2, 6),
        ("quiet", 1, 40.0, 0, 0),
        (None, 1, None, 0, 0),
    ]
    assert_same_rows(
        customer_value(orders, views).drop("last_order_date"),
        [
            ("cust_2", 2, 25.0, 2, 3, "tablet"),
            ("quiet", 1, 40.0, 0, 0, None),
            ("browser", 0, 0.0, 1, 1, None),
        ],
    )


def test_rounded_revenue_ties_are_broken_by_product_id(spark):
    prices = [("b", 0.1), ("b", 0.2), ("a", 0.3), (None, 0.3), ("c", None)]
    orders = frame(
        spark,
        "orders_placed",
        [
            make_order(product_id=name, price=price, quantity=1)
            for name, price in prices
        ],
    )
    assert [
        row.product_id for row in reports.product_performance(orders, top=3).collect()
    ] == ["a", "b", None]


def test_top_n_report_prunes_columns_and_avoids_full_sort(spark, tiny_data):
    plan = physical_plan(REPORTS["product_performance"](ParquetLake(spark, tiny_data)))
    assert (
        "TakeOrderedAndProject" in plan
        and "[product_id,category,quantity,price]" in plan
    )


@pytest.mark.parametrize("bytes_for_one_reader", [0, 1 << 30])
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path, monkeypatch, bytes_for_one_reader
):
    monkeypatch.setattr(
        "shoplake.sources.outputs._BYTES_FOR_ONE_READER", bytes_for_one_reader
    )
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "null",
        "#1",
        "﻿x",
        "a\r\nb",
        "\r",
        'toys, "games"',
        "\\",
        '\\"',
        "顧客",
    ]
    texts += [
        "".join(rng.choices('a ,"\n\r\\\t#é', k=rng.randrange(1, 7)))
        for _ in range(500)
    ]
    rows = [
        (text, index * 1e6 / 7, at(microseconds=index))
        for index, text in enumerate(texts)
    ]
    output = export(
        frame(spark, "text string, number double, time timestamp_ntz", rows),
        "odd",
        str(tmp_path),
        DAY,
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        assert output.read().collect() == rows
    with open(output.path, newline="", encoding="utf-8") as file:
        assert [record[0] for record in csv.reader(file)] == [
            "text",
            *(text or "" for text in texts),
        ]


def test_large_report_is_formatted_in_parallel_and_preserves_row_order(
    spark, tmp_path, monkeypatch
):
    parts, join_parts = [], outputs._join_parts

    def join_parts_spy(session, header, staging_dir):
        parts.extend(staging_dir.children())
        return join_parts(session, header, staging_dir)

    monkeypatch.setattr(outputs, "_join_parts", join_parts_spy)
    report = (
        spark.range(0, 20_000, numPartitions=16)
        .repartitionByRange(12, "id")
        .sortWithinPartitions("id")
    )
    export(report, "numbers", str(tmp_path), DAY)
    assert (tmp_path / "numbers/20260628.csv").read_text().split() == [
        "id",
        *map(str, range(20_000)),
    ]
    assert len(parts) == 12


def test_export_preserves_all_rows_and_columns(spark, tmp_path):
    rows = [(None,), ("home",), (None,), ("",), (" ",), ("a\n\nb",), (None,)]
    output = export(frame(spark, "category string", rows), "one", str(tmp_path), DAY)
    assert output.read().collect() == rows
    assert (
        tmp_path / "one/20260628.csv"
    ).read_text() == 'category\n\nhome\n\n""\n \n"a\n\nb"\n\n'

    output = export(
        spark.sql("SELECT 1 AS _position, 2 AS `a.b, c`, 3 AS n, 4 AS n"),
        "names",
        str(tmp_path),
        DAY,
    )
    assert output.read().collect() == [(1, 2, 3, 4)]
    assert output.receipt().first().header == '_position,"a.b, c",n,n'


def test_export_rerun_overwrites_only_its_run_date(spark, tmp_path):
    def run_export(run_date, *carriers):
        lake = ParquetLake(
            spark,
            write_tables(
                tmp_path / "lake",
                orders_shipped=[shipment(carrier=c) for c in carriers],
            ),
        )
        export_report(lake, "carrier_performance", str(tmp_path / "out"), run_date)

    run_export(date(2026, 6, 27))
    run_export(DAY, "DHL")
    run_export(DAY, "DHL", "UPS", "UPS")
    header = "carrier,shipments,unique_orders\n"
    files = {
        file.name: file.read_text()
        for file in (tmp_path / "out/carrier_performance").iterdir()
    }
    assert files == {
        "20260627.csv": header,
        "20260628.csv": f"{header}UPS,2,1\nDHL,1,1\n",
    }


def test_failed_report_does_not_block_other_exports(spark, tiny_data, tmp_path):
    report_builders = {
        "broken": lambda lake: lake.table("dlq").select("absent"),
        **REPORTS,
    }
    with pytest.raises(ExceptionGroup, match="broken"):
        run_daily_exports(
            ParquetLake(spark, tiny_data), str(tmp_path), DAY, report_builders
        )
    assert {file.parent.name for file in tmp_path.glob("*/20260628.csv")} == set(
        REPORTS
    )


def test_sql_export_queries_lake_tables_and_rejects_path_traversal(spark, tmp_path):
    lake = ParquetLake(
        spark,
        write_tables(
            tmp_path / "lake", orders_placed=[make_order()], orders_shipped=[shipment()]
        ),
    )
    sql = "SELECT category, carrier, '{x}' AS note FROM orders_placed JOIN orders_shipped USING (order_id)"
    assert export_sql(lake, "mix", sql, str(tmp_path), DAY).read().collect() == [
        ("home", "DHL", "{x}")
    ]
    with pytest.raises(ValueError):
        export_sql(lake, "../mix", sql, str(tmp_path), DAY)
