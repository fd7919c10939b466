"""End-to-end tests for CLI commands, chained as a scheduler would run them."""

import json
import uuid
from datetime import datetime
from types import SimpleNamespace

import pytest

from shoplake.cli import build_parser, main
from shoplake.sources.broker import FileBroker, KafkaBroker
from tests.helpers import ORDER, T0, VIEW, write_stream_file, message, payload


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


@pytest.fixture
def show(spark, tmp_path, run):
    """Return a function that reads a job's state table through the ``show`` command."""

    def read_state_table(name, state_dir):
        assert run(f"show {name} --state {state_dir} --output ~/shown/{name}") == 0
        return spark.read.parquet(str(tmp_path / "shown" / name))

    return read_state_table


def test_pipeline_runs_from_ingestion_to_export(spark, tmp_path, capsys, run, show):
    events = [
        (1, "order_placed", T0, payload(ORDER)),
        (2, "page_view", T0, payload(VIEW, page_url="/basket")),
    ]
    write_stream_file(tmp_path / "inbox", "raw_events", events)
    database = f"shop_{uuid.uuid4().hex}"
    assert run(f"register --lake ~/lake --database {database} --status") == 0
    assert (
        run("publish --source ~/inbox --broker ~/topics --state ~/publishing --once")
        == 0
    )
    assert '"orders.placed": 1' in capsys.readouterr().out
    assert show("published", "~/publishing").count() == 2
    assert (
        run(
            "land --broker ~/topics --lake ~/lake --state ~/landing --offsets ~/monitoring --once"
        )
        == 0
    )
    assert sorted(show("landed", "~/landing").collect()) == [
        ("orders.placed", 1, 1),
        ("page.views", 1, 1),
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / "monitoring/committed_offsets.parquet")
        ).count()
        == 2
    )
    assert run("watch counters --broker ~/topics --state ~/counters --once") == 0
    assert show("counters", "~/counters").count() == 2
    assert run("watch-visits --lake ~/lake --state ~/visits --once") == 0
    assert show("visits", "~/visits").collect() == [("cust_2", T0, T0, 1, 1)]
    assert run(f"refresh --lake ~/lake --database {database}") == 0
    assert spark.table(f"{database}.page_views").count() == 1
    assert run("compact page_views --lake ~/lake --compacted ~/views") == 0
    assert spark.read.parquet(str(tmp_path / "views")).count() == 1

    check_command = (
        "check --lake ~/lake --results ~/results --time 2026-06-10T14:00+02:00"
    )
    assert run(check_command) == 1
    assert "page_views (1 of 7)" in capsys.readouterr().err
    lenient_expectation = {
        "expectation_type": "expect_column_to_exist",
        "kwargs": {"column": "page_url"},
    }
    (tmp_path / "own.json").write_text(
        json.dumps(
            {
                "expectation_suite_name": "page_views",
                "expectations": [lenient_expectation],
            }
        )
    )
    assert run(f"{check_command} --suite ~/own.json") == 0

    sql = "SELECT sum(quantity) AS units FROM orders_placed WHERE month = '06' AND timestamp LIKE '2026%'"
    (tmp_path / "units.sql").write_text(sql)
    assert run("export --lake ~/lake --prefix ~/out --date 2026-06-11") == 0
    assert (
        run(
            f"export --database {database} --prefix ~/out --date 2026-06-11 --sql ~/units.sql"
        )
        == 0
    )
    assert len(list(tmp_path.glob("out/*/20260611.csv"))) == 6
    assert (tmp_path / "out/units/20260611.csv").read_text() == "units\n2\n"


def test_order_replayed_after_daily_merge_is_counted_once(
    spark, tmp_path, run, show, monkeypatch
):
    monkeypatch.setattr(
        "shoplake.jobs.maintenance.datetime",
        SimpleNamespace(now=lambda tz: datetime.max),
    )
    orders = [
        payload(ORDER),
        payload(ORDER, order_id="o2", category=" HOME", price=200_000),
    ]
    write_stream_file(
        tmp_path / "inbox",
        "raw_events",
        [(n, "order_placed", T0, text) for n, text in enumerate(orders)],
    )
    for command in ("publish --state ~/publishing --once", "replay --state ~/letters"):
        assert run(f"{command} --source ~/inbox --broker ~/topics") == 0
        assert run("land --broker ~/topics --lake ~/lake --state ~/landing --once") == 0
        published_df = (
            FileBroker(str(tmp_path / "topics"))
            .published(spark)
            .filter("topic = 'orders.placed'")
        )
        day = (
            published_df.orderBy("msg_offset", ascending=False)
            .first()
            .consumed_at.date()
        )
        assert run(f"merge --lake ~/lake --day {day} --state ~/daily") == 0
    assert [
        row.rows_seen
        for row in show("current-orders", "~/daily/current-orders").collect()
    ] == [1, 1]
    assert show("daily-volume", "~/daily/daily-volume").first()[:4] == (
        "2026-06-10",
        "home",
        2,
        400_025,
    )

    assert (
        run(
            f"split orders_placed --lake ~/lake --day {day} --clean ~/clean --quarantine ~/faulty"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "faulty")).select(
        "order_id", "reasons"
    ).collect() == [("o2", "price")]


def test_cut_batches_splits_messages_into_write_batches(tmp_path, run, show):
    write_stream_file(
        tmp_path / "topics",
        "topic_messages",
        [message("page.views", offset, T0) for offset in range(3)],
    )
    write_stream_file(
        tmp_path / "owners", "partition_owners", [("page.views", 0, T0, "a")]
    )
    assert (
        run(
            "cut-batches --broker ~/topics --owners ~/owners --state ~/cut --batch-size 2 --once"
        )
        == 0
    )
    flushes_df = show("write-batches", "~/cut").select(
        "instance_id", "flush_no", "reason", "records"
    )
    assert sorted(flushes_df.collect()) == [("a", 1, "size", 2), ("a", 2, "stop", 1)]


def test_watch_lag_combines_end_and_committed_offsets(tmp_path, run, show):
    write_stream_file(tmp_path / "ends", "end_offsets", [("t", 0, T0, 12)])
    write_stream_file(tmp_path / "commits", "committed_offsets", [("g", "t", 0, T0, 5)])
    assert (
        run(
            "watch-lag --end-offsets ~/ends --committed-offsets ~/commits --state ~/lag --once"
        )
        == 0
    )
    assert show("lag", "~/lag").first().lag_messages == 7


def test_query_and_dashboard_commands_write_output(spark, tiny_data, tmp_path):
    main(
        [
            "query",
            "lake_sanity_checks",
            "--data",
            tiny_data,
            "--output",
            str(tmp_path / "query"),
        ],
        spark,
    )
    time_args = ["--time", "2026-07-02T16:19", "--hours", "0.5"]
    main(
        [
            "dashboard",
            "data-quality",
            "--data",
            tiny_data,
            *time_args,
            "--output",
            str(tmp_path / "panels"),
        ],
        spark,
    )
    assert all(
        spark.read.parquet(str(tmp_path / name)).count() for name in ("query", "panels")
    )


def test_kafka_url_selects_kafka_broker():
    args = build_parser().parse_args(
        "land --broker kafka://a:9092,b:9092 --lake x --state y".split()
    )
    assert (args.broker, args.flush_seconds, args.batch_size) == (
        KafkaBroker("a:9092,b:9092"),
        30,
        500,
    )


def test_kafka_url_query_string_sets_connector_options():
    args = build_parser().parse_args(
        "land --broker kafka://a:9092?minPartitions=64 --lake x --state y".split()
    )
    assert args.broker == KafkaBroker("a:9092", {"minPartitions": "64"})
