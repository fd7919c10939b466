"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import json
import logging
import signal
import sys
import threading
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.events import EVENT_SCHEMAS
from shoplake.functions.times import arrived_on
from shoplake.jobs import exports, maintenance
from shoplake.jobs.dead_letters import DeadLetterTable
from shoplake.jobs.flow import run_flow
from shoplake.jobs.quality import QualityFailure, quarantine, run_quality_gate
from shoplake.operators import dashboards
from shoplake.operators.expectations import Suite, standard_suites
from shoplake.operators.lag import get_end_offsets
from shoplake.plans.index import named_queries
from shoplake.session import build_session
from shoplake.sources.broker import Broker, FileBroker, KafkaBroker
from shoplake.sources.catalog import CatalogLake
from shoplake.sources.lake import JsonLake, Lake, ParquetLake
from shoplake.sources.tables import MONITORING_TABLES, read_tables, stream_files
from shoplake.streaming.flushing import WriteBatches
from shoplake.streaming.health import (
    CurrentLag,
    DeadLetterSpikes,
    EventCounters,
    WindowedHealth,
    union_offset_streams,
)
from shoplake.streaming.job import FLUSH_SECONDS, StreamJob
from shoplake.streaming.landing import BATCH_SIZE, Landing
from shoplake.streaming.orders import HourlyRevenue, OrderShipmentMatch
from shoplake.streaming.progress import LandingProgress, OffsetLog
from shoplake.streaming.publishing import PublishedCounts, PublishingJob
from shoplake.streaming.redeliveries import UniqueMessages
from shoplake.streaming.visits import CustomerVisits

Command = Callable[[SparkSession, argparse.Namespace], None]

_KAFKA_PREFIX = "kafka://"
_EVENT_TABLES = [schema.table for schema in EVENT_SCHEMAS]
# The live jobs on the message stream. Those for visits and lag have other inputs, and commands of their own.
_STREAMING_JOBS = {
    "counters": EventCounters,
    "health": WindowedHealth,
    "spikes": DeadLetterSpikes,
    "unique-messages": UniqueMessages,
    "revenue": HourlyRevenue,
    "shipping": OrderShipmentMatch,
}
_STORED_TABLES = {
    **_STREAMING_JOBS,
    "published": PublishedCounts,
    "landed": LandingProgress,
    "write-batches": WriteBatches,
    "visits": CustomerVisits,
    "lag": CurrentLag,
    "dead-letters": DeadLetterTable,
    **maintenance.DAILY_TABLES,
}
_DASHBOARDS = {
    "throughput": (dashboards.throughput_dashboard, MONITORING_TABLES),
    "data-quality": (dashboards.data_quality_dashboard, ("metric_samples",)),
    "ingest-health": (dashboards.ingest_health_dashboard, MONITORING_TABLES),
}


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate incoming events and publish them to their topics. Ends with the totals since the first start."""
    job = PublishingJob(spark, args.broker, args.state)
    _run_stream(job, stream_files(spark, args.source, "raw_events"), args)
    per_topic = job.counts.read().groupBy("topic").sum("produced", "failed")
    print(
        json.dumps(
            {
                topic: produced + failed
                for topic, produced, failed in per_topic.collect()
            }
        )
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land all topics as JSON lines in hour folders."""
    broker = args.broker
    ends = (
        (lambda: get_end_offsets(broker.published(spark)))
        if isinstance(broker, FileBroker)
        else None
    )
    offsets = OffsetLog(spark, args.offsets, args.group, ends) if args.offsets else None
    landing = Landing(
        spark, args.lake, args.state, args.batch_size, args.write_log, offsets
    )
    _run_stream(landing, broker.subscribe(spark), args)


def cut_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each consumer's deliveries in write batches, flushed by size or by time."""
    job = WriteBatches(
        spark,
        args.state,
        args.owners,
        args.batch_size,
        timedelta(seconds=args.flush_seconds),
    )
    _run_stream(job, args.broker.subscribe(spark), args)
    job.flush_rest()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table of the message stream under the state folder."""
    _run_stream(
        _STREAMING_JOBS[args.name](spark, args.state),
        args.broker.subscribe(spark),
        args,
    )


def watch_visits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table of customers' visits, from the page views as they land."""
    _run_stream(
        CustomerVisits(spark, args.state),
        _open_lake(spark, args).stream("page_views"),
        args,
    )


def watch_lag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table of consumer lag, from two streams of offset readings."""
    ends = stream_files(spark, args.end_offsets, "end_offsets")
    commits = stream_files(spark, args.committed_offsets, "committed_offsets")
    _run_stream(
        CurrentLag(spark, args.state), union_offset_streams(ends, commits), args
    )


def register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the catalog tables if they are missing, and register their hour folders."""
    lake = CatalogLake(spark, args.lake, args.database)
    lake.register()
    if args.status:
        lake.table_status().show(truncate=False)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make newly landed hour folders visible in the catalog tables. Run it daily."""
    CatalogLake(spark, args.lake, args.database).refresh()


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality suites on the day so far, and fail if any is broken. Run it hourly."""
    suites = [Suite.from_json(Path(file).read_text("utf-8")) for file in args.suite]
    for summary in run_quality_gate(
        _open_lake(spark, args), args.time, args.results, suites
    ):
        print(json.dumps(summary))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the five standard reports, or those in the given SQL files, as dated CSV files. Run it daily."""
    lake = (
        CatalogLake.registered(spark, args.database)
        if args.database
        else _open_lake(spark, args)
    )
    own = [
        exports.export_sql(
            lake, file.stem, file.read_text("utf-8"), args.prefix, args.date
        )
        for file in args.sql
    ]
    for written in own or exports.run_daily_exports(lake, args.prefix, args.date):
        print(written.path)


def split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split one arrival day of a table into clean rows and a quarantine. Run it daily."""
    day = _open_lake(spark, args).table(args.name).filter(arrived_on([args.day]))
    quarantine(day, standard_suites()[args.name], args.clean, args.quarantine)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a finished arrival day into current orders, daily volume and customer sketches. Run it daily."""
    maintenance.merge_day(_open_lake(spark, args), args.day, args.state)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a lake table as Parquet by event date, without redelivered copies."""
    maintenance.compact(
        _open_lake(spark, args).table(args.name), args.compacted, args.file_mb << 20
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set new rejects aside, and republish those that can be repaired."""
    letters = DeadLetterTable(spark, args.state)
    letters.collect_rejects(stream_files(spark, args.source, "raw_events"))
    letters.replay(args.broker)


def flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take all new incoming events through to the daily sales report."""
    lake = CatalogLake(spark, args.lake, args.database)
    print(
        run_flow(
            stream_files(spark, args.source, "raw_events"), lake, args.state, args.date
        ).path
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute all panels of a monitoring dashboard."""
    build, tables = _DASHBOARDS[args.name]
    span = {"span": timedelta(hours=args.hours)} if args.hours else {}
    _write_or_show(
        build(*read_tables(spark, args.data, *tables), now=args.time, **span),
        args.output,
    )


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the table that a live or daily job keeps under its state folder."""
    _write_or_show(_STORED_TABLES[args.name](spark, args.state).read(), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries over a folder of Parquet tables."""
    _write_or_show(named_queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    now = datetime.now(UTC).replace(microsecond=0)
    yesterday = now.date() - timedelta(days=1)
    options: dict[str, dict] = {
        "source": {
            "required": True,
            "help": "folder that receives Parquet files of incoming events",
        },
        "broker": {
            "required": True,
            "type": _broker,
            "help": f"{_KAFKA_PREFIX}host:port[?option=value], or a folder",
        },
        "lake": {"required": True, "help": "root folder of the lake"},
        "parquet": {
            "action": "store_true",
            "help": "the lake holds Parquet tables, not landed JSON lines",
        },
        "state": {
            "required": True,
            "help": "shared folder for the job's checkpoint and tables",
        },
        "database": {"required": True, "help": "name of the catalog database"},
        "status": {
            "action": "store_true",
            "help": "also count the rows that each table shows",
        },
        "once": {"action": "store_true", "help": "process what is pending, then stop"},
        "flush-seconds": {
            "type": float,
            "default": FLUSH_SECONDS,
            "help": "time between batches",
        },
        "batch-size": {
            "type": int,
            "default": BATCH_SIZE,
            "help": "most lines in a landed file",
        },
        "write-log": {
            "help": "folder of a Parquet table that gets a row per topic and batch"
        },
        "offsets": {
            "help": "data folder whose offset tables get the job's own readings after each batch"
        },
        "group": {
            "default": "lake-writer",
            "help": "the consumer group of those readings",
        },
        "owners": {
            "required": True,
            "help": "the table that tells which consumer reads each partition",
        },
        "end-offsets": {
            "required": True,
            "help": "folder that receives Parquet files of end offsets",
        },
        "committed-offsets": {
            "required": True,
            "help": "folder that receives Parquet files of commits",
        },
        "time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "run time, in UTC unless it has a zone",
        },
        "date": {"type": date.fromisoformat, "default": now.date(), "help": "run date"},
        "day": {
            "type": date.fromisoformat,
            "default": yesterday,
            "help": "arrival day; yesterday by default",
        },
        "clean": {"required": True, "help": "the table of clean rows"},
        "quarantine": {"required": True, "help": "the table of faulty rows"},
        "results": {"required": True, "help": "folder for the quality summaries"},
        "suite": {
            "action": "append",
            "default": [],
            "help": "a suite file to use instead of the standard ones",
        },
        "prefix": {"required": True, "help": "folder for the exported files"},
        "sql": {
            "action": "append",
            "default": [],
            "type": Path,
            "help": "a report's SQL file, named after it",
        },
        "compacted": {"required": True, "help": "the compacted table"},
        "file-mb": {
            "type": int,
            "default": 128,
            "help": "target size of the written files",
        },
        "data": {"required": True, "help": "folder of Parquet tables"},
        "hours": {"type": float, "help": "how far the charts reach back"},
        "output": {
            "help": "a new folder for the result as Parquet; otherwise it is previewed"
        },
    }
    parser = argparse.ArgumentParser(
        prog="shoplake", description="Spark jobs for an online shop's events."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *flags: str, names: Collection[str] = ()
    ) -> argparse.ArgumentParser:
        about = command.__doc__
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=about, description=about
        )
        subparser.set_defaults(run=command)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for flag in flags:
            subparser.add_argument(f"--{flag}", **options[flag])
        return subparser

    streaming = ("state", "once", "flush-seconds")
    add(publish, "source", "broker", *streaming)
    add(
        land,
        "broker",
        "lake",
        *streaming,
        "batch-size",
        "write-log",
        "offsets",
        "group",
    )
    add(cut_batches, "broker", "owners", *streaming, "batch-size")
    add(watch, "broker", *streaming, names=_STREAMING_JOBS)
    add(watch_visits, "lake", "parquet", *streaming)
    add(watch_lag, "end-offsets", "committed-offsets", *streaming)
    add(register, "lake", "database", "status")
    add(refresh, "lake", "database")
    add(check, "lake", "parquet", "results", "time", "suite")
    exported = add(
        export, "parquet", "prefix", "date", "sql"
    ).add_mutually_exclusive_group(required=True)
    for flag in ("lake", "database"):
        exported.add_argument(f"--{flag}", help=options[flag]["help"])
    add(split, "lake", "parquet", "day", "clean", "quarantine", names=_EVENT_TABLES)
    add(merge, "lake", "parquet", "day", "state")
    add(compact, "lake", "parquet", "compacted", "file-mb", names=_EVENT_TABLES)
    add(replay, "source", "broker", "state")
    add(flow, "source", "lake", "database", "state", "date")
    add(dashboard, "data", "time", "hours", "output", names=_DASHBOARDS)
    add(show, "state", "output", names=_STORED_TABLES)
    listing = add(query, "data", "output", names=named_queries())
    listing.formatter_class = argparse.RawDescriptionHelpFormatter
    listing.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and give its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoplake").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except QualityFailure as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


def _broker(address: str) -> Broker:
    if not address.startswith(_KAFKA_PREFIX):
        return FileBroker(address)
    servers, _, options = address.removeprefix(_KAFKA_PREFIX).partition("?")
    return KafkaBroker(servers, dict(parse_qsl(options)))


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return (ParquetLake if args.parquet else JsonLake)(spark, args.lake)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _run_stream(job: StreamJob, stream: DataFrame, args: argparse.Namespace) -> None:
    if args.once:
        job.drain(stream)
    else:
        running = job.start(stream, args.flush_seconds)
        _await_termination_or_sigterm(running)
        job.stop(running, stream)


def _await_termination_or_sigterm(running: StreamingQuery) -> None:
    """Return when the query has ended, or when the process gets SIGTERM."""
    told_to_stop = threading.Event()
    previous = signal.signal(signal.SIGTERM, lambda *_: told_to_stop.set())
    try:
        while not (running.awaitTermination(1) or told_to_stop.is_set()):
            pass
    finally:
        signal.signal(signal.SIGTERM, previous)
