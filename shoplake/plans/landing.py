"""Landing queries: write ``topic_messages`` to the JSON Lines lake, and inspect its catalog tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    percentile_approx,
)

from shoplake.functions.times import arrival_hour
from shoplake.jobs.exports import run_daily_exports
from shoplake.jobs.flow import IngestPipeline, run_flow
from shoplake.operators import lag, profiling
from shoplake.operators.frames import union_by_name
from shoplake.plans.reports import RUN_DATE
from shoplake.session import checkpointed, new_work_folder
from shoplake.sources.catalog import CatalogLake, trial_lake
from shoplake.sources.lake import JsonLake
from shoplake.sources.tables import read_table, stream_files, stream_table
from shoplake.streaming.drill import run_recovery_drill
from shoplake.streaming.landing import Landing, backfill
from shoplake.streaming.progress import OffsetLog


def land_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into a new lake and return the lines written to its partitions."""
    work_dir = new_work_folder(spark, "landing")
    lake = JsonLake(spark, f"{work_dir}/lake")
    Landing(spark, lake.root, f"{work_dir}/state").drain(
        stream_table(spark, data_dir, "topic_messages")
    )
    return lake.all_lines()


def landing_job_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a backlog in two runs (the first day, then the rest) and return the job's consumer lag after each."""
    messages = read_table(spark, data_dir, "topic_messages")
    work_dir = new_work_folder(spark, "backlog")
    offset_log = OffsetLog(
        spark,
        f"{work_dir}/offsets",
        "lake-writer",
        lambda: lag.get_end_offsets(messages),
    )
    arrival_date = col("consumed_at").cast("date")
    (first_date,) = messages.agg(F.min(arrival_date)).first()
    lag_snapshots = []
    for run_no, run_filter in enumerate(
        (arrival_date == first_date, arrival_date > first_date), start=1
    ):
        messages.filter(run_filter).write.parquet(f"{work_dir}/fetched", "append")
        message_stream = stream_files(spark, f"{work_dir}/fetched", "topic_messages")
        Landing(
            spark, f"{work_dir}/lake", f"{work_dir}/state", offsets=offset_log
        ).drain(message_stream)
        lag_snapshots.append(
            checkpointed(offset_log.lag()).select(lit(run_no).alias("run_no"), "*")
        )
    return union_by_name(lag_snapshots)


def stream_flow_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and land all events, restarting halfway, and return both jobs' cumulative counters."""
    events = read_table(spark, data_dir, "raw_events")
    work_dir = new_work_folder(spark, "ingest")
    (median_id,) = events.agg(percentile_approx("intake_id", 0.5)).first()
    for run_filter in (col("intake_id") <= median_id, col("intake_id") > median_id):
        events.filter(run_filter).write.parquet(f"{work_dir}/inbox", "append")
        pipeline = IngestPipeline(spark, f"{work_dir}/lake", work_dir).drain(
            stream_files(spark, f"{work_dir}/inbox", "raw_events")
        )
    return pipeline.totals()


def land_topics_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crash recovery drill and count lines, distinct lines and bytes per topic and hour."""
    lake_root = run_recovery_drill(
        read_table(spark, data_dir, "topic_messages"), new_work_folder(spark, "drill")
    )
    by_topic_hour = (
        JsonLake(spark, lake_root)
        .all_lines()
        .groupBy("topic", arrival_hour().alias("landed_hour"))
    )
    return by_topic_hour.agg(
        count("*").alias("line_count"),
        count_distinct("payload").alias("distinct_lines"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four external tables over the landed messages and report whether queries return data."""
    with trial_lake(spark) as lake:
        backfill(read_table(spark, data_dir, "topic_messages"), lake.root)
        lake.register()
        return checkpointed(lake.table_status())


def refresh_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the last day after registering the tables, then refresh them and flag the newly added partitions."""
    with trial_lake(spark) as lake:
        _land_with_last_day_unregistered(
            read_table(spark, data_dir, "topic_messages"), lake
        )
        known_partitions = lake.partitions()
        lake.refresh()
        flagged_partitions = lake.partition_status().join(
            known_partitions.withColumn("known", lit(True)),
            known_partitions.columns,
            "left",
        )
        return checkpointed(
            flagged_partitions.selectExpr(
                *known_partitions.columns, "known IS NULL AS added", "tagged_rows"
            )
        )


def database_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a database missing the last day's partitions, export all five reports, and return their metrics."""
    with trial_lake(spark) as lake:
        _land_with_last_day_unregistered(
            read_table(spark, data_dir, "topic_messages"), lake
        )
        catalog_lake = CatalogLake.registered(spark, lake.database)
        exports = run_daily_exports(
            catalog_lake, new_work_folder(spark, "exports"), RUN_DATE
        )
    return union_by_name(export.figures() for export in exports)


def read_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all messages and read every event type back as a single typed DataFrame."""
    lake = JsonLake(spark, new_work_folder(spark, "lake"))
    backfill(read_table(spark, data_dir, "topic_messages"), lake.root)
    return lake.events()


def landed_schema_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload fields per topic and day to detect schema drift."""
    return profiling.profile_fields_by_day(
        read_table(spark, data_dir, "topic_messages")
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file and byte counts per topic and hourly partition, based on the storage listing."""
    return profiling.build_inventory(read_table(spark, data_dir, "lake_objects"))


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive hours in which a topic has no data, based on the storage listing."""
    return profiling.find_landing_gaps(read_table(spark, data_dir, "lake_objects"))


def intake_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on ``raw_events`` and return the exported sales report."""
    with trial_lake(spark) as lake:
        return run_flow(
            stream_table(spark, data_dir, "raw_events"),
            lake,
            new_work_folder(spark, "flow"),
            RUN_DATE,
        ).read()


def _land_with_last_day_unregistered(messages: DataFrame, lake: CatalogLake) -> None:
    """Set up ``lake`` as at the start of a daily job: tables registered, with one more day landed afterwards."""
    non_null_messages = messages.filter("payload IS NOT NULL")
    arrival_date = col("consumed_at").cast("date")
    (last_date,) = non_null_messages.agg(F.max(arrival_date)).first()
    backfill(non_null_messages.filter(arrival_date < last_date), lake.root)
    lake.register()
    backfill(non_null_messages.filter(arrival_date == last_date), lake.root)
