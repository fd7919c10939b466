"""Declared schemas of the Parquet tables, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoplake.events import LAKE_SCHEMAS, EventSchema
from shoplake.functions.times import ARRIVAL_COLUMNS


def _lake_table_ddl(schema: EventSchema) -> str:
    fields = [f"{field.lake_column} {field.lake_type}" for field in schema.fields]
    return ", ".join(fields + [f"{column} string" for column in ARRIVAL_COLUMNS])


SCHEMAS = {
    "raw_events": "intake_id bigint, kind string, received_at timestamp_ntz, payload string",
    "topic_messages": (
        "topic string, partition_id bigint, msg_offset bigint, produced_at timestamp_ntz,"
        " consumed_at timestamp_ntz, payload string"
    ),
    "write_log": "instance_id string, topic string, ts timestamp_ntz, write_seconds double",
    "partition_owners": "topic string, partition_id bigint, assigned_at timestamp_ntz, instance_id string",
    **{table: _lake_table_ddl(schema) for table, schema in LAKE_SCHEMAS.items()},
    "lake_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "metric_samples": (
        "metric string, instance_id string, topic string, event_type string, le string,"
        " ts timestamp_ntz, sample_value double"
    ),
    "end_offsets": "topic string, partition_id bigint, ts timestamp_ntz, end_offset bigint",
    "committed_offsets": (
        "consumer_group string, topic string, partition_id bigint, ts timestamp_ntz, committed_offset bigint"
    ),
    "suite_rules": "rule_id bigint, suite string, lake_table string, expectation_type string, kwargs string",
}
MONITORING_TABLES = ("metric_samples", "end_offsets", "committed_offsets")

# Maximum input bytes per micro-batch, unless a single file is larger.
BATCH_BYTES_SETTING = "spark.shoplake.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits each micro-batch by file count if given, otherwise by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    default_bytes = DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    )


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files under ``path``, oldest first, with the schema of table ``name``."""
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in place as a stream."""
    # A streaming source path must be a directory or a glob; the braces turn a single file path into a glob.
    return stream_files(
        spark, table_path(data_dir, f"{{{name}}}"), name, files_per_batch
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS STRUCT<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )
