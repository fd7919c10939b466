"""Readers for the lake's four event tables, partitioned by arrival hour and stored as JSON lines or Parquet."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    ltrim,
    regexp_extract,
    substring_index,
    unix_micros,
    when,
)

from shoplake.events import (
    EVENT_SCHEMAS,
    LAKE_SCHEMAS,
    TOPICS,
    EventSchema,
    Field,
    FieldType,
)
from shoplake.functions.times import (
    ARRIVAL_COLUMNS,
    PARTITION_LEVELS,
    arrived_on,
    partition_values,
    from_micros,
)
from shoplake.operators.frames import union_by_name, with_json_object
from shoplake.sources.storage import StoragePath
from shoplake.sources.tables import (
    file_stream_reader,
    create_empty_df,
    read_table,
    stream_table,
    table_path,
)

PARTITION_SCHEMA = ", ".join(f"{level} string" for level in PARTITION_LEVELS)

_BOM = "\N{BYTE ORDER MARK}"
_BOM_COUNT = "int('0' || regexp_extract(_metadata.file_name, '^marks([0-9]+)-'))"
# Spark's text reader strips a BOM (U+FEFF) at the start of a file. Lines with leading BOMs are therefore landed in
# separate files with the BOM count in the name, and this SQL expression restores them in the text source's ``value``.
RAW_LINE_EXPR = f"IF(startswith(_metadata.file_name, 'marks'), repeat('{_BOM}', {_BOM_COUNT}) || ltrim('{_BOM}', value), value)"

_LINE_SCHEMA = f"value string, {PARTITION_SCHEMA}"
_NUMBER_CASTS = {
    FieldType.INTEGER: "IF(schema_of_variant({0}) = 'BIGINT', try_cast({0} AS INT), NULL)",
    FieldType.NUMBER: "IF(left(schema_of_variant({0}), 3) IN ('BIG', 'DEC', 'DOU'), try_cast({0} AS DOUBLE), NULL)",
}
_SAMPLE_LINE_COUNT = 100


def hour_partition_path(topic: Column, timestamp: Column) -> Column:
    """Build a message's partition path, ``<topic>/year=YYYY/month=MM/day=DD/hour=HH``."""
    segments = (
        concat(lit(f"{level}="), value)
        for level, value in zip(PARTITION_LEVELS, partition_values(timestamp))
    )
    return concat_ws("/", topic, *segments)


def file_name_prefix(line: Column) -> Column:
    """Build the file name prefix that encodes a line's leading BOM count for ``RAW_LINE_EXPR``. Usually empty."""
    bom_count = length(line) - length(ltrim(line, lit(_BOM)))
    return when(line.startswith(_BOM), format_string("marks%d-", bom_count)).otherwise(
        ""
    )


def event_struct(schema: EventSchema) -> str:
    """Return the struct DDL for parsing a landed line. Numbers stay VARIANT so their JSON type can be checked."""
    fields = (
        f"`{field.name}` {'VARIANT' if field.type in _NUMBER_CASTS else 'STRING'}"
        for field in schema.fields
    )
    return f"STRUCT<{', '.join(fields)}>"


def field_value(field: Field) -> str:
    """Return the SQL expression that extracts a field from an ``event`` column of type ``event_struct``."""
    return _NUMBER_CASTS.get(field.type, "{0}").format(f"event.`{field.name}`")


class Lake(ABC):
    """Interface that jobs use to read a lake. Tables have the columns declared in ``tables.SCHEMAS``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def as_stored(
        self, name: str, day: date | None = None, last_hour: int = 23
    ) -> DataFrame:
        """Read a table, or one arrival day through ``last_hour``, omitting columns missing from those files."""

    @abstractmethod
    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing rows, followed by new rows as they land."""

    def for_sql(self, name: str) -> DataFrame:
        """Read a table with its user-facing SQL columns: wire fields, then ``year``, ``month``, ``day``, ``hour``."""
        return self.table(name).toDF(
            *(field.name for field in LAKE_SCHEMAS[name].fields), *PARTITION_LEVELS
        )

    def refresh(self) -> None:
        """Make newly landed files visible. A no-op for lakes that list their files on every read."""


class ParquetLake(Lake):
    """A directory with one Parquet table ``<name>.parquet`` per lake table."""

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.root, name)

    def as_stored(
        self, name: str, day: date | None = None, last_hour: int = 23
    ) -> DataFrame:
        path = table_path(self.root, name)
        # When the arrival columns are partition columns, type inference would drop their leading zeros.
        column_types = dict(self.spark.read.parquet(path).dtypes) | dict.fromkeys(
            ARRIVAL_COLUMNS, "string"
        )
        schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in column_types.items()
        )
        df = self.spark.read.schema(schema).parquet(path)
        return (
            _filter_through_hour(df.filter(arrived_on([day])), last_hour) if day else df
        )


class JsonLake(Lake):
    """Reads the landing job's JSON lines output in place."""

    def lines(self, topic: str, day: date | None = None) -> DataFrame:
        """Read a topic's raw lines as ``payload``. If ``day`` is given, only that partition is listed."""
        base_path = StoragePath(self.spark, self.root) / topic
        folder = (
            base_path / f"year={day.year:04}/month={day.month:02}/day={day.day:02}"
            if day
            else base_path
        )
        if not folder.has_files():
            return _to_topic_lines(create_empty_df(self.spark, _LINE_SCHEMA), topic)
        reader = self.spark.read.schema(_LINE_SCHEMA).option("basePath", base_path.uri)
        return _to_topic_lines(
            reader.text(folder.uri, lineSep="\n").selectExpr(
                RAW_LINE_EXPR, *PARTITION_LEVELS
            ),
            topic,
        )

    def all_lines(self) -> DataFrame:
        """Read the raw lines of all topics."""
        return union_by_name(self.lines(topic) for topic in TOPICS)

    def typed_lines(self, schema: EventSchema) -> DataFrame:
        """Parse each line into the schema's columns, with ``readable`` flagging valid JSON objects.

        String columns accept any value, keeping non-strings as JSON text. Numeric columns are null unless
        the value is a JSON number of their type. A type mismatch in one field does not affect the others.
        """
        return _parse_lines(self.lines(schema.topic), schema)

    def table(self, name: str) -> DataFrame:
        return _filter_readable(self.typed_lines(LAKE_SCHEMAS[name]))

    def events(self, observation: Observation | str = "landed_events") -> DataFrame:
        """Union all event types, with their ``topic``. Columns missing from an event type are null.

        Lines that are not JSON objects are dropped and counted in the observation's ``unreadable_lines``.
        """
        parsed_df = union_by_name(self.typed_lines(schema) for schema in EVENT_SCHEMAS)
        events_df = parsed_df.observe(
            observation, expr("count_if(NOT readable) AS unreadable_lines")
        ).filter("readable")
        return events_df.select(
            *events_df.drop("readable", "event_ts", *ARRIVAL_COLUMNS).columns,
            "event_ts",
        )

    def stream(self, name: str) -> DataFrame:
        schema = LAKE_SCHEMAS[name]
        folder = StoragePath(self.spark, self.root) / schema.topic
        folder.make_folder()
        # Partition discovery needs the directories to exist at stream start, so parse the values from each file path.
        raw_df = file_stream_reader(self.spark).text(
            folder.uri, lineSep="\n", recursiveFileLookup=True
        )
        partition_cols = (
            regexp_extract("_metadata.file_path", rf".*/{level}=(\d+)/", 1)
            for level in PARTITION_LEVELS
        )
        return _filter_readable(
            _parse_lines(
                _to_topic_lines(
                    raw_df.select(expr(RAW_LINE_EXPR), *partition_cols), schema.topic
                ),
                schema,
            )
        )

    def as_stored(
        self, name: str, day: date | None = None, last_hour: int = 23
    ) -> DataFrame:
        schema = LAKE_SCHEMAS[name]
        fields_ddl = ", ".join(f"`{field.name}` VARIANT" for field in schema.fields)
        lines_df = (
            _filter_through_hour(self.lines(schema.topic, day), last_hour)
            if day
            else self.lines(schema.topic)
        )
        has_key_df = with_json_object(lines_df, f"STRUCT<{fields_ddl}>").select(
            *(
                isnotnull(f"event.`{field.name}`").alias(field.lake_column)
                for field in schema.fields
            )
        )
        # The first few lines usually contain every key. A full scan is only needed to confirm that one is missing.
        sample_rows = has_key_df.take(_SAMPLE_LINE_COUNT)
        missing_cols = [
            column
            for column in has_key_df.columns
            if not any(row[column] for row in sample_rows)
        ]
        if missing_cols and len(sample_rows) == _SAMPLE_LINE_COUNT:
            presence_flags = has_key_df.agg(*map(bool_or, missing_cols)).first()
            missing_cols = [
                column
                for column, is_present in zip(missing_cols, presence_flags)
                if not is_present
            ]
        return _filter_readable(_parse_lines(lines_df, schema)).drop(*missing_cols)

    def objects(self) -> DataFrame:
        """List the lake's files with the ``lake_objects`` schema, without opening them."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.root)
        )
        object_key = substring_index("path", "/", -(len(PARTITION_LEVELS) + 2))
        return files_df.select(
            object_key.alias("object_key"),
            col("length").alias("size_bytes"),
            from_micros(unix_micros("modificationTime")).alias("modified_at"),
        )


def _to_topic_lines(lines_df: DataFrame, topic: str) -> DataFrame:
    return lines_df.toDF("payload", *ARRIVAL_COLUMNS).select(
        lit(topic).alias("topic"), *ARRIVAL_COLUMNS, "payload"
    )


def _filter_through_hour(df: DataFrame, last_hour: int) -> DataFrame:
    return df.filter(col("land_hour") <= f"{last_hour:02}")


def _parse_lines(lines_df: DataFrame, schema: EventSchema) -> DataFrame:
    columns = (
        expr(f"{field_value(field)} AS {field.lake_column}") for field in schema.fields
    )
    parsed_df = with_json_object(lines_df, event_struct(schema))
    return parsed_df.select(
        "topic", isnotnull("event").alias("readable"), *columns, *ARRIVAL_COLUMNS
    )


def _filter_readable(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("readable").drop("topic", "readable")
