"""Outputs for downstream tools: single CSV files and date-partitioned tables."""

from __future__ import annotations

import csv
import io
import shutil
import uuid
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructField, StructType

from shoplake.operators.ordered import running
from shoplake.session import ship_library
from shoplake.sources.storage import StoragePath

# RFC 4180 quoting, with whitespace preserved. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_BYTES_FOR_ONE_READER = 128 << 20
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OUTPUT_MARKER = "_shoplake_output"


def write_csv_file(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` in row order to a single CSV file, overwriting any existing file, and return its path.

    Rows are computed, sorted and formatted in parallel. On a shared mount, tasks then copy the part files to their
    offsets in the output. File systems that support concat, such as HDFS, merge them natively. Otherwise, the
    parts are streamed sequentially through the driver.
    In single-column output, a null is written as an empty line.
    """
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    records_df = df.select(coalesce(to_csv(struct("*"), _CSV_OPTIONS), lit("")))
    target_dir = StoragePath(df.sparkSession, folder)
    with target_dir.scratch() as temp_dir:
        records_df.write.option("maxRecordsPerFile", 0).text(
            temp_dir.uri, compression="none", lineSep="\n"
        )
        _join_parts(df.sparkSession, header.getvalue().encode(), temp_dir).move_to(
            target_dir / file_name
        )
    return (target_dir / file_name).uri


def _join_parts(spark: SparkSession, header: bytes, draft: StoragePath) -> StoragePath:
    """Concatenate ``header`` and the part files in ``draft``, in order, into a new file in that directory."""
    sorted_parts = sorted(
        draft.children(), key=lambda part: int(part.name.split("-")[1])
    )
    sizes = {part: size for part in sorted_parts if (size := part.size())}
    *offsets, expected_size = accumulate(sizes.values(), initial=len(header))
    parts, merged_file = list(sizes), draft / "whole"
    if parts and (path := merged_file.mounted_path()):
        draft.put_bytes(merged_file.name, header)
        ship_library(spark)
        part_offsets = [
            (part.mounted_path(), offset) for part, offset in zip(parts, offsets)
        ]
        spark.sparkContext.parallelize(part_offsets, len(part_offsets)).foreach(
            partial(_write_part_at_offset, path)
        )
    elif parts and merged_file.can_concat():
        draft.put_bytes(merged_file.name, header)
        merged_file.concat(parts)
    else:
        draft.put_bytes(merged_file.name, header, then=parts)
    if merged_file.size() != expected_size:
        raise OSError(
            f"{merged_file.uri} has {merged_file.size()} bytes instead of {expected_size}."
        )
    return merged_file


def _write_part_at_offset(path: str, piece: tuple[str, int]) -> None:
    """Copy a part file to its offset in the file at ``path``. Idempotent, so task retries are safe."""
    part_path, offset = piece
    with open(part_path, "rb") as source, open(path, "r+b") as target:
        target.seek(offset)
        shutil.copyfileobj(source, target)


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file produced by ``write_csv_file``, returning the rows exactly as they were written."""
    # With the default nullValue, the reader would also turn quoted empty strings into null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    positional_schema = StructType(
        [StructField(f"column{i}", field.dataType) for i, field in enumerate(schema)]
    )
    # Spark's CSV reader skips empty lines, and reads a multiLine file in a single task.
    if len(schema) > 1 and StoragePath(spark, path).size() <= _BYTES_FOR_ONE_READER:
        return (
            spark.read.schema(positional_schema)
            .options(**options, header=True)
            .csv(path)
            .toDF(*schema.names)
        )
    fields = when(
        col("record") != "", from_csv("record", positional_schema.toDDL(), options)
    )
    return (
        _read_csv_records(spark, path)
        .select(fields.alias("fields"))
        .select("fields.*")
        .toDF(*schema.names)
    )


def _read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` after the header, in order. A line starts a record if the preceding quote count is even."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        struct(
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id(),
        ).alias("line"),
        regexp_count("value", lit('"')).cast("long").alias("quotes"),
    )
    split = col("line.split")
    starts_record = ((col("running") - col("quotes")) % 2 == 0).cast("long")
    flagged_df = running(lines_df, [], ["line"], split, "quotes", F.sum).select(
        "value", "line", starts_record.alias("opens")
    )
    return (
        running(flagged_df, [], ["line"], split, "opens", F.sum)
        .filter("running > 1")
        .groupBy("running")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(line, value))).value, '\n') AS record"
            )
        )
        .orderBy("running")
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    covered: DataFrame | None,
    **options: object,
) -> DataFrame:
    """Write a Parquet table partitioned by a date column, and return the table.

    Overwrites the partitions whose dates occur in ``covered``, or all partitions if it is None.
    Any of those with no data in ``rows`` is truncated. Nothing else under ``path`` is modified.
    Raises ``FileExistsError`` if the directory holds data but is not the output of an earlier call.
    """
    spark = rows.sparkSession
    table_dir = _claim_table_path(StoragePath(spark, path), column)
    stale_partitions = {
        child.name
        for child in table_dir.children()
        if child.name.startswith(f"{column}=")
    }
    if stale_partitions and covered is not None:
        stale_partitions &= _partition_names(covered, column)
    if stale_partitions:
        stale_partitions -= _partition_names(rows, column)
    rows.write.options(**options, partitionOverwriteMode="dynamic").parquet(
        path, "overwrite", column
    )
    for name in stale_partitions:
        rows.drop(column).limit(0).write.parquet((table_dir / name).uri, "overwrite")
    return spark.read.schema(rows.schema).parquet(path)


def _claim_table_path(table_dir: StoragePath, column: str) -> StoragePath:
    if not (table_dir / _OUTPUT_MARKER).exists():
        if table_dir.children():
            raise FileExistsError(
                f"{table_dir.uri} holds data that this job did not write."
            )
        table_dir.put_line(
            _OUTPUT_MARKER, f"Partitioned by {column}. Reruns replace partitions."
        )
    return table_dir


def _partition_names(rows: DataFrame, column: str) -> set[str]:
    days = rows.select(col(column).cast("string")).distinct().collect()
    return {f"{column}={day or _NULL_PARTITION}" for (day,) in days}
