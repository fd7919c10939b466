"""Corpus readers and Spark helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    desc,
    from_json,
    get,
    inline,
    lag,
    lit,
    make_valid_utf8,
    percentile_approx,
    struct,
    when,
)

from shoplake.session import get_shuffle_partitions
from shoplake.sources.storage import StoragePath
from shoplake.sources.tables import table_path

# A Parquet file below this size usually has one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned to spread the work across all cores."""
    path = StoragePath(spark, table_path(data_dir, "documents"))
    docs = spark.read.parquet(path.uri)
    if path.is_file() and path.size() < _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(text, lit(""))


def valid_utf8_text(text: Column | str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so that it is safe to decode."""
    return make_valid_utf8(text_or_empty(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``valid_utf8_text``, so no other column is shuffled or collides with a helper column."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Nulls are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<bigint>`` column, passed to Spark as a single literal regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def with_predecessor(df: DataFrame) -> DataFrame:
    """Pair each row (``own``) with the previous row in ``doc_id`` order (``predecessor``).

    The lowest id wraps around to the highest. Rows are range-partitioned by id in one shuffle, and the last row of
    each partition is replicated to the next, so each task only processes its own range. Null ids sort first, and
    ties are broken by the remaining columns.
    """
    n_ranges = get_shuffle_partitions(df)
    quantiles = from_json(
        lit(json.dumps([(i + 1) / n_ranges for i in range(n_ranges)])), "array<double>"
    )
    sort_key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    (split_points,) = df.agg(
        percentile_approx(sort_key, quantiles, max(10_000, 4 * n_ranges))
    ).first()
    # Percentiles are computed as doubles, so they may not match actual ids.
    max_ids_df = df.groupBy(_count_below(sort_key, split_points or [0])).agg(
        F.max(sort_key)
    )
    bounds = sorted(max_id for _, max_id in max_ids_df.collect()) or [0]

    keyed_df = df.select(
        struct("*").alias("own"),
        sort_key.alias("place"),
        _count_below(sort_key, bounds).alias("home"),
    )
    primary = struct(col("home").alias("range"), lit(False).alias("guest"))
    replica = struct(
        ((col("home") + 1) % len(bounds)).alias("range"), lit(True).alias("guest")
    )
    targets = when(
        col("place") == get(long_array(bounds), "home"), array(primary, replica)
    ).otherwise(array(primary))
    window = Window.partitionBy("range").orderBy(desc("guest"), "place", "own")
    return (
        keyed_df.select("own", "place", inline(targets))
        .repartitionById(len(bounds), "range")
        .select("own", lag("own").over(window).alias("predecessor"), "guest")
        .filter(~col("guest"))
        .drop("guest")
    )


def _count_below(value: Column, sorted_values: Sequence[int]) -> Column:
    """Count the ascending ``sorted_values`` that are less than ``value``, using binary search."""
    sorted_array = long_array(sorted_values)
    steps = array(
        *(lit(1 << power) for power in reversed(range(len(sorted_values).bit_length())))
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
