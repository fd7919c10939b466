"""Operators that evaluate sampled time series at fixed intervals.

Evaluation times are indexed by ``tick``: tick n is n * 15 seconds after the Unix epoch. Each series is
partitioned into blocks of ticks, and samples near the end of a block are replicated to the next block, whose
windows overlap them. No task has to sort an entire series, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
)

from shoplake.functions.times import MINUTE, SECOND, floor_div, from_micros, to_micros
from shoplake.operators.ordered import running
from shoplake.session import checkpoint_with_aggregates, get_shuffle_partitions

STEP = 15 * SECOND
# Maximum time a sample is forward-filled when no newer sample replaces it.
LOOKBACK = 5 * MINUTE
TICKS_PER_BLOCK = 120


def ceil_to_tick(micros: Column) -> Column:
    """Return the first tick at or after ``micros``."""
    return floor_div(micros + (STEP - 1), STEP)


def tick_to_timestamp(tick_col: str = "tick") -> Column:
    """Convert a tick column to a timestamp."""
    return from_micros(col(tick_col) * STEP)


def with_eval_ts(df: DataFrame) -> DataFrame:
    """Replace the ``tick`` column with its timestamp, ``eval_ts``."""
    return df.withColumn("tick", tick_to_timestamp()).withColumnRenamed(
        "tick", "eval_ts"
    )


def get_latest_values_per_tick(
    samples: DataFrame, series_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the latest non-null ``value_col`` per series and tick, ignoring samples older than ``LOOKBACK``."""
    latest_per_tick = (
        samples.filter(isnotnull(value_col))
        .withColumn("micros", to_micros(col("ts")))
        .groupBy(*series_cols, ceil_to_tick(col("micros")).alias("first_tick"))
        .agg(
            max_by(value_col, "micros").alias(value_col),
            floor_div(F.max("micros") + LOOKBACK, STEP).alias("last_tick"),
        )
    )
    next_sample_tick = lead("first_tick").over(
        Window.partitionBy(*_block_key(series_cols)).orderBy("first_tick")
    )
    return (
        _explode_to_blocks(latest_per_tick, series_cols)
        .withColumn("to_tick", least("to_tick", next_sample_tick - 1))
        .filter("from_tick <= to_tick")
        .select(
            *series_cols,
            expr("explode(sequence(from_tick, to_tick)) AS tick"),
            value_col,
        )
    )


def counter_rates(
    samples: DataFrame, series_cols: Sequence[str], value_col: str, window_micros: int
) -> DataFrame:
    """Compute a counter's per-second rate for each series and tick over a trailing window of ``window_micros``.

    A rate requires at least two samples in the window, bounds inclusive. A decrease is treated as a counter reset.
    The increase between the first and last sample is extrapolated to the window bounds, or by only half the average
    sample interval where the series appears to start or end. The counter is never extrapolated back below zero.
    """
    micros = col("micros")
    points = (
        samples.filter(isnotnull(value_col))
        .select(
            *series_cols,
            to_micros(col("ts")).alias("micros"),
            col(value_col).alias("value"),
        )
        .distinct()
        .withColumns(
            {
                "first_tick": ceil_to_tick(micros),
                "last_tick": floor_div(micros + window_micros, STEP),
            }
        )
    )
    # With a running sample count and a cumulative reset correction, each window needs only its first and
    # last sample. About two rows per sample reach the aggregation, regardless of window length.
    block_window = Window.partitionBy(*_block_key(series_cols)).orderBy("micros")
    window_stats = (
        _explode_to_blocks(points, series_cols)
        .withColumns(
            {
                "position": row_number().over(block_window),
                "previous_value": lag("value").over(block_window),
                "opens_after": lag("last_tick").over(block_window),
                "closes_before": lead("first_tick").over(block_window),
            }
        )
        .withColumn(
            "lost",
            expr("sum(IF(value < previous_value, previous_value, 0))").over(
                block_window
            ),
        )
        .withColumn("tick", expr("explode(sequence(from_tick, to_tick))"))
        .filter("coalesce(tick > opens_after OR tick < closes_before, true)")
        .groupBy(*_block_key(series_cols), "tick")
        .agg(
            expr("max(position) - min(position) AS gaps"),
            expr("max(micros) - min(micros) AS span"),
            expr(f"min(micros) - (tick * {STEP} - {window_micros}) AS head"),
            expr(f"tick * {STEP} - max(micros) AS tail"),
            expr("min_by(value, micros) AS opening"),
            expr(
                "greatest(max_by(value, micros) - min_by(value, micros) + (max(lost) - min(lost)), 0) AS growth"
            ),
        )
        .filter("gaps > 0")
    )
    head_sql, tail_sql = (
        f"IF(10 * {gap_col} * gaps >= 11 * span, span / gaps / 2, {gap_col})"
        for gap_col in ("head", "tail")
    )
    extrapolated_span_sql = (
        f"span + least({head_sql}, try_divide(span * opening, growth)) + {tail_sql}"
    )
    return window_stats.select(
        *series_cols,
        "tick",
        expr(
            f"growth * ({extrapolated_span_sql}) / span / {window_micros / SECOND}D AS rate"
        ),
    )


def running_totals(increments: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Build cumulative counters from increments with an ``added`` amount and a ``ts`` timestamp.

    Returns one row per series for every tick in the input's time range, including ticks with no increments.
    Each row has the ``running_total`` and the amount ``added`` since the previous tick.
    """
    tick = col("tick")
    by_tick = increments.groupBy(
        *series_cols, ceil_to_tick(to_micros(col("ts"))).alias("tick")
    )
    deltas, tick_bounds = checkpoint_with_aggregates(
        by_tick.agg(F.sum("added").alias("added")), F.min(tick), F.max(tick)
    )
    min_tick, max_tick = (bound or 0 for bound in tick_bounds)
    # Sum only the sparse deltas. Starting each block with a zero delta lets empty ticks be forward-filled afterwards.
    block_starts = (
        deltas.select(*series_cols)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({min_tick}L, {max_tick}L, {TICKS_PER_BLOCK})) AS tick",
            "0 AS added",
        )
    )
    block_deltas = (
        deltas.unionByName(block_starts)
        .groupBy(
            *series_cols,
            "tick",
            floor_div(tick - min_tick, TICKS_PER_BLOCK).alias("block"),
        )
        .agg(F.sum("added").alias("added"))
    )
    next_delta_tick = lead(tick).over(
        Window.partitionBy(*series_cols, "block").orderBy(tick)
    )
    block_end = min_tick + (col("block") + 1) * TICKS_PER_BLOCK
    return (
        running(block_deltas, series_cols, ["tick"], col("block"), "added", F.sum)
        .repartition(get_shuffle_partitions(increments), *series_cols, "block")
        .withColumn("until", least(next_delta_tick - 1, block_end - 1, lit(max_tick)))
        .selectExpr("*", "explode(sequence(tick, until)) AS shown")
        .selectExpr(
            *series_cols,
            "shown AS tick",
            "running AS running_total",
            "IF(shown = tick, added, 0) AS added",
        )
    )


def _block_key(series_cols: Sequence[str]) -> list[str]:
    # Lead with a hash: sorting is fastest when the first column's prefixes differ, and metric names often share one.
    return ["block_hash", *series_cols, "block"]


def _explode_to_blocks(samples: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Explode each sample into one row per block it overlaps, with its tick range clipped to that block."""
    block_size = TICKS_PER_BLOCK
    blocks = sequence(
        floor_div(col("first_tick"), block_size),
        floor_div(col("last_tick"), block_size),
    )
    return samples.withColumn("block", explode(blocks)).selectExpr(
        "*",
        f"xxhash64({', '.join(series_cols)}, block) AS block_hash",
        f"greatest(first_tick, block * {block_size}) AS from_tick",
        f"least(last_tick, block * {block_size} + {block_size - 1}) AS to_tick",
    )
