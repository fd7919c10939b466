"""Order-dependent calculations that stay parallel under data skew.

A window partitioned by key sorts all of a key's rows in one task. These operators split each key's rows
into blocks along the sort order, process each block separately, and pass only one summary row per block
through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    isnotnull,
    lag,
    log1p,
    signum,
)

from shoplake.functions.times import MINUTE, floor_div
from shoplake.operators.frames import union_by_name

Aggregate = Callable[[str], Column]

_POSITIONS_PER_BLOCK = 4096
_BLOCKS_PER_LOG_UNIT = 2048
_TIME_PER_BLOCK = 5 * MINUTE


def time_block(is_skewed: bool) -> Column | None:
    """Return a ``block`` for ``running`` that buckets ``micros`` into fixed intervals for skewed keys, else None."""
    return floor_div(col("micros"), _TIME_PER_BLOCK) if is_skewed else None


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    value_column: str,
    aggregate: Aggregate,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``running``, the cumulative aggregate of ``value_column`` per key, with the current row if ``inclusive``.

    ``block`` must be non-decreasing along ``order_by``, whose columns must not be null. ``aggregate`` must be
    able to merge its own partial results, like ``sum``, ``min`` and ``max``. ``df`` is scanned twice unless
    ``block`` is None, which is intended for keys known to have few rows.
    """
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    if block is None:
        running_window = (
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*frame)
        )
        return df.withColumn("running", aggregate(value_column).over(running_window))

    df = df.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each block with an extra row that holds the aggregate of all preceding blocks and sorts first.
    seed_rows = (
        df.groupBy(*keys, "_block")
        .agg(aggregate(value_column).alias(value_column))
        .withColumn(value_column, aggregate(value_column).over(preceding_window))
        .filter(isnotnull(value_column))
    )
    totals = running(
        union_by_name([df, seed_rows]),
        [*keys, "_block"],
        order_by,
        None,
        value_column,
        aggregate,
        inclusive,
    )
    return totals.filter(isnotnull(order_by[0])).drop("_block")


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    aggregates: Mapping[str, Aggregate],
    max_gap: int = 0,
) -> DataFrame:
    """Return one row per maximal run of integer positions (gaps and islands), from ``run_start`` to ``run_end``.

    A run ends when more than ``max_gap`` consecutive positions are missing.
    Positions must be unique within a key. ``aggregates`` maps column names to the aggregate functions
    applied over each run; each function must be able to merge its own partial results.
    """

    def merge_runs(runs: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy("run_start")
        gap = col("run_start") - lag("run_end").over(window) - 1
        return (
            runs.withColumn("_run", count_if(gap > max_gap).over(window))
            .groupBy(*partition_by, "_run")
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                *(
                    aggregate(name).alias(name)
                    for name, aggregate in aggregates.items()
                ),
            )
            .drop("_run")
        )

    position = col(position_column)
    single_row_runs = df.withColumns(
        {
            "run_start": position,
            "run_end": position,
            "_block": floor_div(position, _POSITIONS_PER_BLOCK),
        }
    )
    return merge_runs(merge_runs(single_row_runs, [*keys, "_block"]), keys)


def exact_quantiles(
    counts: DataFrame, key: str, value_column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per non-null ``key``, one column per name in ``quantiles``.

    ``counts`` has one row per key and distinct value, with its ``count``, and is scanned twice. A log-scale
    histogram identifies the few blocks that contain the target ranks, so only those are sorted.
    """
    value = col(value_column)
    counts = counts.withColumn(
        "_block", floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    )
    ranks = {name: f"({q}D * (total - 1))" for name, q in quantiles.items()}
    key_window = Window.partitionBy(key)
    target_blocks = (
        counts.groupBy(key, "_block")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(key_window),
                "through": F.sum("size").over(key_window.orderBy("_block")),
            }
        )
        .filter(
            " OR ".join(
                f"ceil({rank}) >= through - size AND floor({rank}) < through"
                for rank in ranks.values()
            )
        )
        .selectExpr(key, "_block", "total", "through - size AS skipped")
    )
    block_window = Window.partitionBy(key, "_block").orderBy(value_column)
    quantile_exprs = []
    for name, rank in ranks.items():
        low, high = (
            f"min(IF(through > {round_func}({rank}), {value_column}, NULL))"
            for round_func in ("floor", "ceil")
        )
        quantile_exprs.append(
            expr(f"{low} + ({high} - {low}) * ({rank} - floor({rank}))").alias(name)
        )
    return (
        counts.join(target_blocks, [key, "_block"])
        .withColumn("through", col("skipped") + F.sum("count").over(block_window))
        .groupBy(key, "total")
        .agg(*quantile_exprs)
        .drop("total")
    )
