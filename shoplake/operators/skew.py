"""Skew handling for per-key operations, with a cheap plan for regular keys and a separate plan for hot keys.

Most customers and sessions have few rows and need only a single shuffle by key. A few hot keys, such as
the guest account or a crawler's session, can make up a large share of the table and must stay distributed
across many tasks. Both plans are exact, so the choice affects performance but never the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
)

from shoplake.session import checkpoint_with_aggregates, get_shuffle_partitions

# Approximate row count at which a key is considered hot.
CROWDED_ROWS_SETTING = "spark.shoplake.crowdedKeyRows"
DEFAULT_CROWDED_ROWS = 30_000
# Approximate maximum number of rows per task for regular keys.
TASK_ROWS_SETTING = "spark.shoplake.taskRows"
DEFAULT_TASK_ROWS = 200_000
# Maximum measured size, in bytes, of a table that can be broadcast.
BROADCAST_BYTES_SETTING = "spark.shoplake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_MAX_LISTED_KEYS = 20_000
# Expected sample size for a key at the hot key threshold, large enough that a key twice that size is not missed.
_SIGHTINGS = 100


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the session's row count threshold for hot keys."""
    return int(
        rows.sparkSession.conf.get(CROWDED_ROWS_SETTING, str(DEFAULT_CROWDED_ROWS))
    )


def get_max_rows_per_task(rows: DataFrame) -> int:
    """Return the session's approximate maximum number of rows per task."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_parallelism(rows: DataFrame) -> int:
    """Return the number of shuffle tasks that can run concurrently in this session."""
    return min(
        get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    min_tasks: int = 0,
) -> DataFrame:
    """Apply ``transform(rows, is_hot)`` separately to regular and hot keys, and union the results.

    All rows for a given key are passed to the same call.
    Regular rows are partitioned by ``keys``, so per-key aggregations and windows need no further shuffle.
    The partition count scales with the row count to bound memory per task. Use ``min_tasks`` to set a
    minimum for transforms with high fan-out.
    Hot key rows are not repartitioned, and ``transform`` must not shuffle an entire hot key into one task.
    If there are more than ``_MAX_LISTED_KEYS`` hot keys, all keys are treated as hot.

    ``rows`` is scanned up to three times, so call this before any expensive parsing.
    """
    hot_key_hashes, regular_row_count = _sample_hot_keys(rows, keys)
    if not hot_key_hashes:
        return transform(
            _repartition_by_keys(rows, keys, regular_row_count, min_tasks), False
        )
    if len(hot_key_hashes) > _MAX_LISTED_KEYS:
        return transform(rows, True)
    is_hot = _key_hash_in(keys, hot_key_hashes)
    regular_rows = _repartition_by_keys(
        rows.filter(~is_hot), keys, regular_row_count, min_tasks
    )
    return transform(regular_rows, False).unionByName(
        transform(rows.filter(is_hot), True)
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` table of any size that has at most one row per key.

    Hot keys avoid the shuffle through a broadcast join, with one lookup row per key. If there are too many hot
    keys, only the most frequent are broadcast, so no shuffled key accounts for more than 1/20,000 of the rows.
    """
    hot_key_hashes, _ = _sample_hot_keys(rows, keys)
    if not hot_key_hashes:
        return rows.join(lookup, keys, "left")
    is_hot = _key_hash_in(keys, hot_key_hashes[:_MAX_LISTED_KEYS])
    joined_hot_rows = rows.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), keys, "left"
    )
    return rows.filter(~is_hot).join(lookup, keys, "left").unionByName(joined_hot_rows)


def join_stored(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Like ``join_lookup``, but checkpoint ``lookup`` to avoid recomputing it, and broadcast it if small enough."""
    lookup, can_broadcast = _checkpoint_and_check_size(lookup)
    return (
        rows.join(broadcast(lookup), keys, "left")
        if can_broadcast
        else join_lookup(rows, lookup, keys)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join. Hint a broadcast join if it fits, otherwise a shuffle hash join."""
    rows, can_broadcast = _checkpoint_and_check_size(rows)
    return broadcast(rows) if can_broadcast else rows.hint("shuffle_hash")


class SaltingPlan(NamedTuple):
    """Each row's task ID (``task``), the task count (``tasks``) and an optional hot row predicate (``crowded``)."""

    task: Column
    tasks: int
    crowded: Column | None


def plan_salting(
    rows: DataFrame, key: str, salt_cols: Sequence[str], rows_per_bucket: int
) -> SaltingPlan:
    """Assign each ``key`` to one task, salting hot keys into buckets of about ``rows_per_bucket`` rows.

    Rows with the same ``key`` and ``salt_cols`` go to the same task. Rows whose ``salt_cols`` value is itself hot
    match the plan's ``crowded`` predicate. They are excluded from bucket sizing, so they must be pre-aggregated
    before repartitioning. Scans ``rows`` once.
    """
    threshold = get_hot_key_threshold(rows)
    fraction = min(1.0, _SIGHTINGS / threshold)
    sample = rows.sample(fraction, seed=1).selectExpr(
        f"{_key_hash_sql([key])} AS key", f"{_key_hash_sql(salt_cols)} AS identity"
    )
    hot_counts = (
        sample.rollup("key", "identity")
        .count()
        .filter(isnull("key") | (col("count") >= threshold * fraction))
    )
    key_sizes = {}
    preaggregated_counts = Counter()
    hot_salt_hashes = []
    for key_hash, salt_hash, count in hot_counts.orderBy(
        desc("count"), "key", "identity"
    ).take(_MAX_LISTED_KEYS):
        if salt_hash is None:
            key_sizes[key_hash] = count / fraction
        else:
            preaggregated_counts[key_hash] += count / fraction
            hot_salt_hashes.append(salt_hash)

    # Regular keys share the lowest task IDs. Each hot key gets a dedicated range after those.
    total_rows = key_sizes.pop(None, 0)
    num_tasks = max(
        get_shuffle_parallelism(rows),
        math.ceil((total_rows - sum(key_sizes.values())) / get_max_rows_per_task(rows)),
    )
    task_id = expr(f"pmod({_key_hash_sql([key])}, {num_tasks})")
    task_range_entries = []
    for key_hash, size in key_sizes.items():
        num_buckets = max(
            1,
            math.ceil(
                (size - preaggregated_counts[key_hash])
                / max(rows_per_bucket, threshold)
            ),
        )
        task_range_entries.append(
            f"{key_hash}L, named_struct('first', {num_tasks}, 'slices', {num_buckets})"
        )
        num_tasks += num_buckets
    if task_range_entries:
        task_range = expr(
            f"map({', '.join(task_range_entries)})[{_key_hash_sql([key])}]"
        )
        task_id = coalesce(
            task_range["first"]
            + pmod(expr(_key_hash_sql(salt_cols)), task_range["slices"]),
            task_id,
        )
    return SaltingPlan(
        task_id.cast("int"),
        num_tasks,
        _key_hash_in(salt_cols, hot_salt_hashes) if hot_salt_hashes else None,
    )


def _checkpoint_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``rows`` and whether their estimated size is within the broadcast threshold."""
    row_bytes = lit(8 + 8 * len(rows.columns)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif "<" in dtype:
            # An 8-byte element of a complex type takes at least 3 bytes when cast to a string.
            row_bytes += 3 * coalesce(octet_length(col(name).cast("string")), lit(0))
    checkpointed_rows, (size_bytes,) = checkpoint_with_aggregates(
        rows, F.sum(row_bytes)
    )
    return checkpointed_rows, (size_bytes or 0) <= int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _key_hash_in(keys: Sequence[str], key_hashes: Sequence[int]) -> Column:
    return expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int, min_tasks: int
) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``row_count`` to bound partition size."""
    parallelism = get_shuffle_parallelism(rows)
    num_waves = math.ceil(row_count / (get_max_rows_per_task(rows) * parallelism))
    num_tasks = max(num_waves * parallelism if num_waves > 1 else 0, min_tasks)
    # Without an explicit count, AQE coalesces partitions by compressed size, which only suits small inputs.
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def _sample_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[list[int], int]:
    """Return the hot key hashes, most frequent first, and the estimated total row count of all other keys.

    Returns at most ``_MAX_LISTED_KEYS + 1`` hashes, so callers can detect that the limit was exceeded.
    """
    threshold = get_hot_key_threshold(rows)
    fraction = min(1.0, _SIGHTINGS / threshold)
    # Key hashes are never null, so the null row is the rollup's grand total. It sorts first.
    sample_counts = (
        rows.sample(fraction, seed=1)
        .selectExpr(f"{_key_hash_sql(keys)} AS digest")
        .rollup("digest")
        .count()
    )
    hot_counts = sample_counts.filter(
        isnull("digest") | (col("count") >= threshold * fraction)
    )
    counts_by_hash = dict(
        hot_counts.orderBy(desc("count"), "digest").take(_MAX_LISTED_KEYS + 2)
    )
    sample_size = counts_by_hash.pop(None, 0)
    return list(counts_by_hash), round(
        (sample_size - sum(counts_by_hash.values())) / fraction
    )
