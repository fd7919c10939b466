"""Size-balanced sharding that co-locates similar documents, using a k-d tree built only with Spark SQL functions.

Each node is split at the byte-weighted median of the metadata column with the widest range, until every leaf is
one shard. All nodes at a level share the same few aggregations. Medians are found by iterative histogram
refinement, so rows are never sorted and only one row per node is collected.

Ties in the split column are broken by group and then by id, so even a skewed source or group holding a third of
the corpus can be split to balance the shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    call_function,
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shoplake.llm.corpus import long_array
from shoplake.operators.ordered import running
from shoplake.operators.skew import join_stored
from shoplake.session import (
    checkpointed,
    checkpoint_with_aggregates,
    get_shuffle_partitions,
)

# A row's position on an axis is one integer. From high to low bits: coordinate, group hash, row hash.
_COORDINATE_BITS = 18
_GROUP_BITS = 28
_ROW_BITS = 16
_HISTOGRAM_BITS = 10
# Median tolerances, as fractions of the shard size: the first saves a pass, the second avoids splitting a group.
_CLOSE_ENOUGH, _WORTH_A_GROUP = 0.001, 0.02


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: str = "size",
    group: str | None = None,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a consecutive 0-based index per shard in a fixed pseudorandom order.

    The shard count is ``shards`` if given, or derived from ``target_bytes``; with too few rows some shards are empty.
    Numeric ``dimensions`` are split by value, and others between their distinct values. Nulls sort first, and a
    null or negative ``size`` counts as 0. Rows with the same ``group`` are co-located, unless that would move a
    split point by more than 2% of a shard. All rows and other columns are preserved, and duplicates get distinct slots.

    ``df`` is checkpointed and shuffled, so drop the text column first and join it back with ``write_shards``.
    """
    points, (total_bytes,) = checkpoint_with_aggregates(
        _to_weighted_points(df, dimensions, size, group),
        coalesce(F.sum("weight"), lit(0)),
    )
    shards = shards or max(1, -(-total_bytes // target_bytes))
    points = _with_coordinates(points, len(dimensions), grouped=group is not None)

    # A node's id is the index of its first shard; `nodes` maps each id to its shard count.
    points, nodes = points.withColumn("node", lit(0)), {0: shards}
    while nodes := {node: n_leaves for node, n_leaves in nodes.items() if n_leaves > 1}:
        points = _split_nodes(points, nodes, len(dimensions), total_bytes / shards)
        nodes = {
            child: count
            for node, n_leaves in nodes.items()
            for child, count in (
                (node, n_leaves // 2),
                (node + n_leaves // 2, n_leaves - n_leaves // 2),
            )
        }

    block = shiftright(
        "draw", 63 - (16 * get_shuffle_partitions(df) // shards).bit_length()
    )
    unit_counts = points.select("row", "node", "draw", lit(1).cast("long").alias("one"))
    return _unwrap_with_shard_slot(
        running(unit_counts, ["node"], ["draw"], block, "one", F.sum),
        col("node"),
        col("running") - 1,
    )


def write_shards(docs: DataFrame, assignments: DataFrame, folder: str) -> None:
    """Write ``docs`` to a new ``folder`` as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    Rows are joined to ``assignments`` on ``doc_id``. Rows sharing an id all get its lowest ``(shard, slot)``.
    """
    first_assignments = assignments.groupBy(col("doc_id").alias("id")).agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    joined = docs.select(struct("*").alias("row")).join(
        first_assignments, col("row.doc_id").eqNullSafe(col("id"))
    )
    partitioned = _unwrap_with_shard_slot(
        joined, col("place.shard"), col("place.slot")
    ).repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _unwrap_with_shard_slot(
    wrapped: DataFrame, shard: Column, slot: Column
) -> DataFrame:
    return wrapped.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def _to_weighted_points(
    df: DataFrame, dimensions: Sequence[str], size: str, group: str | None
) -> DataFrame:
    """Return each ``row`` with its ``weight``, group and row hashes, and numeric dimensions ``axis0``, ``axis1``..."""

    def encode_dimension(name: str) -> Column:
        if isinstance(df.select(name).schema[0].dataType, NumericType):
            # asinh gives a log-like scale, so a few outliers do not compress all other values into a narrow range.
            return asinh(when(F.abs(col(name).cast("double")) < 1e150, col(name)))
        return when(isnotnull(name), xxhash64(name).cast("double"))

    return df.select(
        struct("*").alias("row"),
        greatest(col(size).cast("long"), lit(0)).alias("weight"),
        xxhash64(lit("group"), group or "doc_id").alias("group"),
        xxhash64("doc_id", size, *dimensions).alias("draw"),
        *(
            encode_dimension(name).alias(f"axis{axis}")
            for axis, name in enumerate(dimensions)
        ),
    )


def _with_coordinates(points: DataFrame, n_axes: int, grouped: bool) -> DataFrame:
    """Min-max scale the axes into integer ``coordinates``. Grouped rows take their group's minimum on each axis."""
    axis_cols = [f"axis{axis}" for axis in range(n_axes)]
    extents = points.agg(
        *(struct(F.min(name), F.max(name)) for name in axis_cols)
    ).first()
    for name, (low, high) in zip(axis_cols, extents):
        scaled = try_divide(col(name) - low, lit(high).cast("double") - low)
        points = points.withColumn(
            name, coalesce(floor(scaled * ((1 << _COORDINATE_BITS) - 2)) + 1, lit(0))
        )
    if grouped:
        min_exprs = (F.min(name).alias(f"lowest_{name}") for name in axis_cols)
        groups = (
            points.groupBy("group")
            .agg(F.count("*").alias("rows"), *min_exprs)
            .filter("rows > 1")
            .drop("rows")
        )
        points = join_stored(points, groups, ["group"])
        points = points.withColumns(
            {name: coalesce(f"lowest_{name}", name) for name in axis_cols}
        )
    return checkpointed(
        points.select(
            "row", "weight", "group", "draw", array(*axis_cols).alias("coordinates")
        )
    )


def _split_nodes(
    points: DataFrame, nodes: Mapping[int, int], n_axes: int, shard_bytes: float
) -> DataFrame:
    """Split each of ``nodes``, reassigning points at or above the split point to its right child."""
    active_points = points.filter(_lookup_by_node(nodes).isNotNull())
    widths = (
        F.max(get("coordinates", axis)) - F.min(get("coordinates", axis))
        for axis in range(n_axes)
    )
    extents = (
        active_points.groupBy("node").agg(F.sum("weight"), array(*widths)).collect()
    )
    split_axis = _lookup_by_node(
        {node: spread.index(max(spread)) for node, _, spread in extents}
    )
    position = (
        shiftleft(get("coordinates", split_axis.cast("int")), _GROUP_BITS + _ROW_BITS)
        + shiftleft(shiftrightunsigned("group", 64 - _GROUP_BITS), _ROW_BITS)
        + col("draw").bitwiseAND((1 << _ROW_BITS) - 1)
    )
    target_weights = {
        node: weight * (nodes[node] // 2) // nodes[node] for node, weight, _ in extents
    }
    splits = _weighted_medians(
        active_points.select("node", "weight", position.alias("position")),
        target_weights,
        shard_bytes,
    )
    child_offset = when(
        position >= _lookup_by_node(splits), shiftright(_lookup_by_node(nodes), 1)
    ).otherwise(0)
    return points.withColumn("node", (col("node") + child_offset).cast("int"))


def _weighted_medians(
    points: DataFrame, target_weights: Mapping[int, int], shard_bytes: float
) -> dict[int, int]:
    """Find a split position for each node such that the total weight below it approximates the node's target."""
    splits, target_weights = {}, dict(target_weights)
    ranges = dict.fromkeys(
        target_weights, (0, (1 << (_COORDINATE_BITS + _GROUP_BITS + _ROW_BITS)) - 1)
    )
    while ranges:
        lows, highs = (
            {node: bounds[i] for node, bounds in ranges.items()} for i in (0, 1)
        )
        bin_bits = _lookup_by_node(
            {node: _cell_bits(*bounds) for node, bounds in ranges.items()}
        )
        median_bins = (
            points.filter(
                col("position").between(_lookup_by_node(lows), _lookup_by_node(highs))
            )
            .groupBy(
                "node",
                call_function(
                    "shiftright", col("position"), bin_bits.cast("int")
                ).alias("cell"),
            )
            .agg(
                F.sum("weight").alias("weight"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
            .withColumn(
                "excess",
                F.sum("weight").over(Window.partitionBy("node").orderBy("cell"))
                - _lookup_by_node(target_weights),
            )
            .filter("excess > 0 AND excess <= weight")
        )
        ranges = {}
        for node, _, weight, low, high, excess in median_bins.collect():
            deficit = weight - excess
            is_single_group = low >> _ROW_BITS == high >> _ROW_BITS
            if low == high or min(deficit, excess) <= shard_bytes * (
                _WORTH_A_GROUP if is_single_group else _CLOSE_ENOUGH
            ):
                splits[node] = low if deficit <= excess else high + 1
            else:
                ranges[node], target_weights[node] = (low, high), deficit
    return splits


def _cell_bits(low: int, high: int) -> int:
    """Return the histogram bin width, in bits, for a range. Bins split a group only if the range holds no other."""
    return max(
        (high - low).bit_length() - _HISTOGRAM_BITS,
        0 if low >> _ROW_BITS == high >> _ROW_BITS else _ROW_BITS,
    )


def _lookup_by_node(values: Mapping[int, int]) -> Column:
    """Look up each row's node in ``values``, returning null if it is missing."""
    return get(
        long_array([values.get(node) for node in range(max(values, default=0) + 1)]),
        "node",
    )
