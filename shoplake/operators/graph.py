"""Iterative graph algorithms implemented with joins and aggregations. Adjacency lists are never collected."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit

from shoplake.operators.skew import get_hot_key_threshold, join_stored
from shoplake.session import (
    cached,
    checkpointed,
    checkpoint_with_aggregates,
    get_shuffle_partitions,
)

_STEPS_PER_CYCLE = 5
# Extrapolation can stall on some graphs, so later cycles use plain power iteration, which always converges.
_EXTRAPOLATED_CYCLES = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(node, other)`` to the smallest node in its connected component.

    That smallest node, the ``root``, has no row of its own. Uses the alternating star algorithm of
    Kiveris et al. (2014), which converges in a logarithmic number of iterations even for a long chain.
    """
    # Orient every edge from the larger node to the smaller.
    directed_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    directed_edges = checkpointed(directed_edges.distinct())
    while True:
        symmetric_edges = directed_edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        node_stats = symmetric_edges.groupBy("centre").agg(
            F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
        )
        # At convergence, every node with a smaller neighbour has degree 1.
        unconverged, (unconverged_count,) = checkpoint_with_aggregates(
            node_stats.filter("smallest < centre AND degree > 1"), F.count("*")
        )
        if not unconverged_count:
            return directed_edges
        large_star_edges = join_stored(
            directed_edges,
            unconverged.selectExpr("centre AS root", "smallest"),
            ["root"],
        ).selectExpr("node", "coalesce(smallest, root) AS root")
        edges_with_min_root = join_stored(
            large_star_edges,
            large_star_edges.groupBy("node").agg(F.min("root").alias("smallest")),
            ["node"],
        )
        directed_edges = checkpointed(
            edges_with_min_root.selectExpr(
                "IF(root = smallest, node, root) AS node", "smallest AS root"
            ).distinct()
        )


def page_rank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, within ``tolerance`` of its exact stationary probability.

    ``transitions`` has columns ``(source, target, chance)``. Outgoing probabilities sum to 1, or to 0 for a
    dangling node, and every node has exactly one self-loop row. With probability ``damping`` the random walk
    follows a transition; otherwise, and at a dangling node, it teleports to a random node.

    Every few steps, iteration restarts from the combination of those iterates that minimizes the residual (reduced
    rank extrapolation; Sidi 2008), which saves most passes over the transitions.
    """
    step_cols = [f"step{i}" for i in range(_STEPS_PER_CYCLE + 1)]
    residuals = [
        f"({next_col} - {prev_col})" for prev_col, next_col in pairwise(step_cols)
    ]
    gram_sql = ", ".join(
        f"sum({left} * {right})" for left in residuals for right in residuals
    )
    convergence_aggs = [
        expr(f"max(abs({residuals[-1]}))"),
        F.sum(step_cols[-1]),
        expr(f"array({gram_sql})"),
    ]
    # A residual acts as an error in the node's teleport weight, 1 - damping. Scores are linear in those
    # weights, so a relative bound on every residual holds for every score; normalizing can double it.
    convergence_threshold = (1 - damping) * tolerance / (2 + tolerance)

    # Partition and cache the transitions once so that only the scores are shuffled.
    with cached(_partition_by_source(transitions)) as partitioned_transitions:
        nodes = partitioned_transitions.filter("source = target").drop(
            "target", "chance", "lane"
        )
        scores = nodes.withColumn(step_cols[0], lit(1.0))
        for cycle in count():
            for step_col in step_cols[1:]:
                scores = _power_iteration_step(
                    partitioned_transitions, scores, step_col, damping
                )
            scores, (max_residual, total_score, gram_entries) = (
                checkpoint_with_aggregates(scores, *convergence_aggs)
            )
            if total_score is None or max_residual <= convergence_threshold:
                return scores.select(
                    col("source").alias("node"),
                    (col(step_cols[-1]) / total_score).alias("score"),
                )
            restart_score = col(step_cols[-1])
            if cycle < _EXTRAPOLATED_CYCLES:
                restart_score = sum(
                    weight * col(step_col)
                    for weight, step_col in zip(
                        _extrapolation_weights(gram_entries), step_cols[1:]
                    )
                )
            scores = scores.select(*nodes.columns, restart_score.alias(step_cols[0]))


def _partition_by_source(transitions: DataFrame) -> DataFrame:
    """Partition the transitions by source. If there are hot keys, add a salt (``lane``) and salt count (``lanes``)."""
    salt_counts = transitions.groupBy("source").agg(
        ceil(F.count("*") / get_hot_key_threshold(transitions)).alias("lanes")
    )
    if (hot_sources := checkpointed(salt_counts.filter("lanes > 1"))).isEmpty():
        return transitions.repartition(get_shuffle_partitions(transitions), "source")
    return (
        join_stored(transitions, hot_sources, ["source"])
        .fillna(1, "lanes")
        .withColumn("lane", expr("pmod(xxhash64(target), lanes)"))
        .repartition(get_shuffle_partitions(transitions), "source", "lane")
    )


def _power_iteration_step(
    transitions: DataFrame, scores: DataFrame, step_col: str, damping: float
) -> DataFrame:
    """Run one power iteration on the last column of ``scores`` and append the result as ``step_col``."""
    previous_cols = scores.columns[1:]
    join_keys = ["source"]
    if "lanes" in previous_cols:
        scores = scores.withColumn("lane", expr("explode(sequence(0L, lanes - 1))"))
        join_keys = ["source", "lane"]
    return (
        transitions.drop("lanes")
        .join(scores.hint("shuffle_hash"), join_keys)
        .groupBy("target")
        .agg(
            *(
                expr(f"sum(IF(source = target, {name}, 0)) AS {name}")
                for name in previous_cols
            ),
            expr(
                f"{1 - damping}D + {damping}D * sum({previous_cols[-1]} * chance) AS {step_col}"
            ),
        )
        .withColumnRenamed("target", "source")
    )


def _extrapolation_weights(gram_entries: list[float]) -> list[float]:
    """Return the weights, summing to 1, that minimize the squared norm of the weighted sum of a cycle's residuals."""
    gram_matrix = np.reshape(gram_entries, (_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    # Ridge regularization keeps the system solvable when the residuals are collinear.
    weights = np.linalg.solve(
        gram_matrix / gram_matrix.trace() + 1e-12 * np.eye(len(gram_matrix)),
        np.ones(len(gram_matrix)),
    )
    return (weights / weights.sum()).tolist()
