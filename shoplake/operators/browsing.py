"""Browsing session analytics. Views with a null or empty session id do not belong to a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    size,
    struct,
)

from shoplake.functions.times import ARRIVAL_COLUMNS, to_micros
from shoplake.functions.values import has_text, nulls_last
from shoplake.operators.frames import with_valid_event_time
from shoplake.operators.graph import connected_components, page_rank
from shoplake.operators.ordered import running, time_block
from shoplake.operators.skew import join_lookup, join_stored, apply_with_skew_split
from shoplake.session import checkpointed


def session_summary(views: DataFrame) -> DataFrame:
    """Return each session's start, end, depth, entry page and exit page. Redelivered views are deduplicated."""
    return apply_with_skew_split(
        views.filter(has_text(col("session_id"))).drop(*ARRIVAL_COLUMNS),
        ["session_id"],
        _summarize_sessions,
    )


def _summarize_sessions(views: DataFrame, crowded: bool) -> DataFrame:
    def count_distinct_values(name: str) -> Column:
        # Two distinct counts triple the rows and add a shuffle; a non-skewed session's values fit in a set.
        return (
            count_distinct(name) if crowded else size(collect_set(name)).cast("bigint")
        )

    def first_url_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key, *nulls_last("page_url")))["page_url"]

    event_time = col("event_time")
    return (
        with_valid_event_time(views.distinct())
        .groupBy("session_id")
        .agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            count("*").alias("views"),
            count_distinct_values("product_id").alias("products"),
            count_distinct_values("customer_id").alias("customers"),
            first_url_by(event_time).alias("entry_url"),
            first_url_by(-to_micros(event_time)).alias("exit_url"),
        )
        .withColumn("bounced", col("views") == 1)
    )


def linked_customers(views: DataFrame) -> DataFrame:
    """Find connected components of customers linked by shared sessions, each identified by its smallest customer id."""
    pairs = checkpointed(
        views.filter(has_text(col("customer_id")))
        .select("session_id", "customer_id")
        .distinct()
    )
    session_customers = pairs.filter(has_text(col("session_id")))
    # Linking a session's customers to one representative gives the same components as linking all pairs.
    representatives = (
        session_customers.groupBy("session_id")
        .agg(F.min("customer_id").alias("other"), count("*").alias("customers"))
        .filter("customers > 1")
    )
    edges = join_stored(session_customers, representatives, ["session_id"])
    roots = connected_components(edges.selectExpr("customer_id AS node", "other"))
    sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    members = join_lookup(roots, sizes, ["root"]).unionByName(
        sizes.withColumn("node", col("root"))
    )
    return (
        pairs.select("customer_id")
        .distinct()
        .join(members.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(root, customer_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def product_transitions(views: DataFrame) -> DataFrame:
    """Count direct transitions within a session from product ``source`` to a different product ``target``.

    Every viewed product also gets a self-loop row with 0 ``moves``.
    """
    valid_views = views.filter(
        has_text(col("session_id")) & has_text(col("product_id"))
    )
    return (
        apply_with_skew_split(valid_views, ["session_id"], _with_previous_product)
        .selectExpr(
            "explode(array(product_id, coalesce(previous, product_id))) AS source",
            "product_id AS target",
        )
        .groupBy("source", "target")
        .agg(expr("count_if(source != target) AS moves"))
    )


def _with_previous_product(views: DataFrame, crowded: bool) -> DataFrame:
    sort_cols = ["micros", "product_id"]
    events = with_valid_event_time(views).select(
        "session_id", to_micros(col("event_time")).alias("micros"), "product_id"
    )
    if crowded:
        # Deduplicate skewed sessions: duplicates add no transitions and cannot be split across time blocks.
        events = events.distinct()
    events = events.withColumn("stop", struct(*sort_cols))
    with_previous = running(
        events,
        ["session_id"],
        sort_cols,
        time_block(crowded),
        "stop",
        F.max,
        inclusive=False,
    )
    return with_previous.selectExpr("product_id", "running.product_id AS previous")


def navigation_rank(views: DataFrame) -> DataFrame:
    """Rank products by PageRank over the product transition graph."""
    edges = checkpointed(product_transitions(views))
    nodes = checkpointed(
        edges.selectExpr(
            "stack(2, target, moves, 0L, source, 0L, moves) AS (product_id, moves_in, moves_out)"
        )
        .groupBy("product_id")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
        # PageRank's repeated joins and aggregations are faster on numeric ids. The checkpoint keeps the ids stable.
        .withColumn("node", monotonically_increasing_id())
    )
    sources = nodes.selectExpr("product_id AS source", "node AS from_node", "moves_out")
    targets = nodes.selectExpr("product_id AS target", "node AS to_node")
    indexed_edges = join_lookup(
        join_lookup(edges, sources, ["source"]), targets, ["target"]
    )
    transitions = checkpointed(
        indexed_edges.selectExpr(
            "from_node AS source",
            "to_node AS target",
            "moves / greatest(moves_out, 1) AS chance",
        )
    )
    return nodes.join(page_rank(transitions), "node").drop("node")
