"""Product recommendations based on view history, category affinity and product popularity.

A customer's next product is modelled in three smoothed levels, all estimated from counts:

    share(product)               the product's share of activity in its category
    affinity(customer, category) the category's share of the customer's activity, shrunk towards the global share
    score(customer, product)     affinity * share, plus a bonus for the customer's recent views of the product
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from shoplake.models.holdout import customer_activity, with_age
from shoplake.operators.frames import top_per_group, union_by_name
from shoplake.operators.ordered import running
from shoplake.operators.skew import join_stored
from shoplake.session import checkpointed, checkpoint_with_aggregates

# Prior strength: the number of views after which a customer's own category shares outweigh the global ones.
_TASTE_PRIOR = 2.0
# Score bonus for a one-day-old view, and the daily decay factor applied to it.
_VIEW_BONUS = 0.01
_DAILY_DECAY = 0.9

_PAIR = ["customer_id", "product_id"]
_TIE_BUCKETS = 64
# ``shelf`` is a prefixed category name, so it cannot collide with the sentinels for no category and all products.
_WHOLE_SHOP = "*"


def recommend(
    orders: DataFrame, views: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """For every customer seen before ``cutoff``, return the top ``count`` products they had not yet ordered.

    The result is the exact top-k over all products, although only a few candidates are scored per customer.
    Within a category, unviewed products rank by popularity. It is therefore enough to take the most popular from
    each of the customer's categories and from the full catalogue, with one extra for each product already ordered.
    """
    history = with_age(customer_activity(orders, views), cutoff).filter(
        "age > 0 AND product_id IS NOT NULL"
    )
    interactions, (total_events,) = checkpoint_with_aggregates(
        history.groupBy(*_PAIR).agg(
            F.count("*").alias("events"),
            bool_or("is_order").alias("ordered"),
            expr(f"sum({_VIEW_BONUS}D * pow({_DAILY_DECAY}, age - 1)) AS bonus"),
        ),
        F.sum("events"),
    )
    products = _products(history, interactions)
    enriched_interactions = join_stored(interactions, products, ["product_id"])
    affinities = checkpointed(
        _customer_affinities(enriched_interactions, total_events or 1)
    )

    candidate_positions = affinities.withColumn(
        "position", explode(sequence(lit(1), col("orders") + count))
    )
    popular_candidates = (
        join_stored(
            candidate_positions, _rank_by_popularity(products), ["shelf", "position"]
        )
        .filter("product_id IS NOT NULL")
        .selectExpr(*_PAIR, "taste_per_event * popularity AS score")
    )
    history_candidates = enriched_interactions.join(
        affinities, ["customer_id", "shelf"]
    ).selectExpr(*_PAIR, "taste_per_event * popularity + bonus AS score", "ordered")
    candidates = (
        union_by_name([popular_candidates, history_candidates])
        .groupBy(*_PAIR)
        .agg(
            expr("rint(max(score) * 1e12) / 1e12 AS score"),
            bool_or("ordered").alias("ordered"),
        )
        .filter("ordered IS NOT TRUE")
    )
    top_products = top_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], count, "rec_rank"
    )
    return top_products.select("customer_id", "rec_rank", "product_id", "score")


def _products(history: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each product's popularity, its most frequent order category (``shelf``) and that category's popularity."""
    categories = (
        history.filter("is_order AND category IS NOT NULL")
        .groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(expr("min(struct(-count, category)).category AS category"))
    )
    products = checkpointed(
        interactions.groupBy("product_id")
        .agg(F.sum("events").alias("popularity"))
        .join(categories, "product_id", "left")
        .selectExpr(
            "product_id", "popularity", "coalesce('/' || category, '') AS shelf"
        )
    )
    return join_stored(
        products,
        products.groupBy("shelf").agg(F.sum("popularity").alias("shelf_popularity")),
        ["shelf"],
    )


def _customer_affinities(interactions: DataFrame, total_events: int) -> DataFrame:
    """Compute the score per unit of product popularity and the ordered product count, per customer and category."""
    per_category = (
        interactions.withColumn("shelf", explode(array("shelf", lit(_WHOLE_SHOP))))
        .groupBy("customer_id", "shelf")
        .agg(
            F.sum("events").alias("events"),
            count_if("ordered").alias("orders"),
            F.max("shelf_popularity").alias("shelf_popularity"),
        )
    )
    totals = per_category.filter(col("shelf") == _WHOLE_SHOP).selectExpr(
        "customer_id", "events AS own_events"
    )
    customer_share = f"IF(shelf = '{_WHOLE_SHOP}', 0, events / shelf_popularity)"
    return per_category.join(totals, "customer_id").selectExpr(
        *("customer_id", "shelf", "orders"),
        f"({customer_share} + {_TASTE_PRIOR}D / {total_events}) / (own_events + {_TASTE_PRIOR}D) AS taste_per_event",
    )


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Return each product's ``position`` within its category and across all products, most popular first."""
    # Long-tail products tie on popularity; hash them into buckets so they can be ranked in parallel.
    bucketed = products.selectExpr(
        "product_id",
        "popularity",
        f"struct(-popularity AS rarity, pmod(xxhash64(product_id), {_TIE_BUCKETS}) AS tie) AS standing",
        f"explode(array(shelf, '{_WHOLE_SHOP}')) AS shelf",
        "1L AS one",
    )
    ranked = running(
        bucketed, ["shelf"], ["standing", "product_id"], col("standing"), "one", F.sum
    )
    return ranked.selectExpr("shelf", "running AS position", "product_id", "popularity")
