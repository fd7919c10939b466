"""Exact co-view counts for the products most often viewed in the same session, with no cap on session length.

Pair generation is quadratic in session length, so sessions are split into two classes:

* Narrow sessions are split into baskets of bounded size. Single-basket sessions are paired without a shuffle, while
  the basket pairs of longer sessions are repartitioned across all tasks. Pair counts are pre-aggregated map-side.
  When long sessions produce many pairs that rarely repeat, products are hashed into groups instead, and one task
  counts the ``tile`` of pairs between two groups. Long sessions are shuffled as product lists and paired per tile.
* Wide sessions, such as those of crawlers, are never exploded into product pairs. They are indexed, and each product
  gets a bitmap ``signature`` with one bit per wide session. The number of wide sessions two products share is the
  popcount of the bitwise AND of their signatures, which takes one machine instruction per 64 sessions.

Given n (session, product) pairs, a session is wide above sqrt(n) products, so no signature exceeds sqrt(n) bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoplake.functions.values import has_text
from shoplake.operators.frames import top_per_group, union_by_name
from shoplake.operators.ordered import running
from shoplake.operators.skew import (
    get_hot_key_threshold,
    join_stored,
    apply_with_skew_split,
    get_max_rows_per_task,
    get_shuffle_parallelism,
)
from shoplake.session import (
    checkpointed,
    checkpoint_with_aggregates,
    get_shuffle_partitions,
)

MIN_SHARED_SESSIONS = 2

_BASKET_SIZE = 128
_BLOCK_SIZE = 256
_TIE_BUCKETS = 64
_UNROLLED_WORDS = 32
# Counting one product pair costs about as much as comparing this many 64-bit signature words.
_WORDS_PER_PAIR = 50
_MAX_BESTSELLERS = 1000
# Sessions with more than this many products per group are shuffled to the tiles as lists rather than as pairs.
_SHORTEST_LIST = 2
# Tiling skips map-side aggregation, so it must reduce the estimated shuffle size by this factor to be used.
_TILE_MARGIN = 1.5


def co_viewed_products(
    views: DataFrame, top: int = 10, wide_above: int | None = None
) -> DataFrame:
    """Return each product's ``top`` co-viewed products by shared session count, with their Jaccard index.

    ``wide_above`` overrides the length threshold for wide sessions. It affects performance, never the result.
    """
    valid_views = views.filter(
        has_text(col("session_id")) & has_text(col("product_id"))
    )
    # Pair generation multiplies the rows in these partitions, so they must not be coalesced even when small.
    raw_baskets = apply_with_skew_split(
        valid_views.select("session_id", "product_id"),
        ["session_id"],
        _build_baskets,
        get_shuffle_partitions(views),
    )
    baskets, (total_items, max_length) = checkpoint_with_aggregates(
        raw_baskets, F.sum(size("items")), F.max("length")
    )
    viewed = baskets.select(
        "session_id", "length", explode("items").alias("product_id")
    )
    wide_threshold = (
        max(math.isqrt(total_items or 0), _BASKET_SIZE)
        if wide_above is None
        else wide_above
    )
    session_counts = checkpointed(viewed.groupBy("product_id").count())

    is_wide = col("length") > wide_threshold
    if (max_length or 0) > wide_threshold and (
        wide_above is not None or _should_use_signatures(viewed.filter(is_wide))
    ):
        wide_sessions = baskets.filter(is_wide).select("session_id").distinct()
        pair_counts = _count_with_wide_sessions(
            baskets.filter(~is_wide), session_counts, viewed, wide_sessions, top
        )
    else:
        pair_counts = _count_narrow_pairs(baskets, session_counts)
    frequent_pairs = pair_counts.filter(
        col("shared_sessions") >= MIN_SHARED_SESSIONS
    ).selectExpr(
        "stack(2, a, b, b, a) AS (product_id, other_product_id)", "shared_sessions"
    )
    top_pairs = top_per_group(
        frequent_pairs,
        ["product_id"],
        [desc("shared_sessions"), "other_product_id"],
        top,
        "pair_rank",
    )

    top_pairs = checkpointed(
        top_pairs.join(session_counts.toDF("product_id", "sessions"), "product_id")
    )
    return join_stored(
        top_pairs,
        session_counts.toDF("other_product_id", "other_sessions"),
        ["other_product_id"],
    ).selectExpr(
        *("product_id", "pair_rank", "other_product_id", "shared_sessions"),
        "shared_sessions / (sessions + other_sessions - shared_sessions) AS jaccard",
    )


def _build_baskets(views: DataFrame, crowded: bool) -> DataFrame:
    """Split each session's distinct products into numbered baskets of ``items``. ``length`` is the session total."""
    basket_count = ceil(col("length") / _BASKET_SIZE)
    if crowded:
        distinct_views = checkpointed(views.distinct())
        session_lengths = distinct_views.groupBy("session_id").agg(
            count("*").alias("length")
        )
        return (
            join_stored(distinct_views, session_lengths, ["session_id"])
            .groupBy(
                "session_id",
                "length",
                pmod(xxhash64("product_id"), basket_count).alias("basket"),
            )
            .agg(collect_list("product_id").alias("items"))
        )
    return (
        views.groupBy("session_id")
        .agg(collect_set("product_id").alias("items"))
        .withColumn("length", size("items"))
        .withColumn("basket", explode(sequence(lit(0), basket_count - 1)))
        .withColumn(
            "items", F.slice("items", col("basket") * _BASKET_SIZE + 1, _BASKET_SIZE)
        )
    )


def _generate_narrow_pairs(baskets: DataFrame) -> DataFrame:
    """Return one co-occurrence row for each unordered product pair ``(a, b)`` in a session."""
    is_split = col("length") > _BASKET_SIZE
    single_baskets, split_baskets = (
        baskets.filter(condition).select("session_id", "basket", "items")
        for condition in (~is_split, is_split)
    )
    basket_pairs = (
        split_baskets.join(
            split_baskets.toDF("session_id", "other_basket", "other_items"),
            "session_id",
        )
        .filter("basket <= other_basket")
        .repartition(
            get_shuffle_partitions(baskets), "session_id", "basket", "other_basket"
        )
    )
    return (
        single_baskets.selectExpr("*", "basket AS other_basket", "items AS other_items")
        .unionByName(basket_pairs)
        .withColumn("a", explode("items"))
        .withColumn("b", explode("other_items"))
        .filter("basket < other_basket OR a < b")
        .selectExpr("a", "b", "1 AS sessions")
    )


def _count_pairs(sightings: DataFrame, *group_cols: str) -> DataFrame:
    by_pair = sightings.groupBy(
        *group_cols, least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return by_pair.agg(F.sum("sessions").alias("shared_sessions")).drop(*group_cols)


def _count_narrow_pairs(
    baskets: DataFrame, session_counts: DataFrame, *extra_pairs: DataFrame
) -> DataFrame:
    """Count the pairs in ``baskets`` and any ``extra_pairs``, using tiling if it reduces the shuffle size."""
    pairs = union_by_name([_generate_narrow_pairs(baskets), *extra_pairs])
    groups = _choose_tile_group_count(
        baskets, session_counts, sum(df.count() for df in extra_pairs)
    )
    if groups is None:
        return _count_pairs(pairs)

    # Pairs with a hot product would skew its tiles. They repeat often, so they are pre-aggregated map-side instead.
    hot_products = session_counts.filter(
        col("count") >= get_hot_key_threshold(session_counts)
    ).orderBy(desc("count"))
    hot_product_ids = [row.product_id for row in hot_products.take(_MAX_BESTSELLERS)]
    has_hot_product = col("a").isin(hot_product_ids) | col("b").isin(hot_product_ids)

    is_long = _is_long_session(groups)
    exploded_pairs = union_by_name(
        [_generate_narrow_pairs(baskets.filter(~is_long)), *extra_pairs]
    ).filter(~has_hot_product)
    long_session_views = (
        baskets.filter(is_long)
        .select("session_id", explode("items").alias("product_id"))
        .filter(~col("product_id").isin(hot_product_ids))
        .repartition(baskets.rdd.getNumPartitions(), "session_id")
    )
    return _count_in_tiles(exploded_pairs, long_session_views, groups).unionByName(
        _count_pairs(pairs.filter(has_hot_product))
    )


def _is_long_session(groups: int) -> Column:
    return col("length") > _SHORTEST_LIST * groups


def _choose_tile_group_count(
    baskets: DataFrame, session_counts: DataFrame, extra_pair_count: int
) -> int | None:
    """Return the number of product groups that sizes each tile for one task, or None if tiling is not worthwhile."""

    def estimate_rows(fanout: Column) -> float:
        return extra_pair_count + (
            baskets.agg(F.sum(size("items") * (fanout / 2))).first()[0] or 0
        )

    pairs_per_product = col("length") - 1
    pair_count = estimate_rows(pairs_per_product)
    max_distinct_pairs = math.comb(session_counts.count(), 2)
    tile_count = min(pair_count, max_distinct_pairs) / get_max_rows_per_task(baskets)
    # A tile's task holds both partial and final aggregates, so tiling needs twice as many tasks to save memory.
    if tile_count < 2 * get_shuffle_parallelism(baskets):
        return None
    groups = math.ceil(math.sqrt(2 * tile_count))
    # Each product in a long session is replicated to one tile per group, at about half the bytes of a pair per copy.
    tiled_row_count = estimate_rows(
        when(_is_long_session(groups), groups).otherwise(pairs_per_product)
    )
    return (
        groups
        if _TILE_MARGIN * tiled_row_count
        < min(pair_count, max_distinct_pairs * baskets.rdd.getNumPartitions())
        else None
    )


def _count_in_tiles(sightings: DataFrame, viewed: DataFrame, groups: int) -> DataFrame:
    """Count the pairs in ``sightings`` plus those generated after the shuffle from the sessions in ``viewed``."""

    def hash_to_group(product: Column) -> Column:
        return pmod(xxhash64(product), lit(groups))

    product_lists = viewed.groupBy(
        "session_id", hash_to_group(col("product_id")).alias("group")
    ).agg(sort_array(collect_list("product_id")).alias("items"))
    list_pairs = (
        product_lists.join(
            product_lists.toDF("session_id", "other_group", "other_items"), "session_id"
        )
        .filter("group <= other_group")
        .selectExpr("items", "other_items", "1 AS sessions")
        .unionByName(
            sightings.selectExpr(
                "array(a) AS items", "array(b) AS other_items", "sessions"
            )
        )
    )
    group_ids = [hash_to_group(col(side)[0]) for side in ("items", "other_items")]
    low = least(*group_ids)
    high = greatest(*group_ids)
    pairs = (
        list_pairs.withColumn("tile", (high * (high + 1) / 2 + low).cast("int"))
        .repartitionById(groups * (groups + 1) // 2, "tile")
        .withColumn("meets_itself", col("items") == col("other_items"))
        .withColumn("a", explode("items"))
        .withColumn("b", explode("other_items"))
        .filter("NOT meets_itself OR a < b")
    )
    return _count_pairs(pairs, "tile")


def _should_use_signatures(wide: DataFrame) -> bool:
    """Return whether comparing signatures is cheaper than counting pairs. It is unless wide sessions barely overlap."""
    product_stats = wide.groupBy("product_id").agg(
        expr("bit_xor(xxhash64(session_id)) AS digest"),
        expr("sum(double(length)) AS pairs"),
        expr("sum(1 / length) AS sessions"),
    )
    signature_count, pair_count, session_count = product_stats.agg(
        count_distinct("digest"), F.sum("pairs"), F.sum("sessions")
    ).first()
    return (
        signature_count**2 * math.ceil(session_count / 64)
        <= _WORDS_PER_PAIR * pair_count
    )


def _count_with_wide_sessions(
    narrow_baskets: DataFrame,
    session_counts: DataFrame,
    viewed: DataFrame,
    wide_sessions: DataFrame,
    top: int,
) -> DataFrame:
    """Add ``wide_sessions`` to the narrow pair counts, including pairs that could rank on wide sessions alone."""
    word_count = math.ceil(wide_sessions.count() / 64)
    session_indexes = wide_sessions.select(
        "session_id",
        (row_number().over(Window.orderBy("session_id")) - 1).alias("number"),
    )
    signatures = checkpointed(
        join_stored(viewed, session_indexes, ["session_id"])
        .filter("number IS NOT NULL")
        .groupBy("product_id", expr("shiftright(number, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, number & 63)) AS bits"))
        .groupBy("product_id")
        .agg(
            expr("map_from_entries(collect_list((word, bits))) AS bits"),
            expr("sum(bit_count(bits)) AS size"),
        )
        .selectExpr(
            "product_id",
            "size",
            f"transform(sequence(0, {word_count - 1}), at -> nvl(bits[at], 0)) AS signature",
        )
    )
    candidates = _wide_candidates(
        signatures.filter(col("size") >= MIN_SHARED_SESSIONS), word_count, top
    )
    pairs = checkpointed(
        _count_narrow_pairs(
            narrow_baskets, session_counts, candidates.withColumn("sessions", lit(0))
        )
    )
    for side in ("a", "b"):
        pairs = join_stored(
            pairs,
            signatures.selectExpr(f"product_id AS {side}", f"signature AS of_{side}"),
            [side],
        )
    shared_wide_count = coalesce(_count_shared_bits("of_a", "of_b", word_count), lit(0))
    return pairs.select(
        "a", "b", (col("shared_sessions") + shared_wide_count).alias("shared_sessions")
    )


def _count_shared_bits(one: str, other: str, word_count: int) -> Column:
    if word_count > _UNROLLED_WORDS:
        return expr(
            f"aggregate(zip_with({one}, {other}, (x, y) -> bit_count(x & y)), 0, (total, n) -> total + n)"
        )
    return expr(
        " + ".join(f"bit_count({one}[{i}] & {other}[{i}])" for i in range(word_count))
    )


def _wide_candidates(signatures: DataFrame, word_count: int, top: int) -> DataFrame:
    """Pair each product ``a`` with its ``top`` matches ``b``, ranked by shared wide sessions only.

    Any other product with no narrow session in common ranks below all of these, so it can be pruned.
    Products with identical signatures have the same matches and, as matches, differ only by ID. Signatures
    are therefore compared instead of products, each represented by its smallest few IDs. Each pair of signature
    blocks is compared once, or skipped if neither has a signature large enough to reach the other's lower bound.
    """
    # Keep one extra candidate because a product may match itself.
    candidate_limit = top + 1
    blocks = _signature_blocks(signatures, word_count, candidate_limit)
    block_stats = blocks.drop("items")
    block_items = blocks.select("block", "items")
    block_pairs = (
        block_stats.withColumn("other_block", expr("explode(sequence(0L, block))"))
        .join(
            block_stats.toDF("other_block", "other_largest", "other_needed"),
            "other_block",
        )
        .filter("other_largest >= needed OR largest >= other_needed")
        .join(block_items, "block")
        .join(block_items.toDF("other_block", "other_items"), "other_block")
        .repartition(get_shuffle_partitions(blocks), "block", "other_block")
    )
    matches = (
        block_pairs.selectExpr(
            "block != other_block AS mutual", "other_items", "explode(items) AS a"
        )
        .selectExpr("mutual", "a", "explode(other_items) AS b")
        .withColumn(
            "shared", _count_shared_bits("a.signature", "b.signature", word_count)
        )
        .filter("shared >= least(a.needed, b.needed)")
        .selectExpr(
            "shared", "stack(2, a, b, IF(mutual, b, NULL), a) AS (seeker, offer)"
        )
        .filter("shared >= seeker.needed")
        .selectExpr("seeker.signature", "shared", "explode(offer.products) AS b")
    )
    top_matches = top_per_group(
        matches, ["signature"], [desc("shared"), "b"], candidate_limit, "position"
    )
    candidate_lists = join_stored(
        signatures,
        top_matches.groupBy("signature").agg(collect_list("b").alias("best")),
        ["signature"],
    )
    return candidate_lists.selectExpr("product_id AS a", "explode(best) AS b").filter(
        "a != b"
    )


def _signature_blocks(
    signatures: DataFrame, word_count: int, candidate_limit: int
) -> DataFrame:
    """Group distinct signatures into blocks by descending size, each with its ``largest`` size and minimum ``needed``.

    A signature's ``needed`` is a lower bound on the shared session count of its top ``candidate_limit`` matches.
    It is computed by probing the first block, whose products are the most viewed and therefore likely matches.
    """
    distinct_signatures = checkpointed(
        top_per_group(
            signatures, ["signature"], ["product_id"], candidate_limit, "position"
        )
        .groupBy("signature", "size")
        .agg(collect_list("product_id").alias("products"))
        .selectExpr(
            "*",
            f"(-size, pmod(xxhash64(signature), {_TIE_BUCKETS})) AS standing",
            "1L AS one",
        )
    )
    ranked = running(
        distinct_signatures,
        [],
        ["standing", "signature"],
        col("standing"),
        "one",
        F.sum,
    )
    first_block = (
        distinct_signatures.orderBy("standing", "signature")
        .limit(_BLOCK_SIZE)
        .agg(collect_list("signature"))
        .scalar()
    )
    overlap_sql = " + ".join(
        f"bit_count(signature[{i}] & other[{i}])"
        for i in range(min(word_count, _UNROLLED_WORDS))
    )
    lower_bound_sql = f"get(sort_array(transform(likely, other -> {overlap_sql}), false), {candidate_limit - 1})"
    return checkpointed(
        ranked.withColumn("likely", first_block)
        .withColumn(
            "needed", expr(f"greatest({lower_bound_sql}, {MIN_SHARED_SESSIONS})")
        )
        .groupBy(expr(f"(running - 1) div {_BLOCK_SIZE} AS block"))
        .agg(
            F.max("size").alias("largest"),
            F.min("needed").alias("needed"),
            collect_list(struct("signature", "needed", "products")).alias("items"),
        )
    )
