"""Tests for analytics queries against brute-force references on skewed tables with ties, nulls and hot keys."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    spark_partition_id,
    struct,
)

from shoplake.models import recommendations
from shoplake.operators import browsing, co_viewing, graph, skew
from shoplake.operators.browsing import navigation_rank
from shoplake.operators.co_viewing import co_viewed_products
from shoplake.operators.frames import top_per_group
from shoplake.operators.graph import connected_components
from shoplake.operators.ordered import find_consecutive_runs, exact_quantiles, running
from shoplake.plans import analytics, analytics_sql
from shoplake.plans.common_sql import with_non_null_event_time
from shoplake.session import using_settings
from shoplake.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    at,
    frame,
    make_order,
    physical_plan,
    recorded_stages,
    run_sql,
    shipment,
    view,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = random.Random(11)

    def sample_key(prefix, count):
        return rng.choice(
            [
                None,
                "",
                *[f"{prefix}0"] * (count // 2),
                *(f"{prefix}{n}" for n in range(count)),
            ]
        )

    def sample_time():
        return at(
            days=rng.choice([0, 0, 1, 7, 8, -20_614]),
            minutes=rng.choice([0, 0, 15, 30, 60, 61, 720]),
        )

    def sample_common_fields():
        invalid_fields = (
            {"event_ts": rng.choice([None, "soon"])} if rng.random() < 0.1 else {}
        )
        return {
            "customer_id": sample_key("c", 12),
            "product_id": sample_key("p", 30),
            "order_id": sample_key("o", 90),
            **invalid_fields,
        }

    def sample_nullable(*values):
        return rng.choice([None, *values, *values])

    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        orders_placed=[
            make_order(
                sample_time(),
                category=sample_nullable("home", "books"),
                quantity=sample_nullable(1, 0, -1),
                price=sample_nullable(0.1, 0.2),
                **sample_common_fields(),
            )
            for _ in range(900)
        ],
        orders_shipped=[
            shipment(
                sample_time(),
                carrier=sample_nullable("DHL", "UPS"),
                tracking_number=sample_key("t", 4),
                estimated_delivery=sample_nullable(
                    sample_time().isoformat(),
                    sample_time().isoformat() + "+01:00",
                    "soon",
                ),
                **sample_common_fields(),
            )
            for _ in range(150)
        ],
        page_views=[
            view(
                sample_time(),
                session_id=sample_key("s", 150),
                page_url=sample_key("/", 3),
                device_type=sample_nullable("é", "😀", "￮"),
                **sample_common_fields(),
            )
            for _ in range(700)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        name.lower()
        for name in vars(analytics_sql)
        if hasattr(analytics, name.lower()) and name.isupper()
    ],
)
def test_queries_match_sql_on_skewed_tables(spark, crowded, name):
    _, expected = run_sql(crowded, getattr(analytics_sql, name.upper()))
    assert expected
    assert_same_rows(getattr(analytics, name)(spark, crowded), expected)


@pytest.mark.parametrize(
    "name",
    [
        "last_view_attribution",
        "views_before_order",
        "session_summary",
        "product_funnel",
        "linked_customers",
    ],
)
def test_hot_key_plan_matches_sql(spark, crowded, low_crowding_threshold, name):
    assert_same_rows(
        getattr(analytics, name)(spark, crowded),
        run_sql(crowded, getattr(analytics_sql, name.upper()))[1],
    )


def test_hot_key_is_distributed_across_tasks(spark, monkeypatch):
    df = spark.range(900_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, NULL, id % 1000) AS key"
    )

    def count_tasks_per_key():
        partitioned = skew.apply_with_skew_split(
            df,
            ["key"],
            lambda subset, is_skewed: subset.selectExpr(
                "*", f"{is_skewed} big", "spark_partition_id() task"
            ),
        )
        return (
            partitioned.groupBy("key", "big")
            .agg(count_distinct("task"), F.count("*"))
            .drop("key")
        )

    assert_same_rows(
        count_tasks_per_key(), [(True, 6, 300_000), *[(False, 1, 600)] * 1000]
    )
    monkeypatch.setattr(skew, "_MAX_LISTED_KEYS", 0)
    assert_same_rows(
        count_tasks_per_key(), [(True, 6, 300_000), *[(True, 6, 600)] * 1000]
    )


@pytest.mark.parametrize("partitions", [2, 200])
@pytest.mark.parametrize(
    "key",
    ["id div 4", "IF(id % 3 = 0, NULL, id div 4)"],
    ids=["even", "beside a crowded key"],
)
def test_task_size_stays_bounded_as_non_skewed_input_grows(spark, key, partitions):
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        skew.TASK_ROWS_SETTING: 5000,
        skew.CROWDED_ROWS_SETTING: 500,
    }
    for rows_per_core in (15_000, 45_000):
        row_count = rows_per_core * spark.sparkContext.defaultParallelism
        df = spark.range(row_count).selectExpr(f"{key} AS key")
        with using_settings(spark, settings):
            partitioned = skew.apply_with_skew_split(
                df,
                ["key"],
                lambda subset, _: subset.withColumn("task", spark_partition_id()),
            )
            tasks = (
                partitioned.groupBy("task")
                .agg(F.count("*").alias("rows"), F.count("key").alias("ordinary"))
                .collect()
            )
        assert sum(task.rows for task in tasks) == row_count
        assert 2500 < max(task.ordinary for task in tasks) < 6000


@pytest.mark.parametrize("crowded_from", [4, 100])
@pytest.mark.parametrize(
    "name", ["last_view_attribution", "views_before_order", "session_summary"]
)
def test_queries_match_sql_with_many_small_tasks(spark, crowded, name, crowded_from):
    _, expected = run_sql(crowded, getattr(analytics_sql, name.upper()))
    with using_settings(
        spark, {skew.TASK_ROWS_SETTING: 20, skew.CROWDED_ROWS_SETTING: crowded_from}
    ):
        assert_same_rows(getattr(analytics, name)(spark, crowded), expected)


@pytest.fixture
def without_help_from_spark(spark):
    """Disable AQE and broadcast joins so the operators must handle hot keys themselves."""
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        skew.BROADCAST_BYTES_SETTING: 0,
        skew.CROWDED_ROWS_SETTING: 500,
    }
    with using_settings(spark, settings):
        yield


def get_max_task_share(df):
    counts = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(df.columns[-1]))
        .collect()
    ]
    return max(counts) / sum(counts)


def test_hottest_key_stays_distributed_when_hot_key_limit_is_exceeded(
    spark, without_help_from_spark, monkeypatch
):
    monkeypatch.setattr(skew, "_MAX_LISTED_KEYS", 1)
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 100) AS key"
    )
    joined = skew.join_stored(df, df.groupBy("key").count(), ["key"])
    assert get_max_task_share(joined) < 0.2
    assert_same_rows(
        joined.groupBy("count").agg(F.count("*")), [(30_000, 30_000), (600, 60_000)]
    )


@pytest.mark.parametrize(
    "module, query",
    [
        (co_viewing, lambda views, _: co_viewed_products(views)),
        (browsing, lambda views, _: browsing.linked_customers(views)),
        (graph, lambda views, _: browsing.linked_customers(views)),
        (
            recommendations,
            lambda views, orders: recommendations.recommend(
                orders, views, at(days=1).date()
            ),
        ),
    ],
    ids=["co-viewing", "sessions", "components", "recommendations"],
)
def test_joins_distribute_hot_session_customer_and_product_keys(
    spark, without_help_from_spark, monkeypatch, module, query
):
    max_task_shares = []

    def join_spy(df, lookup, keys):
        if (joined := skew.join_stored(df, lookup, keys)).count() > 2000:
            max_task_shares.append(
                get_max_task_share(joined.withColumn("all", struct("*")))
            )
        return joined

    monkeypatch.setattr(module, "join_stored", join_spy)
    skewed_columns = {
        "session_id": expr("IF(id % 3 = 0, 'crawler', string(id div 3))"),
        "customer_id": expr("IF(id % 3 = 1, 'guest', string(id))"),
        "product_id": expr("IF(id % 3 = 2, 'bestseller', string(id % 600))"),
    }
    views = spark.range(9000, numPartitions=8).withColumns(
        {name: lit(value) for name, value in view().items()} | skewed_columns
    )
    query(views.drop("id"), frame(spark, "orders_placed", [])).count()
    assert max_task_shares and max(max_task_shares) < 0.25


def test_hub_transitions_are_distributed_across_tasks(spark, without_help_from_spark):
    transitions = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS source", "id AS target", "0D AS chance"
    )
    assert get_max_task_share(graph._partition_by_source(transitions)) < 0.2


@pytest.mark.parametrize(
    "name", ["last_view_attribution", "views_before_order", "session_summary"]
)
def test_non_skewed_keys_require_single_shuffle(spark, crowded, name):
    assert (
        physical_plan(getattr(analytics, name)(spark, crowded)).count("Exchange") == 1
    )


@pytest.mark.parametrize("wide_above", [None, 0, 4, 1000])
def test_co_views_match_sql_for_any_wide_session_threshold(spark, tmp_path, wide_above):
    rng = random.Random(2)
    sessions = [rng.sample(range(400), size) for size in (400, 390, 300, 200, 150, 150)]
    sessions += [rng.sample(range(0, 400, 9), rng.randrange(1, 8)) for _ in range(200)]
    views = [
        view(session_id=f"s{n}", product_id=f"p{product}")
        for n, products in enumerate(sessions)
        for product in products
    ]
    data_dir = write_tables(tmp_path, page_views=views + views[:50])
    result = co_viewed_products(
        read_table(spark, data_dir, "page_views"), wide_above=wide_above
    )
    assert_same_rows(result, run_sql(data_dir, analytics_sql.CO_VIEWED_PRODUCTS)[1])


@pytest.mark.parametrize("unrolled_words", [1, 32])
def test_co_views_match_sql_for_randomly_overlapping_crawler_sessions(
    spark, tmp_path, monkeypatch, unrolled_words
):
    monkeypatch.setattr(co_viewing, "_BLOCK_SIZE", 32)
    monkeypatch.setattr(co_viewing, "_UNROLLED_WORDS", unrolled_words)
    rng = random.Random(4)
    views = [
        view(session_id=f"s{session}", product_id=f"p{product}")
        for session in range(70)
        for product in range(400)
        if rng.random() < product / 400
    ]
    data_dir = write_tables(tmp_path, page_views=views)
    result = co_viewed_products(read_table(spark, data_dir, "page_views"))
    assert_same_rows(result, run_sql(data_dir, analytics_sql.CO_VIEWED_PRODUCTS)[1])


def test_co_viewing_shuffles_non_skewed_sessions_once(spark):
    views = spark.range(20_000).selectExpr(
        "string(id div 4) AS session_id", "string(id % 12) AS product_id"
    )
    with recorded_stages(spark) as stages:
        assert len(co_viewed_products(views).collect()) == 36
    assert 20_000 <= sum(stage.shuffled for stage in stages) < 22_000


@pytest.mark.parametrize("crowded_from", [1, 200, 30_000])
def test_co_views_match_sql_for_edge_case_ids_duplicates_and_full_baskets(
    spark, tmp_path, crowded_from
):
    lengths = {
        None: 9,
        "": 9,
        " ": 3,
        "none": 0,
        "one": 1,
        "full": 128,
        "over": 129,
        "two": 256,
        "TWO": 257,
    }
    views = [
        view(session_id=session, product_id=product)
        for session, length in lengths.items()
        for product in [None, "", *(f"p{n}" for n in range(length))]
    ]
    data_dir = write_tables(tmp_path, page_views=views + views[::3])
    views_df = read_table(spark, data_dir, "page_views")
    with using_settings(spark, {skew.CROWDED_ROWS_SETTING: crowded_from}):
        assert_same_rows(
            co_viewed_products(views_df),
            run_sql(data_dir, analytics_sql.CO_VIEWED_PRODUCTS)[1],
        )
        assert co_viewed_products(views_df.limit(0)).isEmpty()


def make_long_sessions():
    """Generate page views for 60 sessions containing 428,400 mostly distinct product pairs."""
    rng = random.Random(6)
    return [
        view(session_id=f"s{n}", product_id=f"p{item}")
        for n in range(60)
        for item in rng.sample(range(3000), 120)
    ]


def test_long_session_pairs_are_generated_after_shuffle(spark, tmp_path):
    data_dir = write_tables(tmp_path, page_views=make_long_sessions())
    with using_settings(spark, {skew.TASK_ROWS_SETTING: 20_000}), recorded_stages(
        spark
    ) as stages:
        result = co_viewed_products(read_table(spark, data_dir, "page_views")).collect()
    assert sum(stage.shuffled for stage in stages) < 100_000
    assert_same_rows(result, run_sql(data_dir, analytics_sql.CO_VIEWED_PRODUCTS)[1])


@pytest.mark.parametrize(
    "wide_above, crowded_from", [(1000, 30_000), (1000, 200), (150, 200)]
)
def test_tiled_counts_match_sql_for_edge_case_ids_duplicates_and_hot_products(
    spark, tmp_path, monkeypatch, wide_above, crowded_from
):
    # These edge-case IDs are synthetic.
    edge_case_ids = [None, "", " ", "P1", "p1 ", "é", "\U0001f6d2"]
    lengths = {None: 9, "": 9, "full": 128, "over": 129, "wide": 257, "WIDE": 160} | {
        f"t{n}": n for n in range(20)
    }
    views = make_long_sessions() + [
        view(session_id=session, product_id=product)
        for session, length in lengths.items()
        for product in [*edge_case_ids, *(f"p{n}" for n in range(length))]
    ]
    views += [
        view(session_id=f"s{n}", product_id=name)
        for n in range(250)
        for name in ("hit", "top", f"p{n % 40}")
    ]
    data_dir = write_tables(tmp_path, page_views=views + views[::3])
    original_count_in_tiles = co_viewing._count_in_tiles
    tiled_counts = []

    def count_in_tiles_spy(*args):
        tiled_counts.append(original_count_in_tiles(*args))
        return tiled_counts[-1]

    monkeypatch.setattr(co_viewing, "_count_in_tiles", count_in_tiles_spy)
    with using_settings(
        spark, {skew.TASK_ROWS_SETTING: 20_000, skew.CROWDED_ROWS_SETTING: crowded_from}
    ):
        result = co_viewed_products(
            read_table(spark, data_dir, "page_views"), wide_above=wide_above
        )
    assert_same_rows(result, run_sql(data_dir, analytics_sql.CO_VIEWED_PRODUCTS)[1])
    assert tiled_counts[0].filter("'hit' IN (a, b)").isEmpty() == (crowded_from <= 250)


def test_hot_session_baskets_are_distributed_across_tasks(
    spark, without_help_from_spark
):
    views = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, 'crawler', string(id)) session_id", "string(id) product_id"
    )
    baskets = skew.apply_with_skew_split(
        views, ["session_id"], co_viewing._build_baskets
    )
    assert get_max_task_share(baskets.select(explode("items"))) < 0.25


def test_skew_split_respects_min_tasks_for_small_input(spark):
    partitioned = skew.apply_with_skew_split(
        spark.range(1000), ["id"], lambda subset, _: subset, min_tasks=11
    )
    assert partitioned.rdd.getNumPartitions() == 11


def test_long_chain_forms_single_connected_component(spark):
    shuffled = random.Random(3).sample(range(1000, 1100), 100)
    edges = [*pairwise(range(100)), *pairwise(shuffled), (500, 500)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in range(1001, 1100)
    ]
    assert_same_rows(
        connected_components(frame(spark, "node bigint, other bigint", edges)), expected
    )


def assert_exact_navigation_rank(spark, data_dir):
    sql = f"SELECT session_id, product_id FROM {with_non_null_event_time('page_views')} WHERE session_id <> '' AND product_id <> ''"
    sessions = defaultdict(list)
    for session, product in run_sql(data_dir, f"{sql} ORDER BY event_time, product_id")[
        1
    ]:
        sessions[session].append(product)
    index = {
        product: n
        for n, product in enumerate(
            {product for path in sessions.values() for product in path}
        )
    }
    transitions = np.zeros((len(index), len(index)))
    for source, target in (
        pair for path in sessions.values() for pair in pairwise(path)
    ):
        transitions[index[source], index[target]] += source != target
    row_sums = transitions.sum(axis=1, keepdims=True)
    probabilities = np.where(
        row_sums > 0, transitions / np.maximum(row_sums, 1), 1 / len(index)
    )
    expected = np.linalg.solve(
        np.eye(len(index)) - 0.85 * probabilities.T,
        np.full(len(index), 0.15 / len(index)),
    )

    ranked = navigation_rank(read_table(spark, data_dir, "page_views")).collect()
    assert sorted(row.product_id for row in ranked) == sorted(index)
    assert sum(row.score for row in ranked) == pytest.approx(1)
    for product, in_count, out_count, score in ranked:
        n = index[product]
        assert (in_count, out_count, score) == (
            transitions[:, n].sum(),
            transitions[n].sum(),
            pytest.approx(expected[n], rel=0.001),
        )


def test_navigation_rank_on_sample_data(spark, data):
    assert_exact_navigation_rank(spark, data)


def test_navigation_rank_with_ties_and_long_time_gaps(
    spark, crowded, low_crowding_threshold
):
    assert_exact_navigation_rank(spark, crowded)


def test_navigation_rank_with_closed_cycle_dangling_and_isolated_nodes(spark, tmp_path):
    paths = ["abab", "cab", "cde", "f"]
    views = [
        view(at(hours=n), session_id=path, product_id=product)
        for path in paths
        for n, product in enumerate(path)
    ]
    assert_exact_navigation_rank(spark, write_tables(tmp_path, page_views=views))


def test_running_totals_span_blocks_and_handle_null_keys(spark):
    positions = [1, 2, 35, 36, 37, 90]
    df = frame(
        spark,
        "key string, at bigint, amount bigint",
        [(key, n, n) for key in ("a", None) for n in positions],
    )
    assert_same_rows(
        running(df, ["key"], ["at"], floor(col("at") / 10), "amount", F.sum),
        [
            (key, n, n, total)
            for key in ("a", None)
            for n, total in zip(positions, accumulate(positions))
        ],
    )


def test_consecutive_runs_are_merged_across_blocks(spark):
    positions = [*range(-5, 9000), 9001, *range(12_287, 12_289)]
    df = frame(
        spark, "key string, at bigint, size bigint", [(None, n, 1) for n in positions]
    )
    assert_same_rows(
        find_consecutive_runs(df, ["key"], "at", {"size": F.sum}),
        [(None, -5, 8999, 9005), (None, 9001, 9001, 1), (None, 12_287, 12_288, 2)],
    )
    assert_same_rows(
        find_consecutive_runs(df, ["key"], "at", {"size": F.sum}, max_gap=1),
        [(None, -5, 9001, 9006), (None, 12_287, 12_288, 2)],
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(4)
    groups = {
        "single": [3.5],
        "tied": [1.0] * 90 + [2.0] * 10,
        "dense": [100 + rng.random() / 10 for _ in range(500)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(-3, 9) for _ in range(501)],
    }
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    assert_same_rows(
        exact_quantiles(
            frame(spark, "key string, value double, count bigint", counts),
            "key",
            "value",
            quantiles,
        ),
        [
            (key, *map(float, np.quantile(values, list(quantiles.values()))))
            for key, values in groups.items()
        ],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        top_per_group(
            spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3, "rank"
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_order_lookback_windows_are_half_open(spark, tmp_path):
    placed_at = datetime(2026, 6, 10, 12)
    view_times = [
        placed_at,
        at(microseconds=-1),
        at(hours=-1),
        at(hours=-1, microseconds=-1),
        at(days=-1),
        at(days=-1, seconds=-1),
    ]
    data_dir = write_tables(
        tmp_path,
        orders_placed=[make_order(placed_at), make_order(at(hours=5))],
        page_views=map(view, view_times),
    )
    assert analytics.views_before_order(spark, data_dir).collect() == [
        ("o1", "cust_2", placed_at, 2, 4)
    ]
    assert (
        analytics.last_view_attribution(spark, data_dir).first().viewed_at == placed_at
    )
