"""Tests for k-d tree sharding: size balance, data locality and slot assignment."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, octet_length

from shoplake.llm.sharding import assign_shards, write_shards
from tests.helpers import frame, physical_plan
from tests.llm.corpora import make_edge_case_rows

DOCS_SCHEMA = "doc_id bigint, size bigint, source string, year int, copy_of int"


def group_by_shard(df):
    shards = defaultdict(list)
    for row in df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in members) == list(range(len(members)))
        for members in shards.values()
    )
    return shards


def test_splits_at_weighted_median_of_widest_dimension(spark):
    grid = [(x * 4 + y, 30 if x == 0 else 10, x, y) for x in range(4) for y in range(4)]
    result = assign_shards(
        frame(spark, "doc_id bigint, size int, x int, y int", grid),
        ["x", "y"],
        target_bytes=60,
    )
    cells = {
        shard: {(row.x > 0, row.y > 1) for row in members}
        for shard, members in group_by_shard(result).items()
    }
    assert cells == {
        0: {(False, False)},
        1: {(False, True)},
        2: {(True, False)},
        3: {(True, True)},
    }
    assert "Python" not in physical_plan(result)


@pytest.mark.parametrize("shards", [5, 8])
def test_balances_shard_sizes_and_splits_only_hot_group(
    spark, large_table_plans, shards
):
    rng = random.Random(shards)
    rows = [
        (n, rng.randint(1, 200), rng.choice(["a", "b", None]), n % 7, n // 2)
        for n in range(4000)
    ]
    rows += [(4000 + n, 100, "a", 3, -1) for n in range(2000)]
    by_shard = group_by_shard(
        assign_shards(
            frame(spark, DOCS_SCHEMA, rows),
            ["source", "year"],
            group="copy_of",
            shards=shards,
        )
    )
    sizes = [sum(row.size for row in by_shard[shard]) for shard in range(shards)]
    assert sum(sizes) == sum(row[1] for row in rows) and max(sizes) < 1.05 * min(sizes)
    shards_per_group = Counter(
        group
        for members in by_shard.values()
        for group in {row.copy_of for row in members}
    )
    assert {group for group, count in shards_per_group.items() if count > 1} == {-1}


def test_assigns_and_writes_all_edge_case_rows(spark, odd_docs, no_docs, tmp_path):
    docs = odd_docs.withColumns(
        {"size": octet_length("text"), "rating": lit(float("nan"))}
    )
    assignments = assign_shards(docs.drop("text"), ["lang", "size", "rating"], shards=8)
    by_shard = group_by_shard(assignments)
    assert sum(map(len, by_shard.values())) == len(make_edge_case_rows()) and set(
        by_shard
    ) <= set(range(8))
    assert {row.node for members in by_shard.values() for row in members} == {"mine"}

    write_shards(odd_docs, assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert Counter(written.collect()) == Counter(
        assignments.select("doc_id", "shard").collect()
    )
    assert assign_shards(no_docs, ["lang"], size="n_chars", shards=8).collect() == []
