"""Near-duplicate detection with SuperMinHash, LSH banding, exact Jaccard verification and union-find.

1. A single pass over the texts computes each document's shingle set digest and band keys. Documents with
   identical sets are collapsed to one representative, so exact duplicates add no further cost.
2. Documents that share a band key become candidates. Buckets with the same minimum document id, the *hub*,
   are merged to avoid comparing a pair once per band.
3. Each hub's documents are hash-partitioned into tiles of bounded size. A task runs union-find on a tile's full
   shingle sets and emits at most one edge per document. The edges are merged into connected components.
4. Hubs that span multiple tiles and still have multiple components are split into blocks and compared pairwise,
   skipping block pairs within the largest component. If that needs many blocks, as with many pages generated from
   one template, a prefix filter first regroups the documents by their rarest shingles. This prunes false positives
   but provably keeps every similar pair, so every candidate pair ends up connected, compared or ruled out.

Buckets are never capped and pairs are never materialized. The cost of a group of near duplicates or false
positives is linear in its size, even if it is a third of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from shoplake.llm import minhash
from shoplake.llm.batches import make_arrow_udf
from shoplake.llm.corpus import select_id_and_text
from shoplake.operators.frames import unique_column_name
from shoplake.operators.graph import connected_components
from shoplake.operators.skew import broadcast_if_small, join_stored
from shoplake.session import checkpointed

# Fixed per-document overhead, in shingles, so that the tile load limit also bounds the documents per tile.
_DOCUMENT_LOAD = 1000
# Blocks for pairwise comparison are larger than tiles, since each document is replicated once per block.
_TILES_PER_BLOCK = 2
_FEW_BLOCKS = 4
_SETS_PER_CALL = 2048


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    With 40 ``bands`` of 6 ``rows``, the false negative rate is five per million at similarity 0.8, and far lower
    above that; a lower threshold needs fewer rows. ``tile_load`` bounds the shingles that a task compares at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    tile_load: int = 250_000

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for every row.

    Rows with no words, a null text or a null id match nothing and are kept. A null id gets a null component.
    Duplicate rows get identical results. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    sketches = checkpointed(
        texts.select("doc_id", _sketch(similarity).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    is_matchable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    sketches = sketches.withColumn("digest", when(is_matchable, col("digest")))
    sketches = join_stored(
        sketches, _min_id_per_shared_key(sketches, "digest", "original"), ["digest"]
    )
    sketches = sketches.withColumn("original", coalesce("original", "doc_id"))

    roots = _find_components(
        texts, sketches.filter(is_matchable & expr("doc_id = original")), similarity
    )
    with_roots = join_stored(
        sketches.drop("buckets"), roots.toDF("original", "root"), ["original"]
    )
    component = coalesce("root", "original")
    return with_roots.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, unchanged. Rows sharing an id are kept or dropped together."""
    dropped_id = unique_column_name(docs, "_dropped")
    dropped = (
        near_duplicate_groups(docs, similarity)
        .filter("NOT kept")
        .select(col("doc_id").alias(dropped_id))
    )
    return docs.join(
        broadcast_if_small(dropped), col("doc_id") == col(dropped_id), "anti"
    )


def _sketch(similarity: Similarity) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(texts, similarity.shingle_words)
        bands = similarity.bands
        signature_batches = (
            minhash.minhash_signatures(batch, bands * similarity.rows)
            for batch in batched(sets, _SETS_PER_CALL)
        )
        keys = np.concatenate(
            [minhash.band_keys(signatures, bands) for signatures in signature_batches]
        )
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * bands, keys.ravel()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    return make_arrow_udf(
        compute_sketches,
        "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>",
    )("text")


def _min_id_per_shared_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return the minimum ``doc_id``, as ``name``, for each non-null ``key`` shared by multiple documents."""
    id_bounds = (
        rows.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.min("doc_id").alias(name), F.max("doc_id").alias("largest"))
    )
    return id_bounds.filter(col(name) < col("largest")).drop("largest")


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node`` and ``root`` for each document connected to one with a smaller id."""
    load = least(col("n_shingles") + _DOCUMENT_LOAD, lit(similarity.tile_load // 2))
    entries = sketches.select(
        "doc_id", load.alias("load"), explode("buckets").alias("bucket")
    )
    hub_entries = join_stored(
        entries, _min_id_per_shared_key(entries, "bucket", "hub"), ["bucket"]
    ).filter("hub IS NOT NULL")
    members = checkpointed(hub_entries.select("hub", "doc_id", "load").distinct())
    candidates = broadcast_if_small(members.select("doc_id").distinct())
    texts = checkpointed(texts.join(candidates, "doc_id", "semi").distinct())

    tile_counts = members.groupBy("hub").agg(
        ceil(F.sum("load") / similarity.tile_load).alias("tiles")
    )
    members = join_stored(members, tile_counts.filter("tiles > 1"), ["hub"])
    # Replicate the hub document to all of its tiles, so members similar to it are connected across tiles.
    tile_assignments = members.fillna(1, "tiles").selectExpr(
        "hub",
        "doc_id",
        "doc_id AS component",
        "explode(IF(doc_id = hub, sequence(0L, tiles - 1), array(pmod(xxhash64(hub, doc_id), tiles)))) AS tile",
    )
    roots = connected_components(
        _find_similarity_edges(tile_assignments, texts, similarity)
    )

    if (multi_tile := members.filter("tiles > 1")).isEmpty():
        return roots
    component = coalesce("root", "doc_id")
    multi_tile = join_stored(multi_tile, roots.toDF("doc_id", "root"), ["doc_id"])
    multi_tile = _with_block_layout(
        multi_tile.withColumns({"component": component, "party": component}), similarity
    )
    if not (
        oversized := multi_tile.filter(col("outer_blocks") > _FEW_BLOCKS)
    ).isEmpty():
        regrouped = _with_block_layout(
            _apply_prefix_filter(oversized, texts, similarity), similarity
        )
        multi_tile = multi_tile.filter(col("outer_blocks") <= _FEW_BLOCKS).unionByName(
            regrouped
        )
    if multi_tile.isEmpty():
        return roots
    return connected_components(
        _find_similarity_edges(
            _assign_comparison_tiles(multi_tile), texts, similarity
        ).union(roots)
    )


def _with_block_layout(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Add block counts, keeping only hubs with more than one ``party`` (a group needing no internal comparisons).

    ``inside`` flags a hub's largest group, which spans ``inner_blocks`` blocks; the rest span ``outer_blocks``.
    """
    block_load = _TILES_PER_BLOCK * similarity.tile_load
    layouts = (
        members.groupBy("hub", "party")
        .agg(F.sum("load").alias("load"))
        .groupBy("hub")
        .agg(
            F.max(struct("load", "party")).party.alias("largest"),
            ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
            ceil(F.max("load") / block_load).alias("inner_blocks"),
        )
    )
    return checkpointed(
        join_stored(members, layouts, ["hub"])
        .filter("outer_blocks > 0")
        .selectExpr(
            "hub",
            "doc_id",
            "load",
            "component",
            "party <=> largest AS inside",
            "outer_blocks",
            "inner_blocks",
        )
    )


def _apply_prefix_filter(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Regroup ``members`` under new hubs using the prefix filter of Xiao et al. (2008).

    With shingles sorted by ascending frequency, two similar sets share one within the first 1 - t of the larger
    set (probing prefix) and the first (1 - t) / (1 + t) of the smaller (indexing prefix). A shingle therefore forms
    a bucket only if it is in some document's indexing prefix, and documents that have it later share one ``party``.
    """

    def is_in_prefix(overlap: Fraction) -> Column:
        return expr(
            f"(size - rank + 1) * {overlap.denominator} >= size * {overlap.numerator}"
        )

    def extract_shingles(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch, similarity.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    shingle = explode(make_arrow_udf(extract_shingles, "array<bigint>")("text")).alias(
        "shingle"
    )
    documents = members.select("doc_id", "load", "component").distinct()
    shingles = checkpointed(
        documents.join(texts, "doc_id").select(*documents.columns, shingle)
    )
    doc_window = Window.partitionBy("doc_id")
    threshold = similarity.exact_threshold
    prefixes = checkpointed(
        join_stored(
            shingles,
            shingles.groupBy("shingle").count().filter("count > 1"),
            ["shingle"],
        )
        .withColumns(
            {
                "rank": row_number().over(doc_window.orderBy("count", "shingle")),
                "size": count("*").over(doc_window),
            }
        )
        .filter(isnotnull("count") & is_in_prefix(threshold))
        .withColumn(
            "party",
            when(is_in_prefix(2 * threshold / (1 + threshold)), col("component")),
        )
    )
    # Invert the bits so these hub ids do not collide with those from LSH banding.
    hub = bitwise_not(F.min(when(isnotnull("party"), col("doc_id")))).alias("hub")
    buckets = prefixes.groupBy("shingle").agg(
        hub, expr("min(component) < max(component) AS divided")
    )
    bucket_members = join_stored(
        prefixes, buckets.filter("divided AND hub IS NOT NULL"), ["shingle"]
    ).filter("divided")
    return checkpointed(
        bucket_members.groupBy("hub", *documents.columns).agg(
            F.max("party").alias("party")
        )
    )


def _assign_comparison_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so any two hub members share one, unless both are ``inside``. Outer blocks are numbered first."""
    block = "IF(inside, outer_blocks + pmod(xxhash64(doc_id), inner_blocks), pmod(xxhash64(doc_id), outer_blocks))"
    return (
        members.withColumn("block", expr(block))
        .withColumn(
            "partner",
            expr(
                "explode(sequence(0L, outer_blocks + IF(inside, 0, inner_blocks) - 1))"
            ),
        )
        .withColumn(
            "tile",
            expr("shiftleft(least(block, partner), 32) + greatest(block, partner)"),
        )
        .select("hub", "doc_id", "component", "tile")
    )


def _find_similarity_edges(
    tile_assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (``node``, ``other``) between the components merged within each tile."""

    def merge_components(tile: pa.Table) -> pa.Table:
        before = tile["component"].to_numpy()
        sets = minhash.shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        after = minhash.union_similar_groups(sets, before, similarity.exact_threshold)
        return pa.table(
            {"node": before[before != after], "other": after[before != after]}
        )

    return (
        tile_assignments.join(texts, "doc_id")
        .groupBy("hub", "tile")
        .applyInArrow(merge_components, "node bigint, other bigint")
    )
