"""Near-duplicate clustering: similarity sketches and LSH banding find candidates, and full shingle sets verify them.

No step enumerates all pairs in a bucket or needs a whole bucket in one task:

1. Documents with identical shingle sets are linked directly, and only one representative is processed further.
2. Each bucket uses its most central document as the pivot. Buckets with the same pivot form a group, so a text
   is shuffled once per group instead of once per band.
3. Each group is split into blocks of bounded size, with the pivot replicated to each. A task compares one block
   and returns only a spanning forest. Most groups fit in one block, and in a large cluster of near duplicates
   most documents connect to the pivot in this step.
4. Documents not connected to the pivot (``stray``) may still match a document in another block. Prefix filtering
   (Xiao, Wang, Lin and Yu, WWW 2008) finds exactly those that could, and they are compared block by block.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm import shingles
from roadledger.llm.arrays import (
    sizes_to_bounds,
    mix64,
    owners,
    concat_ranges,
    segment_sums,
)
from roadledger.llm.frames import materialize_and_count
from roadledger.llm.tasks import map_batches
from roadledger.operators.components import connected_components
from roadledger.scratch import prepare_lookup_table

BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 500_000

_VERIFIED_SCHEMA = "pivot long, node long, size long, doc_id long, root long, stray boolean, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``shingle_words`` forms a
    single shingle. ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold; more similar
    pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0.05 <= self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"{self} needs a word or more, a threshold from 0.05 to 1 and a miss rate below 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest ID in the connected component, and the document with that ID is ``kept``.
    A text that is null or has no words has no shingles and no edges. A row with a null ID has no edges either: it
    is kept, with a null component. Rows that share an ID count as one document with the edges of all their texts.
    Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.selectExpr(
        "xxhash64(doc_id, text) AS node", "bigint(doc_id) AS doc_id", "text"
    )
    sketches, _ = materialize_and_count(_compute_sketches(texts, config))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"),
        F.min("node").alias("first"),
        F.count("*").alias("copies"),
    )
    valid_sketches = valid_sketches.join(
        prepare_lookup_table(digest_groups.filter("copies > 1")), "digest", "left"
    )
    distinct_sets = valid_sketches.filter("first IS NULL OR node = first")
    edges = valid_sketches.select("doc_id", "root").unionByName(
        _find_similarity_edges(distinct_sets, texts, config)
    )

    labels = connected_components(edges.filter("doc_id <> root").toDF("a", "b"))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    clusters = labels.join(prepare_lookup_table(min_ids), "component").selectExpr(
        "node AS doc_id", "smallest"
    )
    return sketches.join(clusters, "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "coalesce(smallest = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest ID in each cluster, unchanged. All rows with a null ID are kept.

    If that ID is duplicated, keep the row with the longest text, breaking ties by the lexicographically greatest.
    """
    clusters = cluster_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    duplicates = (
        clusters.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .select("doc_id", "kept")
    )
    duplicates = prepare_lookup_table(duplicates)
    nested = docs.select(F.struct("*").alias("doc"), "doc_id")
    deduped = nested.join(duplicates, "doc_id", "left_anti")
    if not (repeated_ids := duplicates.filter("kept")).isEmpty():
        longest_doc = F.expr("max_by(doc, struct(length(doc.text), doc.text)) AS doc")
        deduped = deduped.unionByName(
            nested.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(longest_doc)
        )
    return deduped.select("doc.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, ``digest`` and LSH ``buckets`` of each text's shingle set."""
    banding = shingles.Banding.for_similarity(config.threshold, config.miss_rate)

    def sketch_batch(batch):
        sets = shingles.hashed_shingle_sets(batch["text"], config.shingle_words)
        keys = shingles.band_keys(sets, banding)
        return {
            "node": batch["node"],
            "doc_id": batch["doc_id"],
            "size": sets.sizes,
            "digest": [
                hashlib.sha256(sets.elements[start:end]).digest()[:16]
                for start, end in pairwise(sets.bounds)
            ],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * banding.bands, keys.ravel()
            ),
        }

    return map_batches(
        texts,
        sketch_batch,
        "node long, doc_id long, size long, digest binary, buckets array<long>",
    )


def _find_similarity_edges(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified ``doc_id, root`` edges to connect every pair of similar documents that share a bucket."""
    members = _build_candidate_groups(sketches.withColumn("stray", F.lit(True)))
    candidates = texts.join(
        prepare_lookup_table(members.select("node").distinct()), "node", "left_semi"
    )
    candidates, _ = materialize_and_count(candidates.distinct())

    block_id_sql = "pmod(node, blocks)"
    blocks_sql = (
        f"explode(if(node = pivot, sequence(0L, blocks - 1), array({block_id_sql})))"
    )
    verified, _ = materialize_and_count(
        _verify(
            members.join(candidates, "node").withColumn("tile", F.expr(blocks_sql)),
            config,
        )
    )
    edges = verified.select("doc_id", "root")
    cross_block_candidates = verified.filter("size(buckets) > 0")
    if cross_block_candidates.filter("stray").isEmpty():
        return edges

    # Tile (i, j) holds the unmatched (``stray``) documents of block i and all members of block j.
    member_tiles_sql = (
        f"transform(sequence(0L, stray_blocks - 1), i -> i * blocks + {block_id_sql})"
    )
    stray_tiles_sql = "transform(sequence(0L, blocks - 1), j -> pmod(node, stray_blocks) * blocks + j)"
    tiles = F.expr(
        f"explode(if(stray, array_union({member_tiles_sql}, {stray_tiles_sql}), {member_tiles_sql}))"
    )
    regrouped = (
        _build_candidate_groups(cross_block_candidates)
        .join(candidates, "node")
        .withColumn("tile", tiles)
    )
    return edges.unionByName(
        _verify(regrouped, config, with_prefixes=False).select("doc_id", "root")
    )


def _build_candidate_groups(bucketed_docs: DataFrame) -> DataFrame:
    """Merge ``buckets`` with multiple members, at least one of them ``stray``, into groups keyed by ``pivot``.

    Returns one row per group member, with the group's ``blocks`` and ``stray_blocks`` counts and minimum set size.
    """
    entries = bucketed_docs.select(
        "node", "size", "stray", F.explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("company"), F.max("stray").alias("open")
    )
    entries, _ = materialize_and_count(
        entries.join(
            prepare_lookup_table(
                bucket_stats.filter("company > 1 AND open").drop("open")
            ),
            "bucket",
        )
    )

    # Pick pivots by centrality: an original shares a bucket with most of its variants, so they all connect to it.
    centrality = entries.groupBy("node").agg(F.sum("company").alias("centrality"))
    pivots = (
        entries.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.expr("max((centrality, node)).node AS pivot"))
    )
    members = entries.join(prepare_lookup_table(pivots), "bucket").groupBy(
        "pivot", "node", "size"
    )
    members, _ = materialize_and_count(members.agg(F.max("stray").alias("stray")))

    def build_block_count_sql(condition: str) -> str:
        doc_count = f"count_if({condition})"
        shingle_count = f"sum(if({condition}, size, 0))"
        return f"least({doc_count}, ceil(greatest({doc_count} / {BLOCK_DOCUMENTS}, {shingle_count} / {BLOCK_SHINGLES})))"

    group_stats = members.groupBy("pivot").agg(
        F.expr(build_block_count_sql("true")).alias("blocks"),
        F.expr(build_block_count_sql("stray")).alias("stray_blocks"),
        F.min("size").alias("least_size"),
    )
    return members.join(prepare_lookup_table(group_stats), "pivot")


def _verify(
    tiled_docs: DataFrame, config: SimilarityConfig, with_prefixes: bool = True
) -> DataFrame:
    """Compare full shingle sets within each tile and assign each document the ``root`` of its local component.

    If ``with_prefixes`` is set, documents in multi-block groups also get ``buckets`` for finding cross-block edges.
    """
    numerator, denominator = config.ratio

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingles.exact_shingle_sets(tile["text"], config.shingle_words)
        overlaps = shingles.intersection_sizes(sets)
        roots = _find_component_roots(
            overlaps * denominator
            >= (sets.sizes[:, None] + sets.sizes - overlaps) * numerator
        )
        pivot_index = np.argmax(tile["node"].to_numpy() == tile["pivot"].to_numpy())
        stray = roots != roots[pivot_index]
        buckets = pa.nulls(len(tile), pa.list_(pa.int64()))
        if with_prefixes and tile["blocks"][0].as_py() > 1:
            buckets = _compute_filter_prefixes(tile, pivot_index, stray, config)
        new_columns = {
            "root": tile["doc_id"].take(roots),
            "stray": stray,
            "buckets": buckets,
        }
        return pa.table(
            {name: tile[name] for name in ("pivot", "node", "size", "doc_id")}
            | new_columns
        )

    return tiled_docs.groupBy("pivot", "tile").applyInArrow(
        verify_tile, _VERIFIED_SCHEMA
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each vertex's component. ``adjacency`` must be symmetric with a true diagonal."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return roots


def _compute_filter_prefixes(
    tile: pa.Table, pivot_index: int, stray: np.ndarray, config: SimilarityConfig
) -> pa.ListArray:
    """Return bucket keys for a prefix of each shingle set, long enough that similar group members must share one.

    The pivot's shingles sort last because they are common across the group. A ``stray`` document has too few of
    them to match the pivot, so they alone cannot make it match a member at least as large as the pivot either.
    """
    numerator, denominator = config.ratio
    sets = shingles.hashed_shingle_sets(tile["text"], config.shingle_words)
    in_pivot = np.isin(
        sets.elements,
        sets.elements[sets.bounds[pivot_index] : sets.bounds[pivot_index + 1]],
    )
    sorted_shingles = sets.elements[
        np.argsort(2 * owners(sets.bounds) + in_pivot, kind="stable")
    ]
    min_overlap = np.maximum(
        -(-numerator * sets.sizes // denominator),
        -(
            -numerator
            * (sets.sizes + tile["least_size"].to_numpy())
            // (numerator + denominator)
        ),
    )
    lengths = sets.sizes - min_overlap + 1
    skip_pivot_shingles = ~stray & (sets.sizes >= sets.sizes[pivot_index])
    lengths = np.where(
        skip_pivot_shingles,
        np.minimum(lengths, segment_sums(~in_pivot, sets.bounds)),
        lengths,
    )
    buckets = (
        mix64(sorted_shingles[concat_ranges(sets.bounds[:-1], lengths)]).view(np.int64)
        ^ tile["pivot"][0].as_py()
    )
    return pa.ListArray.from_arrays(sizes_to_bounds(lengths), buckets)
