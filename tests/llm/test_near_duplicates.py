"""Tests for near-duplicate clustering, using brute-force pairwise comparison as the reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadledger.llm import near_duplicates, queries, shingles
from roadledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from roadledger.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    split_lowercase_words,
    generate_text,
    rows,
)


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(threshold):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    )


def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(3000)]
    pairs = [
        (words[:size], words[size // 3 : size + size // 3])
        for size in (3, 30, 300, 1500)
    ]
    texts = pa.array(
        ["alone"] + [" ".join(doc_words) for pair in pairs for doc_words in pair]
    )
    sketches = shingles.fast_sketches(shingles.hashed_shingle_sets(texts, 1), 512)
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert (sketches[1::2] == sketches[2::2]).mean(axis=1) == pytest.approx(
        0.5, abs=0.08
    )
    single_row_sketches = shingles.fast_sketches(
        shingles.hashed_shingle_sets(texts.slice(3, 1), 1), 512
    )
    assert (single_row_sketches[0] == sketches[3]).all()


def test_lsh_banding_finds_pairs_at_exact_threshold():
    texts = []
    for pair_id in range(2000):
        words = [f"p{pair_id}w{i}" for i in range(20 * (1 + pair_id % 10))]
        texts += [" ".join(words), " ".join(words[: len(words) * 17 // 20])]
    keys = shingles.band_keys(
        shingles.hashed_shingle_sets(pa.array(texts), 1),
        shingles.Banding.for_similarity(0.85, 1e-6),
    )
    assert (keys[0::2] == keys[1::2]).any(axis=1).all()


def test_sample_matches_brute_force_and_sql(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    clusters_df = queries.near_duplicates(spark, sample_dir)
    assert rows(clusters_df) == brute_force_near_duplicates(texts, 3, "0.85")
    assert_matches_sql(clusters_df, queries.NEAR_DUPLICATE_CLASSES_SQL, sample_dir)


def test_handles_threshold_boundaries_transitive_matches_and_edge_case_texts(spark):
    words = [f"w{i}" for i in range(400)]
    boundary_texts = [
        " ".join(words[:22]),
        " ".join(words[:19]),
        " ".join(words[50:72]),
        " ".join(words[50:68]),
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(200, 100, -5)]
    long_text = generate_text("long", 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "École",
        "école",
        *boundary_texts,
        *chain,
        long_text,
        edited(long_text, 1, 300),
    ]
    actual = rows(
        cluster_near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85))
    )
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 3, "0.85")


@pytest.mark.parametrize("block", [4, 128])
def test_large_buckets_preserve_matches_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    original = generate_text("original", 150)
    boilerplate = generate_text("boilerplate", 60)
    variants = [edited(original, seed, 1 + seed % 9) for seed in range(180)]
    texts = [
        *variants,
        *(edited(text, text, 1) for text in variants[::3]),
        original,
        *[variants[8]] * 150,
    ]
    texts += [
        f"{boilerplate} {generate_text(seed // 2, 25)} end{seed}" for seed in range(160)
    ]
    assert rows(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(dict(enumerate(texts)), 5, "0.8")


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    a = generate_text("a", 40)
    b = generate_text("b", 50)
    docs_df = documents(
        spark, [a, a, a, b, b, a, None, None], ids=[None, 5, 5, 5, 7, 9, 3, 3]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("kept", "node", "doc", "count")}
    )
    assert rows(cluster_near_duplicates(docs_df)) == [
        (None, 36, None, True),
        *[(3, 0, 3, True)] * 2,
        *[(5, 36, 5, True)] * 2,
        (5, 46, 5, True),
        (7, 46, 5, False),
        (9, 36, 5, False),
    ]
    passthrough = ("web", "kept", "node", "doc", "count")
    assert rows(drop_near_duplicates(docs_df)) == [
        (None, a, *passthrough),
        (3, None, *passthrough),
        (5, b, *passthrough),
    ]
