"""Tests for repeated passage removal, using brute-force sliding window counts as the reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger.llm import phrase_automata, queries, repeated_passages, spans
from roadledger.llm.repeated_passages import remove_repeated_passages
from roadledger.sources.tables import read_table, write_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    rows,
    words_of,
)


def brute_force_repeated_positions(texts: list, window: int) -> list[set[int]]:
    words_by_doc = list(map(words_of, texts))
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def brute_force_retained_words(texts: list, window: int) -> list[list[str]]:
    repeated_positions = brute_force_repeated_positions(texts, window)
    return [
        [word for i, word in enumerate(words_of(text)) if i not in positions]
        for text, positions in zip(texts, repeated_positions)
    ]


def locate_repeated_positions(
    texts: list, copy_counts: list[int], window: int
) -> list[set[int]]:
    repeated_positions = [set() for _ in texts]
    for row, start, end in zip(
        *phrase_automata.locate_repeats(
            spans.words(pa.array(texts)), np.array(copy_counts), window
        )
    ):
        repeated_positions[row].update(range(start, end))
    return repeated_positions


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=16), st.integers(1, 2)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 5),
)
def test_automaton_finds_all_repeated_windows(shard, window):
    texts = [" ".join(letters) for letters, _ in shard]
    copy_counts = [count for _, count in shard]
    duplicates = [text for text, count in zip(texts, copy_counts) if count == 2]
    assert (
        locate_repeated_positions(texts, copy_counts, window)
        == brute_force_repeated_positions(texts + duplicates, window)[: len(texts)]
    )


def test_encodes_words_as_character_pairs_when_vocabulary_exceeds_alphabet(monkeypatch):
    monkeypatch.setattr(phrase_automata, "_SYMBOLS", 3)
    texts = [generate_text(seed, 80, vocabulary=8) for seed in range(4)]
    assert locate_repeated_positions(
        texts, [1] * 4, 4
    ) == brute_force_repeated_positions(texts, 4)


def assert_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, words, retained_words in zip(
            ids, map(words_of, texts), brute_force_retained_words(texts, 35)
        )
    ]
    assert rows(queries.repeated_passages(spark, data_dir)) == expected


def test_sample_matches_brute_force(spark, sample_dir):
    assert_query_matches_brute_force(spark, sample_dir)


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        queries.REMOVE_REPEATED_PASSAGES_SQL,
        sample_dir,
    )


def test_handles_window_boundaries_and_periodic_and_long_texts(spark, tmp_path):
    full_window = generate_text("exact", 35)
    short_text = generate_text("short", 34)
    intra_doc_repeat = generate_text("own", 40)
    long_text = generate_text("long", 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"a {full_window} b",
        full_window.replace(" ", "\n\t"),
        f"c {short_text} d",
        f"e {short_text} f",
    ]
    texts += [
        full_window.upper(),
        f"{intra_doc_repeat} between {intra_doc_repeat}",
        "x " * 35,
        "y " * 36,
        "p q r " * 13,
        "s t u v " * 9,
    ]
    texts += [long_text, " ".join(long_text.split()[-60:])]
    write_table(documents(spark, texts), str(tmp_path), "documents")
    assert_query_matches_brute_force(spark, str(tmp_path))


@pytest.mark.parametrize("window", [1, 8])
def test_skewed_anchors_fall_back_to_per_window_search(
    spark, monkeypatch, tiny_tasks, window
):
    monkeypatch.setattr(repeated_passages, "ANCHOR_LOAD_WORDS", 30)
    rng = random.Random(1)
    shared_passage = generate_text("common", 30)
    texts = [
        f"{generate_text(seed // 2, 6)} {edited(shared_passage, seed, seed % 5)} {generate_text(-seed, 9)}"
        for seed in range(150)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(20)] + [
        "k " * 30,
        "k " * 9,
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, texts), window)
    assert [
        words_of(text) for _, text in rows(deduplicated_df.select("doc_id", "text"))
    ] == brute_force_retained_words(texts, window)


def test_preserves_whitespace_with_null_ids_duplicate_ids_and_column_name_collisions(
    spark,
):
    texts = [" keep\n\na b\tc  this\n", "x a b c", "p q r", "p q r", None]
    docs_df = documents(spark, texts, [None, 1, 2, 2, 3]).withColumns(
        {"key": F.lit("k"), "n_words": F.lit("old")}
    )
    assert rows(
        remove_repeated_passages(docs_df, 3, carry=["doc_id", "key", "n_words"])
    ) == [
        (None, "k", " keep\n\nthis\n", 5, 3, [(1, 4)]),
        (1, "k", "x ", 4, 3, [(1, 4)]),
        *[(2, "k", "", 3, 3, [(0, 3)])] * 2,
        (3, "k", "", 0, 0, []),
    ]


def test_removes_many_disjoint_repeats_from_single_document(spark):
    n_repeats = 150_000
    text = " ".join(f"again and again own{i}" for i in range(n_repeats))
    result = remove_repeated_passages(documents(spark, [text]), window=3).first()
    assert result.removed == [(4 * i, 4 * i + 3) for i in range(n_repeats)]
    assert result.text.split() == [f"own{i}" for i in range(n_repeats)]
