"""Tests for benchmark decontamination, using dynamic-programming edit distance as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger.llm import decontamination, queries, spans
from roadledger.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from roadledger.llm.edit_search import PassageIndex, find_best_match_end
from roadledger.session import create_small_dataframe
from roadledger.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, generate_text, rows

# A synthetic benchmark item.
QUESTION = "Die Straße führt über den Fluss; wie heißt die älteste Brücke der Stadt?"


def min_edit_distance(passage, text) -> int:
    row = [0] * (len(text) + 1)
    for i, passage_word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def make_benchmark_table(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=70),
)
def test_bit_vector_edit_distance_matches_reference(passage, text):
    assert find_best_match_end(passage, text)[0] == min_edit_distance(passage, text)


@pytest.mark.parametrize("edit_share", [0.2, 0.35])
def test_search_has_high_recall_at_max_edits_and_no_false_positives(edit_share):
    items = [
        generate_text(("item", length).__repr__(), length) for length in range(8, 68)
    ]
    quotations = [
        edited(item, seed, int(len(item.split()) * edit_share))
        for seed in range(5)
        for item in items
    ]
    texts = [
        f"{generate_text(seed, seed % 9)} {text} {generate_text(-seed, seed % 7)}"
        for seed, text in enumerate(quotations)
    ]
    texts += [edited(item, 1, len(item.split()) * 2 // 3) for item in items]
    index = PassageIndex(
        [spans.words(pa.array([item])).hashes() for item in items],
        edit_share,
        recall=0.99,
    )
    words = spans.words(pa.array(texts))
    min_distances = {}
    for match in index.search(words.hashes(), words.bounds):
        min_distances[match.row, match.passage] = min(
            match.distance, min_distances.get((match.row, match.passage), np.inf)
        )
    for (row, item), distance in min_distances.items():
        assert distance == min_edit_distance(items[item].split(), texts[row].split())
        assert distance <= len(items[item].split()) * edit_share
    assert sum(
        (row, row % len(items)) in min_distances for row in range(len(quotations))
    ) >= 0.98 * len(quotations)


def test_flags_all_verbatim_quotations_and_few_other_documents_in_sample(
    spark, sample_dir
):
    items = [
        text
        for (text,) in read_table(spark, sample_dir, "benchmark")
        .select("text")
        .collect()
    ]
    docs = read_table(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id
        for doc in docs
        if any(item.upper() in doc.text.upper() for item in items)
    }
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        len(report) == len(docs)
        and verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.25 * len(verbatim_ids)
    )


@pytest.mark.parametrize("block_bytes", [700, 1_000_000])
def test_finds_benchmark_matches_in_edge_case_texts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    essay = generate_text("essay", 300)
    excerpt = " ".join(essay.split()[100:200])
    benchmark_df = make_benchmark_table(
        spark,
        [(1, QUESTION), (1, QUESTION), (None, essay), (3, None), (4, ""), (5, "one")],
    )
    noisy_question = QUESTION.upper().replace(" ", "!!\n")
    texts = [
        f"So: {QUESTION}",
        noisy_question,
        f"{generate_text(1, 150_000)} {QUESTION.replace('älteste ', '')}",
        excerpt,
        *EDGE_CASE_TEXTS,
    ]
    question_halves = [" ".join(QUESTION.split()[:7]), " ".join(QUESTION.split()[7:])]
    assert rows(
        find_benchmark_matches(
            documents(spark, texts + question_halves).coalesce(1), benchmark_df
        ).drop("key")
    ) == [
        (0, 1, 1, 13, 0, QUESTION[:-1]),
        (1, 1, 0, 13, 0, noisy_question[:-1]),
        (2, 1, 150_000, 12, 1, QUESTION.replace("älteste ", "")[:-1]),
        (3, None, 0, 100, 0, excerpt),
    ]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark, [QUESTION, None, QUESTION, QUESTION, "clean"], [None, None, 1, 1, 1]
    )
    docs_df = docs_df.withColumns({"key": F.lit("k"), "contaminated": F.lit("old")})
    benchmark_df = make_benchmark_table(spark, [(1, QUESTION), (2, QUESTION)])
    report_df = contamination_report(
        docs_df, benchmark_df, carry=["doc_id", "contaminated"]
    )
    assert rows(report_df) == [
        (None, False, 0, None),
        (None, True, 2, 0),
        (1, False, 0, None),
        *[(1, True, 2, 0)] * 2,
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert rows(clean_df) == [
        (None, None, "web", "k", "old"),
        (1, "clean", "web", "k", "old"),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 5
