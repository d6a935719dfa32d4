"""Tests for the quality rules against a plain Python reference, and for the quality model's held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger.llm.quality import drop_low_quality, score_quality, logistic
from roadledger.llm.quality_training import platt_scaling, train_quality_model
from roadledger.llm.text_features import hashed_ngrams, text_statistics
from roadledger.session import create_small_dataframe
from roadledger.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, rows, words_of

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
batches = st.lists(
    st.none() | st.text("ab  \n\r#|é😀", max_size=50), min_size=1, max_size=5
)


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(batches)
def test_statistics_match_plain_python(texts):
    assert list(zip(*text_statistics(pa.array(texts, pa.string())).values())) == list(
        map(plain_statistics, texts)
    )


@settings(deadline=None)
@given(batches)
def test_features_are_independent_of_other_rows_in_batch(texts):
    batch_features = hashed_ngrams(pa.array([*texts, "after"]))
    single_row_features = hashed_ngrams(pa.array(texts[-1:], pa.string()))
    for batch, single_row in zip(batch_features, single_row_features):
        row_slice = slice(batch.bounds[-3], batch.bounds[-2])
        assert np.array_equal(batch.slots[row_slice], single_row.slots) and np.allclose(
            batch.values[row_slice], single_row.values
        )


def test_platt_scaling_recovers_true_coefficients_and_stays_finite():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 10, 20_000)
    labels = rng.random(len(margins)) < logistic(0.2 * margins - 1)
    assert platt_scaling(margins, labels) == pytest.approx((0.2, -1), abs=0.05)
    assert np.isfinite(
        [platt_scaling(margins, margins > 0), platt_scaling(margins * 0, labels)]
    ).all()


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    model = train_quality_model(docs_df, labels_df.where("doc_id % 4 <> 0"))
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0").toDF("doc_id", "good", "abusive"), "doc_id"
    )
    scores = (
        score_quality(held_out_df, model, carry=["good", "abusive"])
        .where("NOT base_failed")
        .toPandas()
    )
    assert (scores.kept == (scores.good == 1)).mean() >= 0.97
    assert ((scores.quality_probability - scores.good) ** 2).mean() < 0.02
    assert (
        scores.toxic[scores.abusive == 0].mean() <= 0.02
        and scores.toxic[scores.abusive == 1].mean() >= 0.8
    )


def test_duplicated_toxic_text_does_not_make_its_benign_words_toxic(spark):
    duplicated_text = generate_text("copied", 100, vocabulary=600)
    # "grumble" is a placeholder for an insult.
    texts = [
        generate_text(seed, 100, vocabulary=600) + " grumble" * 3 * (seed % 5 == 0)
        for seed in range(400)
    ]
    texts += [f"{duplicated_text} grumble grumble grumble {i}" for i in range(200)]
    labels = [(doc_id, 1, int("grumble" in text)) for doc_id, text in enumerate(texts)]
    model = train_quality_model(
        documents(spark, texts), create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    held_out_df = documents(
        spark,
        [duplicated_text, generate_text("new", 100, vocabulary=600) + " grumble" * 3],
    )
    assert rows(score_quality(held_out_df, model).select("doc_id", "toxic")) == [
        (0, False),
        (1, True),
    ]


def test_detects_toxicity_at_any_text_length_and_in_unseen_word_forms(spark):
    # "grumble0" to "grumble3" are placeholders for insults.
    texts = [
        generate_text(seed, 100) + f" grumble{seed % 4}" * (seed % 5 == 0)
        for seed in range(400)
    ]
    labels = [(doc_id, 1, int("grumble" in text)) for doc_id, text in enumerate(texts)]
    model = train_quality_model(
        documents(spark, texts), create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    long_text = generate_text("book", 400_000, vocabulary=10**7)
    scores_df = score_quality(
        documents(spark, [long_text, f"{long_text} Grumble2!", "grumbles", None]), model
    )
    assert rows(scores_df.select("doc_id", "toxic")) == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1, 0), (1, 1, 0), (2, None, None), (None, 0, 1), (999, 0, 1)]]
)
def test_filters_by_rules_only_without_low_quality_or_toxic_examples(spark, labels):
    half_repeated = f"{generate_text('twice', 25)} {generate_text('once', 50)} {generate_text('twice', 25)}"
    valid_texts = [
        generate_text(1, 50),
        half_repeated,
        generate_text(2, 150_000),
        generate_text(1, 50),
    ]
    texts = [
        *valid_texts,
        generate_text(1, 49),
        f"{half_repeated} {generate_text('twice', 3)}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts, [None, 1, 1, *range(2, len(texts) - 1)])
    docs_df = docs_df.withColumns(
        {name: F.lit("old") for name in ("kept", "quality", "row")}
    )
    model = train_quality_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    scored_rows = score_quality(docs_df, model, carry=["text", "kept"]).collect()
    assert Counter(row[:8] for row in scored_rows) == Counter(
        (text, *plain_statistics(text), text not in valid_texts, text in valid_texts)
        for text in texts
    )
    assert rows(drop_low_quality(docs_df, model)) == rows(
        docs_df.where(F.col("text").isin(valid_texts))
    )
