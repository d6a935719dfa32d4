"""Tests for language model scoring: unigram scores against plain Python, network normalization and held-out likelihood."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadledger.llm import queries, spans
from roadledger.llm.language_model import score_texts, train_language_model
from roadledger.llm.log_bilinear import Parameters, Scorer, Trainer
from roadledger.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    rows,
)

END = None


def compute_reference_scores(train_texts: list, texts: list) -> list[tuple]:
    """Return the expected ``(n_tokens, n_known, base_score)`` for each text."""
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), END]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_text = [
        [counts[token] for token in [*split_lowercase_words(text), END]]
        for text in texts
    ]
    scores = [
        math.fsum(math.log10((count + 0.5) / total) for count in token_counts)
        for token_counts in counts_by_text
    ]
    return [
        (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(score, rel=1e-9),
        )
        for token_counts, score in zip(counts_by_text, scores)
    ]


def generate_parameters(symbols: int, dimensions: int = 3) -> Parameters:
    rng = np.random.default_rng(1)
    shapes = (
        (dimensions, symbols),
        (2, dimensions, dimensions),
        (dimensions, symbols),
        symbols,
    )
    return Parameters(*(rng.normal(size=shape) for shape in shapes))


def test_probabilities_sum_to_one_for_each_context():
    first_symbols, second_symbols, targets = np.array(
        list(product([0, 7, 299], [1, 280], range(300)))
    ).T
    log_probs = Scorer(generate_parameters(300)).log_probabilities(
        np.stack([first_symbols, second_symbols]), targets
    )
    assert np.exp(log_probs).reshape(6, 300).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_differences():
    parameters = generate_parameters(5)
    frequencies = np.full(5, 0.2)
    contexts = np.array([[0, 1, 1], [2, 2, 4]])
    targets = np.array([3, 3, 0])
    noise = np.arange(32) % 5

    def objective():
        predicted = sum(
            matrix @ parameters.inputs[:, symbols]
            for matrix, symbols in zip(parameters.positions, contexts)
        )
        logits = (
            predicted.T @ parameters.outputs
            + parameters.biases
            - np.log(32 * frequencies)
        )
        return (
            -np.logaddexp(0, -logits[np.arange(3), targets]).sum()
            - np.logaddexp(0, logits[:, noise]).sum()
        )

    for array, gradient in zip(
        parameters,
        Trainer(parameters, frequencies, 0).gradients(contexts, targets, noise),
    ):
        for index in np.ndindex(array.shape):
            baseline = objective()
            array[index] += 1e-7
            assert (objective() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=2e-3
            )
            array[index] -= 1e-7


def test_sample_base_scores_match_reference_and_model_improves_held_out_likelihood(
    spark, sample_dir
):
    ids, texts = zip(
        *rows(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    scores = (
        queries.language_model_scores(spark, sample_dir).orderBy("doc_id").toPandas()
    )
    assert list(
        zip(scores.n_tokens, scores.n_known, scores.base_score)
    ) == compute_reference_scores(train_texts, texts)
    assert list(scores.held_out) == held_out
    assert set(scores.train_tokens) == {
        sum(len(split_lowercase_words(text)) + 1 for text in train_texts)
    }
    held_out_scores = scores[scores.held_out]
    assert (scores.score < 0).all() and (
        held_out_scores.score - held_out_scores.base_score
    ).sum() / held_out_scores.n_tokens.sum() > 0.15


def test_score_depends_on_word_order(spark):
    words = [f"w{i}" for i in range(20)]
    model = train_language_model(
        documents(
            spark, [" ".join(words * (20 + extra)) for extra in range(60)]
        ).coalesce(1)
    )
    forward_row, reversed_row = rows(
        score_texts(documents(spark, [" ".join(words), " ".join(words[::-1])]), model)
    )
    assert (
        forward_row[3] == pytest.approx(reversed_row[3])
        and forward_row[4] > forward_row[3] > reversed_row[4]
    )


def test_scores_edge_case_texts_with_mostly_out_of_lexicon_words(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed % 15, 80, vocabulary=200) for seed in range(20)],
    ]
    texts = [
        *train_texts,
        "never seen W1",
        generate_text("long", 150_000, vocabulary=300),
    ]
    model = train_language_model(
        documents(spark, train_texts), own_symbols=5, classes=7, lexicon_words=20
    )
    docs_df = documents(spark, texts, [None, *[1] * (len(texts) - 1)])
    docs_df = docs_df.withColumns({name: F.lit("old") for name in ("score", "row")})
    scored_rows = score_texts(docs_df, model, carry=["text", "score", "row"]).collect()
    rows_by_text = {row.text: row for row in scored_rows}
    assert len(scored_rows) == len(texts) and {row.row for row in scored_rows} == {
        "old"
    }
    assert [rows_by_text[text][2:5] for text in texts] == compute_reference_scores(
        train_texts, texts
    )

    counts = dict(model.word_counts.collect())
    words = spans.words(pa.array(["never seen w1"]))
    contexts, targets, _ = model.lexicon.examples(
        model.lexicon.look_up(words)[1], words.bounds
    )
    expected = Scorer(model.parameters).log_probabilities(
        contexts, targets
    ).sum() / math.log(10)
    for word, symbol in zip(["never", "seen", "w1"], targets):
        if symbol >= 5:
            class_total = model.tokens[symbol] + 0.5 * (model.types[symbol] + 1)
            expected += math.log10((counts.get(word, 0) + 0.5) / class_total)
    assert rows_by_text["never seen W1"].score == pytest.approx(expected, rel=1e-5)


def test_scores_texts_with_empty_training_set(spark):
    scores = rows(
        score_texts(
            documents(spark, [None, "some words"]),
            train_language_model(documents(spark, [])),
        )
    )
    assert [row[1:4] for row in scores] == compute_reference_scores(
        [], [None, "some words"]
    )
    assert all(-20 < row[4] < 0 for row in scores)
