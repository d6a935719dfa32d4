"""Score documents with two heuristic rules and logistic regression on hashed word and character n-grams.

The regression is fitted with Spark on labelled documents. Its scores are calibrated to probabilities with Platt
scaling on held-out labelled documents, so that fixed thresholds are comparable across corpora.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.llm.arrays import segment_sums
from roadledger.llm.tasks import Columns, annotate_texts, filter_by_text
from roadledger.llm.text_features import SparseRows, text_statistics

FeatureExtractor = Callable[[pa.Array], list[SparseRows]]

_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, quality_probability double, toxic_probability double, toxic boolean
"""


@dataclass(frozen=True)
class Thresholds:
    """Filter thresholds. A document fails the rules if it has too few words, or too many in repeated trigrams."""

    least_words: int = 50
    most_repeat_percent: int = 50
    least_quality: float = 0.5
    most_toxicity: float = 0.5


class LinearModel(NamedTuple):
    """A linear model with a feature extractor (``features``), one weight per hashed feature, and an intercept."""

    features: FeatureExtractor
    weights: np.ndarray
    intercept: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        partial_scores = (
            segment_sums(
                self.weights[matrix.slots] * matrix.values, matrix.bounds, np.float64
            )
            for matrix in self.features(texts)
        )
        return self.intercept + sum(partial_scores)


class QualityModel(NamedTuple):
    """Two calibrated classifiers: quality uses relative n-gram frequencies, and toxicity uses word and stem presence."""

    quality: LinearModel
    toxicity: LinearModel


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns with the statistics, scores and filter flags for its full ``text``.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated trigrams. A document is ``kept`` unless it fails the heuristic rules (``base_failed``) or its
    ``quality_probability`` is below the threshold. It is flagged ``toxic``, independently of ``kept``, if its
    ``toxic_probability`` is above the threshold. A value exactly at a threshold passes.

    A null text is treated as empty, so it has too few words. Rows are scored independently, regardless of ID. An
    output column replaces a ``carry`` column of the same name, and empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate_texts(
        docs,
        lambda texts: _score_batch(texts, broadcast_model.value, thresholds),
        _QUALITY_SCHEMA,
        carry,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept`` and not ``toxic``, unchanged."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def passes_filters(texts):
        results = _score_batch(texts, broadcast_model.value, thresholds)
        return results["kept"] & ~results["toxic"]

    return filter_by_text(docs, passes_filters)


def _score_batch(
    texts: pa.Array, model: QualityModel, thresholds: Thresholds
) -> Columns:
    statistics = text_statistics(texts)
    quality = logistic(model.quality.log_odds(texts))
    toxicity = logistic(model.toxicity.log_odds(texts))
    is_repetitive = (
        100 * statistics["n_repeat_words"]
        > thresholds.most_repeat_percent * statistics["n_words"]
    )
    fails_rules = (statistics["n_words"] < thresholds.least_words) | is_repetitive
    return statistics | {
        "base_failed": fails_rules,
        "kept": ~fails_rules & (quality >= thresholds.least_quality),
        "quality_probability": quality,
        "toxic_probability": toxicity,
        "toxic": toxicity > thresholds.most_toxicity,
    }
