"""Train and calibrate the quality model on a bounded sample of labelled documents."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roadledger.llm.arrays import HashTable, sizes_to_bounds, changes, owners
from roadledger.llm.frames import bounded_sample, materialize_and_count
from roadledger.llm.quality import FeatureExtractor, LinearModel, QualityModel, logistic
from roadledger.llm.shingles import hashed_shingle_sets
from roadledger.llm.tasks import annotate_texts, map_batches, map_partitions
from roadledger.llm.text_features import (
    FEATURE_SLOTS,
    hashed_ngrams,
    hashed_terms,
    listed_terms,
)
from roadledger.scratch import prepare_lookup_table

_SHINGLE_WORDS = 5
_CALIBRATION_FOLDS = 4
_REG_PARAM = 1e-6
_ITERATIONS = 30
# Maximum number of feature slots selected for each regression.
_MAX_FEATURES = 4096
# Log-likelihood ratio threshold; about one word in 100,000 reaches it by chance.
_MIN_ASSOCIATION_SCORE = 9


class _FeatureSelection(NamedTuple):
    """A feature extractor (``features``) and the ``slots`` selected for training, in ascending order."""

    features: FeatureExtractor
    slots: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> QualityModel:
    """Train the quality and toxicity classifiers on at most ``max_examples`` labelled rows of ``docs``.

    ``labels`` has a ``doc_id`` and binary (0 or 1) ``quality`` and ``toxic`` columns. Null labels are ignored, and
    conflicts are resolved by majority vote, with ties going to 1. Examples are deduplicated by id, and near duplicates
    with the same labels count once. Null text is treated as empty. A quarter of the examples is held out for
    calibration. A label with only one class yields a constant probability; with no examples, nothing is rejected.
    """
    majority_votes = [
        F.expr(f"double(avg({label}) >= 0.5) AS {label}")
        for label in ("quality", "toxic")
    ]
    labelled = (
        labels.groupBy("doc_id")
        .agg(*majority_votes)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = prepare_lookup_table(bounded_sample(labelled, max_examples, "doc_id"))
    sampled_docs = docs.select("doc_id", "text").join(sample, "doc_id")
    sampled_docs = sampled_docs.groupBy("doc_id", "quality", "toxic").agg(
        F.max("text").alias("text")
    )
    deduplicated = (
        _with_minhash_group(sampled_docs)
        .groupBy("family", "quality", "toxic")
        .agg(F.max("text").alias("text"))
    )
    examples, _ = materialize_and_count(
        deduplicated.withColumn(
            "held_back", F.expr(f"pmod(family, {_CALIBRATION_FOLDS}) = 0")
        )
    )
    return QualityModel(
        quality=_fit(
            examples.withColumnRenamed("quality", "label"),
            _select_informative_ngrams,
            default=1,
        ),
        toxicity=_fit(
            examples.withColumnRenamed("toxic", "label"), _select_toxic_terms, default=0
        ),
    )


def _with_minhash_group(examples: DataFrame) -> DataFrame:
    """Add ``family``, the minimum shingle hash of each text, which near duplicates usually share.

    Without deduplicating on it, every word of a widely copied toxic text would be learned as toxic.
    """

    def compute_minhash(texts):
        shingle_sets = hashed_shingle_sets(texts, _SHINGLE_WORDS)
        minhashes = np.zeros(len(texts), np.uint64)
        minhashes[shingle_sets.sizes > 0] = shingle_sets.elements[
            shingle_sets.bounds[:-1][shingle_sets.sizes > 0]
        ]
        return {"family": minhashes.view(np.int64)}

    return annotate_texts(
        examples, compute_minhash, "family long", carry=["quality", "toxic", "text"]
    )


def _fit(
    examples: DataFrame,
    select_features: Callable[[DataFrame], _FeatureSelection],
    default: int,
) -> LinearModel:
    """Fit a calibrated logistic regression for ``label``.

    With too few examples, fall back to a constant model biased towards ``default``.
    """
    examples = examples.filter("label IS NOT NULL")
    train_df = examples.filter("NOT held_back").select("label", "text")
    class_counts = np.zeros((2, 2))
    for is_holdout, label, count in (
        examples.groupBy("held_back", "label").count().collect()
    ):
        class_counts[int(is_holdout), int(label)] = count
    weights = np.zeros(FEATURE_SLOTS, np.float32)
    extractor, slots = (
        select_features(train_df)
        if class_counts[0].all()
        else _build_term_selection([])
    )
    if not len(slots):
        negatives, positives = class_counts.sum(axis=0) + 0.5 + 0.5 * np.eye(2)[default]
        return LinearModel(extractor, weights, float(np.log(positives / negatives)))

    regression = LogisticRegression(
        regParam=_REG_PARAM, maxIter=_ITERATIONS, standardization=False
    )
    fitted = regression.fit(_with_features(train_df, extractor, slots))
    weights[slots] = fitted.coefficients.toArray()
    model = LinearModel(extractor, weights, fitted.intercept)
    return (
        _calibrate(model, examples.filter("held_back"))
        if class_counts[1].all()
        else model
    )


def _count_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Count the examples containing each feature slot, per label."""

    def count_partition(batches):
        doc_freqs = np.zeros(2 * FEATURE_SLOTS, np.int64)
        for batch in batches:
            offsets = batch["label"].to_numpy().astype(np.int64) * FEATURE_SLOTS
            for part in hashed_ngrams(batch["text"]):
                np.add.at(doc_freqs, offsets[owners(part.bounds)] + part.slots, 1)
        yield {"cell": np.flatnonzero(doc_freqs), "count": doc_freqs[doc_freqs > 0]}

    counts = (
        map_partitions(examples, count_partition, "cell int, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        counts[0].to_numpy(), counts[1].to_numpy(), 2 * FEATURE_SLOTS
    ).reshape(2, -1)


def _select_informative_ngrams(examples: DataFrame) -> _FeatureSelection:
    """Select the n-gram slots most associated with either class, by log-likelihood ratio against independence."""
    observed = _count_document_frequencies(examples)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    log_ratios = np.log(
        np.divide(observed, expected, out=np.ones_like(observed), where=observed > 0)
    )
    scores = (observed * log_ratios).sum(axis=0)
    top_slots = np.argsort(-scores, kind="stable")[:_MAX_FEATURES]
    return _FeatureSelection(hashed_ngrams, np.sort(top_slots[scores[top_slots] > 0]))


def _select_toxic_terms(examples: DataFrame) -> _FeatureSelection:
    """Select the terms significantly associated with label 1.

    Using all n-grams would dilute the signal from a few toxic terms.
    """

    def count_term_documents(batch):
        rows, hashes = hashed_terms(batch["text"])
        hashes, term_ids = np.unique(hashes.view(np.int64), return_inverse=True)
        term_row_keys = np.sort(term_ids * len(batch) + rows)
        term_ids, rows = np.divmod(term_row_keys[changes(term_row_keys)], len(batch))
        toxic_term_ids = term_ids[batch["label"].to_numpy()[rows] > 0]
        return {
            "term": hashes,
            "holders": np.bincount(term_ids),
            "toxic": np.bincount(toxic_term_ids, minlength=len(hashes)),
        }

    sum_exprs = F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    doc_freqs = map_batches(
        examples, count_term_documents, "term long, holders long, toxic long"
    )
    doc_freqs, _ = materialize_and_count(doc_freqs.groupBy("term").agg(*sum_exprs))
    toxic_rate = (
        doc_freqs.agg(*sum_exprs).selectExpr("coalesce(toxic / holders, 0)").first()[0]
    )

    def llr_contribution(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed / (F.col("holders") * expected_rate)),
        ).otherwise(0)

    score = llr_contribution(F.col("toxic"), toxic_rate) + llr_contribution(
        F.expr("holders - toxic"), 1 - toxic_rate
    )
    toxic_terms = doc_freqs.filter(
        F.col("toxic") > F.col("holders") * toxic_rate
    ).filter(score > _MIN_ASSOCIATION_SCORE)
    return _build_term_selection(
        [
            row.term
            for row in toxic_terms.orderBy(score.desc(), "term").take(_MAX_FEATURES)
        ]
    )


def _build_term_selection(hashes: list[int]) -> _FeatureSelection:
    slots = np.arange(len(hashes))
    slots_by_hash = HashTable.of(np.array(hashes, np.int64).view(np.uint64), slots)
    return _FeatureSelection(partial(listed_terms, slots_by_hash=slots_by_hash), slots)


def _with_features(
    examples: DataFrame, extractor: FeatureExtractor, slots: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and a sparse ``features`` vector over ``slots``, which must be ascending."""

    def vectorize(batch):
        slot_to_column = np.full(FEATURE_SLOTS, -1, np.int32)
        slot_to_column[slots] = np.arange(len(slots))
        entries = [
            (owners(part.bounds), slot_to_column[part.slots], part.values)
            for part in extractor(batch["text"])
        ]
        rows, columns, values = map(np.concatenate, zip(*entries))
        selected = np.flatnonzero(columns >= 0)
        selected = selected[np.argsort(rows[selected], kind="stable")]
        bounds = sizes_to_bounds(np.bincount(rows[selected], minlength=len(batch)))
        vectors = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(slots), np.int32),
            "indices": pa.ListArray.from_arrays(bounds, columns[selected]),
            "values": pa.ListArray.from_arrays(bounds, values[selected]),
        }
        return {
            "label": batch["label"],
            "features": pa.record_batch(vectors).to_struct_array(),
        }

    schema = StructType(
        [examples.schema["label"], StructField("features", VectorUDT())]
    )
    return map_batches(examples, vectorize, schema)


def _calibrate(model: LinearModel, holdout_df: DataFrame) -> LinearModel:
    def score_batch(batch):
        return {"label": batch["label"], "margin": model.log_odds(batch["text"])}

    scored = map_batches(
        holdout_df.select("label", "text"), score_batch, "label double, margin double"
    ).toArrow()
    slope, offset = platt_scaling(
        scored["margin"].to_numpy(), scored["label"].to_numpy() > 0
    )
    return LinearModel(
        model.features, slope * model.weights, slope * model.intercept + offset
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to the log-odds of the positive class (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the fit stays finite when the classes are perfectly separable.
    """
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design_matrix, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(
        2
    )

    def loss(candidate_params):
        scores = design_matrix @ candidate_params
        return np.sum(np.logaddexp(0, scores) - targets * scores)

    while True:
        probabilities = logistic(design_matrix @ params)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
        next_params = min(
            (params + newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if not loss(next_params) < loss(params) - 1e-9:
            return float(params[0]), float(params[1])
        params = next_params
