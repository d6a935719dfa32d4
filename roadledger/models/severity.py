"""Predict the probability that an accident is serious from features available when it is first reported."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.labels import is_serious
from roadledger.models.features import (
    FIRST_HELD_OUT_YEAR,
    EvaluationResult,
    evaluate_predictions,
    scene_features,
    with_feature_vector,
    with_prediction,
)
from roadledger.scratch import checkpoint_df

logger = logging.getLogger(__name__)

# Fallback prediction when there is no training data.
DEFAULT_PROBABILITY = 0.5

_CATEGORIES = ("weather_condition", "time_period")


def train_severity(reports: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to clean reports of severity 1 to 4.

    Reports with identical features and label are aggregated into one weighted example. The fit is the same,
    but the solver iterates over a table whose size is bounded by the number of distinct combinations.
    """
    features = scene_features()
    label = is_serious().cast("double").alias("label")
    grouped = reports.groupBy(
        *[value.alias(name) for name, value in features.items()], *_CATEGORIES, label
    )
    features_df = with_feature_vector(
        grouped.count(), {name: F.col(name) for name in features}, _CATEGORIES
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=50, tol=1e-4
    )
    return estimator.fit(
        checkpoint_df(features_df.select("features", "label", "count"))
    )


def score_severity(
    model: LogisticRegressionModel | None, reports: DataFrame
) -> DataFrame:
    """Add the predicted ``probability`` of severity 3 or 4 to clean reports."""
    features_df = with_feature_vector(reports, scene_features(), _CATEGORIES)
    scored_df = with_prediction(
        model,
        features_df,
        vector_to_array("probability")[1],
        "probability",
        DEFAULT_PROBABILITY,
    )
    return scored_df.select(*reports.columns, "probability")


def evaluate_severity(
    reports: DataFrame, model_dir: str, holdout_start_year: int = FIRST_HELD_OUT_YEAR
) -> EvaluationResult:
    """Train on pre-holdout years, save the model to ``model_dir``, then reload it and score the holdout years."""
    labelled_df = reports.filter("severity BETWEEN 1 AND 4")
    train_df = labelled_df.filter(f"year < {holdout_start_year}")
    model = None
    if not train_df.isEmpty():
        train_severity(train_df).save(model_dir)
        model = LogisticRegressionModel.load(model_dir)
    scored_df = score_severity(
        model, labelled_df.filter(f"year >= {holdout_start_year}")
    )
    predictions_df, metrics = evaluate_predictions(
        "severity",
        scored_df.select("id", is_serious().alias("is_serious"), "probability"),
        serious_share=F.expr("avg(int(is_serious))"),
        mean_probability=F.avg("probability"),
    )
    auc = (
        None if metrics["mean_probability"] is None else _area_under_roc(predictions_df)
    )
    logger.info("area under the ROC curve: %s", auc)
    return EvaluationResult(predictions_df, metrics | {"area_under_roc": auc})


def _area_under_roc(predictions_df: DataFrame) -> float:
    # Rounding bounds the number of points on the curve.
    evaluation_df = predictions_df.selectExpr(
        "round(probability, 4) AS rawPrediction", "double(is_serious) AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(evaluation_df)
