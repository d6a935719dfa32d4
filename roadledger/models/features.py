"""Feature engineering and the train/test split shared by the report models.

Without training data, no model is fitted and predictions fall back to a constant default.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.numbers import clamp
from roadledger.scratch import checkpoint_with_metrics

logger = logging.getLogger(__name__)

# Models are trained on earlier years and evaluated on this year onward.
FIRST_HELD_OUT_YEAR = 2022
HASHED_CATEGORIES = 256

RidgeModel = GeneralizedLinearRegressionModel


class EvaluationResult(NamedTuple):
    """A model's predictions and evaluation metrics on the held-out reports."""

    predictions: DataFrame
    quality: dict[str, float | None]


def scene_features() -> dict[str, Column]:
    """Return low-cardinality road, lighting and weather features available when an accident is first reported."""
    return {
        "highway": F.expr("contains(upper(street), 'TRUNK ')"),
        "traffic": F.rint(F.log2(clamp("traffic_volume", 100, 1_000_000) / 5000)),
        "junction": F.expr("junction"),
        "dark": F.expr("sunrise_sunset = 'NIGHT'"),
        "weekend": F.expr("dayofweek IN (1, 7)"),
        "poor_sight": 1 - F.rint(clamp("visibility_mi", 0, 10)) / 10,
        "wet": clamp("precipitation_in", 0, 1) > 0,
        "humid": clamp("humidity_pct", 0, 100) >= 80,
        "freezing": clamp("temperature_f", 0, 100) <= 32,
        "windy": clamp("wind_speed_mph", 0, 100) > 20,
    }


def with_feature_vector(
    reports: DataFrame,
    numeric_features: Mapping[str, Column],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Add a ``features`` vector of numeric features (nulls filled with 0) followed by hashed categorical columns.

    Feature hashing needs no vocabulary, so nothing is fitted or collected and unseen categories do not cause errors.
    """
    inputs = {
        f"_{name}": F.zeroifnull(value.cast("double"))
        for name, value in numeric_features.items()
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_hashed",
        numFeatures=HASHED_CATEGORIES,
    )
    assembler = VectorAssembler(inputCols=[*inputs, "_hashed"], outputCol="features")
    return assembler.transform(hasher.transform(reports.withColumns(inputs))).drop(
        *inputs, "_hashed"
    )


def fit_ridge(train_df: DataFrame, label: Column) -> RidgeModel:
    """Fit a ridge regression on ``features`` in one pass. ``LinearRegression`` would need a second for its summary."""
    return GeneralizedLinearRegression(family="gaussian", regParam=0.01).fit(
        train_df.withColumn("label", label)
    )


def with_prediction(
    model: Model | None,
    features_df: DataFrame,
    prediction: Column,
    output_col: str,
    default_value: float,
) -> DataFrame:
    """Add ``output_col`` by evaluating ``prediction`` on the model's output, or ``default_value`` without a model."""
    if model is None:
        logger.warning(
            "there was nothing to learn %s from, so it is %s throughout",
            output_col,
            default_value,
        )
        return features_df.withColumn(output_col, F.lit(default_value))
    return model.transform(features_df).withColumn(output_col, prediction)


def evaluate_predictions(
    model_name: str, predictions: DataFrame, **metrics: Column
) -> EvaluationResult:
    """Checkpoint the predictions, compute the evaluation metrics in the same pass and log them."""
    result = EvaluationResult(*checkpoint_with_metrics(predictions, **metrics))
    logger.info("%s on the held-out reports: %s", model_name, result.quality)
    return result
