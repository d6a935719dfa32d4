"""Regression model for accident clearance time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.numbers import clamp
from roadledger.functions.reuse import prevent_filter_pushdown
from roadledger.functions.times import MICROS_PER_MINUTE, micros_between
from roadledger.models.features import (
    FIRST_HELD_OUT_YEAR,
    EvaluationResult,
    RidgeModel,
    evaluate_predictions,
    fit_ridge,
    scene_features,
    with_feature_vector,
    with_prediction,
)
from roadledger.operators.imputation import compute_median_fill_values

# Fallback prediction when there is no training data.
DEFAULT_DURATION_MINUTES = 60.0


def _with_features(reports: DataFrame) -> DataFrame:
    extent_features = {
        "lanes": clamp("lanes_blocked", 0, 4),
        "length": F.log1p(clamp("distance_mi", 0, 20)),
    }
    severity_flags = {
        f"severity_{code}": F.expr(f"severity = {code}") for code in (1, 3, 4)
    }
    return with_feature_vector(
        reports,
        scene_features() | extent_features | severity_flags,
        ["weather_condition", "time_period"],
    )


def with_valid_duration(reports: DataFrame) -> DataFrame:
    """Add ``actual_minutes`` to cleaned reports and keep those with a positive duration."""
    minutes = micros_between("start_time", "end_time") / MICROS_PER_MINUTE
    return reports.withColumn(
        "actual_minutes", prevent_filter_pushdown(minutes)
    ).filter("actual_minutes > 0")


def train_duration(train_df: DataFrame) -> tuple[RidgeModel | None, float | None]:
    """Fit a ridge regression on the log of ``actual_minutes``; return the model and the median duration."""
    median = compute_median_fill_values(train_df, ["actual_minutes"])["actual_minutes"]
    if median is None:
        return None, None
    return fit_ridge(_with_features(train_df), F.log("actual_minutes")), median


def predict_duration(model: RidgeModel | None, reports: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to cleaned reports."""
    features_df = _with_features(reports)
    predictions = with_prediction(
        model,
        features_df,
        F.exp("prediction"),
        "predicted_minutes",
        DEFAULT_DURATION_MINUTES,
    )
    return predictions.select(*reports.columns, "predicted_minutes")


def evaluate_duration(
    reports: DataFrame, model_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> EvaluationResult:
    """Train on the years before ``first_held_out_year``, save the model to ``model_dir`` and evaluate on the rest."""
    labelled_df = with_valid_duration(reports)
    model, median = train_duration(labelled_df.filter(f"year < {first_held_out_year}"))
    if model is not None:
        model.save(model_dir)
    predictions = predict_duration(
        model, labelled_df.filter(f"year >= {first_held_out_year}")
    )

    def mean_abs_log_error(minutes: Column) -> Column:
        return F.avg(F.abs(F.log(minutes / F.col("actual_minutes"))))

    return evaluate_predictions(
        "duration",
        predictions.select("id", "actual_minutes", "predicted_minutes"),
        log_error=mean_abs_log_error(F.col("predicted_minutes")),
        log_error_of_median=mean_abs_log_error(F.lit(median)),
    )
