"""Impute missing temperatures from location, season and time of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.geo import has_valid_coordinates
from roadledger.functions.numbers import clamp, finite_or_null
from roadledger.models.features import (
    FIRST_HELD_OUT_YEAR,
    EvaluationResult,
    evaluate_predictions,
    fit_ridge,
    with_feature_vector,
    with_prediction,
)
from roadledger.operators.imputation import compute_median_fill_values

# Fallback prediction when there is no training data.
DEFAULT_TEMPERATURE_F = 60.0
# Readings outside this Fahrenheit range are sensor faults and are clamped to it for training.
_PLAUSIBLE_RANGE_F = (-60, 135)


def _with_features(reports: DataFrame) -> DataFrame:
    """Add cyclical day-of-year and time-of-day features, with a latitude-dependent baseline and seasonal amplitude.

    The state is a proxy for location when coordinates are missing, and otherwise only adds an offset.
    """
    flagged_df = reports.withColumn(
        "placed", F.coalesce(has_valid_coordinates(), F.lit(False))
    )
    scaled_lat = "CASE WHEN placed THEN start_lat / 90 END"
    scaled_lng = "CASE WHEN placed THEN start_lng / 180 END"
    annual_phase = "2 * pi() * dayofyear(start_time) / 365.25"
    daily_phase = "2 * pi() * (hour + minute(start_time) / 60) / 24"
    terms = {"placed": "placed", "north": scaled_lat, "east": scaled_lng}
    for trig_fn in ("sin", "cos"):
        terms[f"{trig_fn}_season"] = f"{trig_fn}({annual_phase})"
        terms[f"{trig_fn}_season_placed"] = f"{trig_fn}({annual_phase}) * int(placed)"
        terms[f"{trig_fn}_season_north"] = f"{trig_fn}({annual_phase}) * {scaled_lat}"
        terms[f"{trig_fn}_clock"] = f"{trig_fn}({daily_phase})"
    return with_feature_vector(
        flagged_df.withColumn("region", F.expr("concat(state, '/', string(placed))")),
        {name: F.expr(term) for name, term in terms.items()},
        ["region"],
    )


def evaluate_temperature_imputation(
    reports: DataFrame, holdout_start_year: int = FIRST_HELD_OUT_YEAR
) -> EvaluationResult:
    """Train on finite temperatures from pre-holdout years and predict the temperature of all other reports.

    ``row_kind`` is 'holdout' where the actual temperature is known and 'missing' otherwise. The metrics are
    the mean absolute errors of the model and of a training-median baseline on the holdout rows.
    """
    actual = finite_or_null("temperature_f")
    is_training = actual.isNotNull() & (F.col("year") < holdout_start_year)
    train_df = reports.filter(is_training)
    median = compute_median_fill_values(train_df, ["temperature_f"])["temperature_f"]
    model = (
        None
        if median is None
        else fit_ridge(
            _with_features(train_df), clamp("temperature_f", *_PLAUSIBLE_RANGE_F)
        )
    )
    inference_df = _with_features(reports.filter(~is_training))
    scored_df = with_prediction(
        model, inference_df, F.col("prediction"), "predicted_f", DEFAULT_TEMPERATURE_F
    )
    row_kind = F.when(actual.isNull(), "missing").otherwise("holdout").alias("row_kind")
    return evaluate_predictions(
        "temperature fill",
        scored_df.select("id", row_kind, "temperature_f", "predicted_f"),
        error_f=F.avg(F.abs(actual - F.col("predicted_f"))),
        error_f_of_median=F.avg(F.abs(actual - F.lit(median))),
    )
