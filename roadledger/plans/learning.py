"""Queries that train and apply models on the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.models import (
    duration,
    regimes,
    seasonality,
    severity,
    temperature,
    unusual,
    weather_labels,
)
from roadledger.plans.inputs import clean_accidents
from roadledger.schema import MEASURES
from roadledger.scratch import create_scratch_dir


def _create_model_dir(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'model')}/model"


def severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier years and predict the probability that each accident in the holdout years is serious."""
    return severity.evaluate_severity(
        clean_accidents(spark, data_dir), _create_model_dir(spark)
    ).predictions


def duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual clearance time in minutes for each accident in the holdout years."""
    return duration.evaluate_duration(
        clean_accidents(spark, data_dir), _create_model_dir(spark)
    ).predictions


def learned_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures, and include predictions for the holdout years for evaluation."""
    return temperature.evaluate_temperature_imputation(
        clean_accidents(spark, data_dir)
    ).predictions


def learned_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather labels, and include predictions for the holdout years for evaluation."""
    return weather_labels.evaluate_weather_imputation(
        clean_accidents(spark, data_dir)
    ).predictions


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a six-cluster weather model, and assign accidents with complete readings to the nearest cluster."""
    complete_readings = regimes.filter_complete_readings(
        clean_accidents(spark, data_dir)
    ).select("id", *MEASURES)
    model = regimes.train_regimes(complete_readings)
    model.save(spark, _create_model_dir(spark))
    return model.assign(complete_readings)


def calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the year, seasonal and day-of-week effects, which are confounded in the pooled counts."""
    return seasonality.calendar_factors(clean_accidents(spark, data_dir))


def monthly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, actual and previous-year monthly counts per state for the first holdout year."""
    return seasonality.monthly_count_forecast(clean_accidents(spark, data_dir))


def unusual_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned report with its anomaly score and most anomalous pair of values."""
    scored = unusual.score_anomalies(clean_accidents(spark, data_dir))
    return scored.select(
        "id",
        "start_time",
        "state",
        "city",
        *unusual.COMPARED_COLUMNS,
        "score",
        "reason",
    )
