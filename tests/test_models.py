"""Model tests: holdout performance, robustness to edge-case input, and temporal leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadledger.models import (
    duration,
    regimes,
    seasonality,
    severity,
    temperature,
    unusual,
    weather_labels,
)
from roadledger.models.features import RidgeModel
from roadledger.operators.trends import compute_daily_counts
from roadledger.plans import learning
from roadledger.plans.inputs import clean_accidents
from roadledger.schema import MEASURES
from tests.builders import clean, report, rows, sorted_rows, values, write_tables


@pytest.fixture(scope="module")
def reports(spark, sample_dir):
    return clean_accidents(spark, sample_dir)


def test_severity_model_meets_auc_threshold_and_is_calibrated(reports, tmp_path):
    predictions, metrics = severity.evaluate_severity(reports, str(tmp_path / "model"))
    scored = predictions.toPandas()
    positive_ranks = scored.probability.rank()[scored.is_serious]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored) - len(positive_ranks)
    )
    assert (
        len(scored)
        == reports.where("year >= 2022 AND severity BETWEEN 1 AND 4").count()
    )
    assert auc >= 0.68
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert scored.probability.mean() == pytest.approx(
        scored.is_serious.mean(), abs=0.04
    )


def test_duration_model_beats_median_baseline_and_matches_after_reload(
    reports, tmp_path
):
    predictions, metrics = duration.evaluate_duration(reports, str(tmp_path / "model"))
    assert metrics["log_error"] <= 0.95 * metrics["log_error_of_median"]
    holdout_df = duration.with_valid_duration(reports).where("year >= 2022")
    reloaded_predictions = duration.predict_duration(
        RidgeModel.load(str(tmp_path / "model")), holdout_df
    )
    assert sorted_rows(reloaded_predictions, *predictions.columns) == sorted_rows(
        predictions
    )


def test_temperature_imputation_beats_median_baseline_without_leakage(reports):
    predictions, metrics = temperature.evaluate_temperature_imputation(reports)
    assert metrics["error_f"] <= 0.6 * metrics["error_f_of_median"]
    shifted_df = reports.withColumn(
        "temperature_f", F.expr("temperature_f + 50 * int(year >= 2022)")
    )
    rescored_df = temperature.evaluate_temperature_imputation(shifted_df).predictions
    assert sorted(values(rescored_df, "predicted_f")) == pytest.approx(
        sorted(values(predictions, "predicted_f"))
    )


def test_weather_imputation_beats_majority_class_baseline(reports):
    predictions, metrics = weather_labels.evaluate_weather_imputation(reports)
    scored = predictions.toPandas()
    holdout = scored[scored.row_kind == "holdout"]
    assert metrics["accuracy"] == pytest.approx(
        (holdout.predicted_condition == holdout.weather_condition).mean()
    )
    assert (
        metrics["accuracy"]
        >= holdout.weather_condition.value_counts(normalize=True).max() + 0.08
    )
    assert set(scored.predicted_condition) <= set(
        values(reports.where("year < 2022"), "weather_condition")
    ) - {""}


@pytest.mark.parametrize(
    "query, is_sane",
    [
        (learning.severity_classifier, lambda row: 0 <= row.probability <= 1),
        (
            learning.duration_regression,
            lambda row: 0 < row.predicted_minutes < math.inf,
        ),
        (learning.learned_temperature_fill, lambda row: math.isfinite(row.predicted_f)),
        (learning.learned_weather_fill, lambda row: bool(row.predicted_condition)),
        (learning.monthly_count_forecast, lambda row: 0 <= row.forecast < math.inf),
        (learning.unusual_report_scores, lambda row: 0 <= row.score < math.inf),
    ],
    ids=lambda func: func.__name__,
)
def test_predictions_are_valid_for_missing_and_extreme_values(
    spark, odd_dir, query, is_sane
):
    predictions = query(spark, odd_dir).collect()
    assert predictions and all(map(is_sane, predictions))


def test_predictions_fall_back_to_defaults_without_training_data(spark, tmp_path):
    df = clean(spark, [report(start_time="2022-01-01", end_time="2022-01-01 00:30:00")])
    assert rows(
        severity.evaluate_severity(df, str(tmp_path / "model")).predictions
    ) == [("R-1", False, 0.5)]
    assert rows(
        duration.evaluate_duration(df, str(tmp_path / "model")).predictions
    ) == [("R-1", 30.0, 60.0)]
    assert rows(temperature.evaluate_temperature_imputation(df).predictions) == [
        ("R-1", "missing", None, 60.0)
    ]


def test_duration_model_does_not_clip_long_durations(spark):
    data = [
        *[report(end_time="2021-03-04 09:00:00")] * 30,
        *[report(severity=4, end_time="2021-03-06 08:30:00")] * 10,
    ]
    train_df = duration.with_valid_duration(clean(spark, data))
    predictions = duration.predict_duration(
        duration.train_duration(train_df)[0], train_df.where("severity = 4")
    )
    assert predictions.first().predicted_minutes == pytest.approx(2 * 24 * 60, rel=0.1)


def test_reloaded_regime_model_assigns_nearest_of_six_centroids(
    spark, reports, tmp_path
):
    complete_df = regimes.filter_complete_readings(reports).select(*MEASURES)
    regimes.train_regimes(complete_df).save(spark, str(tmp_path / "model"))
    model = regimes.Regimes.load(spark, str(tmp_path / "model"))
    assignments = model.assign(complete_df).toPandas()
    readings = assignments[list(MEASURES)]
    scaled = (readings - readings.mean()) / readings.std(ddof=0)
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - np.array(model.centres), axis=2
    )
    assert assignments.regime.tolist() == distances.argmin(axis=1).tolist()
    assert set(assignments.regime) == set(range(6))
    cluster_means = scaled.groupby(assignments.regime).mean().to_numpy()
    assert (
        np.linalg.norm(cluster_means - model.centres, axis=1).max() <= regimes.TOLERANCE
    )
    residuals = scaled - scaled.groupby(assignments.regime).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.65 * (scaled**2).to_numpy().sum()


def test_regimes_are_assigned_only_to_complete_readings(spark, tmp_path):
    pressures = [29.9, -1e299, 1e300, None, math.nan, math.inf]
    data = [
        report(**dict.fromkeys(MEASURES, 1.0) | {"pressure_in": pressure})
        for pressure in pressures
    ]
    assignments = learning.weather_regimes(
        spark, write_tables(tmp_path, accidents=data)
    )
    assert values(assignments, "pressure_in") == pressures[:3]
    assert sorted(values(assignments, "regime")) == [0, 1, 2]


@pytest.mark.parametrize("different", [1, 3, 6])
def test_each_distinct_reading_gets_own_regime_despite_duplicates(spark, different):
    temperatures = [0.0] * 500 + [float(i) for i in range(different)]
    df = clean(
        spark,
        [
            report(**dict.fromkeys(MEASURES, 1.0) | {"temperature_f": t})
            for t in temperatures
        ],
    )
    assert set(values(regimes.train_regimes(df).assign(df), "regime")) == set(
        range(different)
    )


def assert_factors_reproduce_the_totals(reports):
    counts = pd.Series(values(reports, "start_time")).dt.normalize().value_counts()
    days = pd.date_range(counts.index.min(), counts.index.max())
    actual = counts.reindex(days, fill_value=0)
    levels = {
        "year": days.year,
        "month": days.month,
        "dayofweek": (days.dayofweek + 1) % 7 + 1,
    }
    fitted = (
        seasonality.calendar_factors(reports)
        .toPandas()
        .set_index(["dimension", "level"])
        .sort_index()
    )
    expected = pd.Series(
        np.prod([fitted.factor[name][level] for name, level in levels.items()], axis=0),
        days,
    )
    for name, level in levels.items():
        totals = actual.groupby(level).sum().tolist()
        assert fitted.total_accidents[name].tolist() == totals
        assert fitted.day_count[name].tolist() == actual.groupby(level).size().tolist()
        assert expected.groupby(level).sum().tolist() == pytest.approx(totals)
    assert [
        fitted.factor[name].mean() for name in ("month", "dayofweek")
    ] == pytest.approx([1, 1])


def test_calendar_factors_reproduce_marginal_totals(spark, data_dir):
    assert_factors_reproduce_the_totals(clean_accidents(spark, data_dir))


def test_calendar_factors_handle_empty_years_and_months(spark):
    days = [
        date(year, 3, 1) + timedelta(days=2 * i)
        for year in (2019, 2021)
        for i in range(20)
    ]
    assert_factors_reproduce_the_totals(
        clean(spark, [report(start_time=str(day)) for day in days])
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(reports):
    forecast = seasonality.monthly_count_forecast(reports).toPandas()
    errors = (
        forecast[["forecast", "year_ago_accidents"]]
        .sub(forecast.actual_accidents, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < errors.year_ago_accidents
    train_df = reports.where("year < 2022")
    assert len(forecast) == 12 * train_df.select("state").distinct().count()
    assert forecast.year_ago_accidents.sum() == train_df.where("year = 2021").count()
    train_only_forecast = seasonality.monthly_count_forecast(train_df)
    assert sorted(values(train_only_forecast, "forecast")) == pytest.approx(
        sorted(forecast.forecast)
    )


def test_duplicate_spike_inflates_forecast_unless_outlier_days_are_damped(
    spark, reports
):
    def sum_forecast(df, **options) -> float:
        return sum(
            values(seasonality.monthly_count_forecast(df, **options), "forecast")
        )

    spike_df = reports.unionByName(
        clean(
            spark, [report(start_time="2020-06-10", state=reports.first().state)] * 6000
        )
    )
    assert sum_forecast(spike_df) > 1.2 * (baseline := sum_forecast(reports))
    assert sum_forecast(spike_df, freak_day_factor=10) == pytest.approx(
        baseline, rel=0.02
    )


def test_calendar_fit_logs_non_convergence(spark, caplog):
    data = [
        report(start_time=day)
        for day in ("2021-03-25", "2021-03-26", "2021-04-01", "2021-04-02")
    ]
    assert (
        seasonality.fit_calendar(compute_daily_counts(clean(spark, data))).residual
        < 1e-12
        and not caplog.text
    )
    data = [report(start_time=day) for day in ("2021-03-24", "2021-04-01")]
    assert (
        seasonality.fit_calendar(compute_daily_counts(clean(spark, data))).residual
        > 1e-9
    )
    assert "did not converge" in caplog.text


def test_anomaly_score_ranks_unlikely_combination_above_rare_label(spark, task_size):
    winter = report(
        start_time="2021-01-10", weather_condition="Snow", temperature_f=25.0
    )
    summer = report(
        start_time="2021-07-10", weather_condition="Clear", temperature_f=95.0
    )
    anomalous = summer | {"id": "odd", "weather_condition": "Snow"}
    rare = summer | {"weather_condition": "Dust"}
    scored = unusual.score_anomalies(
        clean(spark, [winter, summer] * 100 + [anomalous, rare, report()])
    )
    top_row, *other_rows = scored.orderBy(F.desc("score")).collect()
    assert (top_row.id, top_row.reason) == (
        "odd",
        "weather_condition with temperature_f",
    )
    assert top_row.score > 3 and len(other_rows) == 202 and other_rows[0].score < 0.1


def test_anomaly_scoring_joins_once_per_column_not_per_pair(spark, capsys):
    unusual.score_anomalies(
        clean(spark, [report(), report(weather_condition="Snow")])
    ).explain()
    assert capsys.readouterr().out.count("LeftOuter") == 4
