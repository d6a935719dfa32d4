"""Multiplicative seasonal model and forecasts: daily count = yearly level * month factor * weekday factor.

Spark aggregates the reports to one count per year, month and weekday. The factors are fitted to these
aggregates, which have at most 84 rows per year regardless of input size.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns
from roadledger.models.features import FIRST_HELD_OUT_YEAR
from roadledger.operators.trends import compute_daily_counts
from roadledger.scratch import checkpoint_df, checkpoint_with_metrics
from roadledger.session import create_small_dataframe

logger = logging.getLogger(__name__)

DIMENSIONS = ("year", "month", "dayofweek")
# Half-life of the exponential decay that weights each year in the trend and in a state's share.
HALF_LIFE_YEARS = 3

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class CalendarModel:
    """Fitted factors and day counts over the training period, keyed by dimension and level.

    ``residual`` is the largest remaining relative difference between a level's expected and actual count.
    """

    factors: dict[str, dict[int, float]]
    day_counts: dict[str, dict[int, int]]
    residual: float = 0.0


def _calendar_levels(epoch_days: np.ndarray) -> np.ndarray:
    """Convert days since 1970-01-01 (a Thursday) to year, month and weekday (1 is Sunday)."""
    epoch_months = (
        epoch_days.astype("datetime64[D]").astype("datetime64[M]").astype(int)
    )
    return np.column_stack(
        [1970 + epoch_months // 12, epoch_months % 12 + 1, (epoch_days + 4) % 7 + 1]
    )


def fit_calendar(daily_df: DataFrame) -> CalendarModel:
    """Fit the factors to the output of ``compute_daily_counts`` by iterative proportional fitting.

    Expected and actual totals then match for every year, month and weekday, counting every day in the date range.
    Month factors and weekday factors each average 1. Sparse data may converge only asymptotically, with no
    exact solution; in that case a warning is logged with the residual.
    """
    date_bounds = [
        F.expr("min(day_number) AS first"),
        F.expr("max(day_number) AS last"),
    ]
    rows = (
        daily_df.groupBy(*DIMENSIONS)
        .agg(*sum_columns("total_accidents"), *date_bounds)
        .collect()
    )
    if not rows:
        return CalendarModel(
            {name: {} for name in DIMENSIONS}, {name: {} for name in DIMENSIONS}
        )
    calendar = _calendar_levels(
        np.arange(min(row.first for row in rows), max(row.last for row in rows) + 1)
    )
    cells, days_per_cell = np.unique(calendar, axis=0, return_counts=True)
    levels, level_indices = zip(
        *(np.unique(column, return_inverse=True) for column in cells.T)
    )
    counts = [row.total_accidents for row in rows]
    marginals = [
        np.bincount(
            np.searchsorted(dim_levels, [row[name] for row in rows]),
            counts,
            len(dim_levels),
        )
        for name, dim_levels in zip(DIMENSIONS, levels)
    ]
    factors, residual = _proportional_fit(days_per_cell, level_indices, marginals)
    if residual >= _TOLERANCE:
        logger.warning(
            "the calendar factors did not converge: a relative residual of %.1e is left",
            residual,
        )
    for seasonal in factors[1:]:
        factors[0] *= seasonal.mean()
        seasonal /= seasonal.mean()

    def index_by_level(values: list[np.ndarray]) -> dict:
        return {
            name: dict(zip(keys.tolist(), v.tolist()))
            for name, keys, v in zip(DIMENSIONS, levels, values)
        }

    day_counts = [
        np.bincount(indices, days_per_cell).astype(int) for indices in level_indices
    ]
    return CalendarModel(index_by_level(factors), index_by_level(day_counts), residual)


def _proportional_fit(
    exposure: np.ndarray, level_indices: tuple, marginals: list[np.ndarray]
) -> tuple[list, float]:
    factors = [np.ones(len(totals)) for totals in marginals]
    expected = exposure.astype(float)
    for _ in range(_MAX_ITERATIONS):
        residual = 0.0
        for factor, indices, totals in zip(factors, level_indices, marginals):
            ratio = np.divide(
                totals,
                np.bincount(indices, expected),
                out=np.zeros(len(totals)),
                where=totals > 0,
            )
            factor *= ratio
            expected *= ratio[indices]
            residual = max(residual, np.abs(ratio[totals > 0] - 1).max())
        if residual < _TOLERANCE:
            break
    return factors, float(residual)


def calendar_factors(reports: DataFrame) -> DataFrame:
    """Return ``dimension, level, day_count, total_accidents, factor`` for every year, month and weekday."""
    daily_df = checkpoint_df(compute_daily_counts(reports))
    model = fit_calendar(daily_df)
    factors_df = create_small_dataframe(
        reports.sparkSession,
        [
            (name, level, model.day_counts[name][level], factor)
            for name in DIMENSIONS
            for level, factor in model.factors[name].items()
        ],
        "dimension string, level int, day_count int, factor double",
    )
    join_keys = ["dimension", "level"]
    totals_df = (
        daily_df.unpivot("total_accidents", list(DIMENSIONS), *join_keys)
        .groupBy(*join_keys)
        .agg(*sum_columns("total_accidents"))
    )
    return factors_df.join(totals_df, join_keys, "left").selectExpr(
        *join_keys,
        "day_count",
        "coalesce(total_accidents, 0) AS total_accidents",
        "factor",
    )


def _national_forecast(model: CalendarModel, year: int) -> list[float]:
    """Forecast the count for each month of ``year`` by linearly extrapolating the yearly level."""
    if not model.factors["year"]:
        return [0.0] * 12
    years, levels = (np.array(values) for values in zip(*model.factors["year"].items()))
    day_counts = np.array(list(model.day_counts["year"].values()))
    # Weight each year by its report volume so that an outlier date decades earlier does not distort the trend.
    weights = levels * day_counts * 0.5 ** ((years.max() - years) / HALF_LIFE_YEARS)
    level = levels[-1]
    if np.count_nonzero(weights > weights.max() / 1000) > 1:
        level = max(0.0, np.polyfit(years - year, levels, 1, w=np.sqrt(weights))[1])
    calendar = _calendar_levels(
        np.arange(f"{year}", f"{year + 1}", dtype="datetime64[D]").astype(int)
    )
    daily_factors = [
        model.factors["month"].get(m, 1.0) * model.factors["dayofweek"].get(d, 1.0)
        for _, m, d in calendar
    ]
    return (level * np.bincount(calendar[:, 1] - 1, daily_factors)).tolist()


def monthly_count_forecast(
    reports: DataFrame,
    year: int = FIRST_HELD_OUT_YEAR,
    freak_day_factor: int | None = None,
) -> DataFrame:
    """Forecast monthly counts per state for ``year`` from earlier years, and return them with the actuals.

    State-level counts are too noisy to estimate trend and seasonality, so both are fitted nationally and
    the national forecast is allocated by each state's recency-weighted share.

    :param freak_day_factor: cap a state's daily counts at this multiple of their 90th percentile, so that a
        one-off spike of duplicate reports is not learned as seasonality. By default no cap is applied.
    """
    daily_df = checkpoint_df(compute_daily_counts(reports, "state"))
    history_df = daily_df.filter(f"year < {year}")
    if freak_day_factor is not None:
        daily_p90 = F.percentile_approx("total_accidents", 0.9).over(
            Window.partitionBy("state")
        )
        history_df = history_df.withColumn(
            "total_accidents", F.least("total_accidents", freak_day_factor * daily_p90)
        )
    weighted_count = F.expr(
        f"total_accidents * power(0.5d, ({year} - year) / {HALF_LIFE_YEARS})"
    )
    history_df, totals = checkpoint_with_metrics(
        history_df.withColumn("recent", weighted_count), recent=F.sum("recent")
    )
    national_forecast = _national_forecast(fit_calendar(history_df), year)
    shares_df = history_df.groupBy("state").agg(
        (F.sum("recent") / F.lit(totals["recent"])).alias("share")
    )
    forecasts_df = shares_df.select(
        "*", F.posexplode(F.lit(national_forecast))
    ).selectExpr("state", "pos + 1 AS month", "share * col AS forecast")
    actuals_df = daily_df.groupBy("state", "month").agg(
        F.expr(f"sum(total_accidents) FILTER (WHERE year = {year}) AS actual"),
        F.expr(f"sum(total_accidents) FILTER (WHERE year = {year - 1}) AS year_ago"),
    )
    return forecasts_df.join(actuals_df, ["state", "month"], "left").selectExpr(
        "state",
        f"make_date({year}, month, 1) AS month_start",
        "coalesce(actual, 0) AS actual_accidents",
        "coalesce(year_ago, 0) AS year_ago_accidents",
        "forecast",
    )
