"""Distributions of the weather readings before imputation."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import serious_count, total_accidents
from roadledger.functions.numbers import finite_or_null
from roadledger.schema import MEASURES

BIN_WIDTHS = {
    "temperature_f": 10.0,
    "humidity_pct": 10.0,
    "pressure_in": 0.5,
    "visibility_mi": 1.0,
    "wind_speed_mph": 5.0,
    "precipitation_in": 0.125,
}
# Above this magnitude, doubles lack the precision to distinguish adjacent bins.
MAX_BINNED_VALUE = 1e15


def compute_measure_histograms(
    reports: DataFrame, bin_widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Count accidents per measure and bin. Bins include their lower bound; null and NaN are excluded."""
    bin_exprs = [
        F.expr(
            f"CASE WHEN abs({name}) <= {MAX_BINNED_VALUE}d THEN floor({name} / {width}d) END AS {name}"
        )
        for name, width in bin_widths.items()
    ]
    width_cases = " ".join(
        f"WHEN '{name}' THEN {width}d" for name, width in bin_widths.items()
    )
    return (
        reports.select("severity", *bin_exprs)
        .unpivot("severity", None, "measure", "band")
        .filter("band IS NOT NULL")
        .groupBy("measure", "band")
        .agg(
            F.expr(f"band * CASE measure {width_cases} END AS band_start"),
            total_accidents(),
            serious_count(),
        )
    )


def compute_measure_correlations(
    reports: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute pairwise Pearson correlations among severity and the measures, using rows with both values.

    The correlation is null if fewer than two reports have both values, or if either column is constant.
    """
    valid_values = {name: finite_or_null(name) for name in measures}
    valid_values["severity"] = F.expr(
        "CASE WHEN severity BETWEEN 1 AND 4 THEN double(severity) END"
    )
    pairs = list(combinations(sorted(valid_values), 2))
    # One narrow row per pair keeps the aggregate small enough for Spark's code generation.
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    correlations = (
        reports.withColumns(valid_values)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr(
                """CASE WHEN min(a) < max(a) AND min(b) < max(b)
                        THEN try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) END AS correlation"""
            ),
        )
    )
    values_sql = ", ".join(
        f"({index}, '{a}', '{b}')" for index, (a, b) in enumerate(pairs)
    )
    all_pairs = reports.sparkSession.sql(
        f"VALUES {values_sql} AS pairs (pair, column_a, column_b)"
    )
    return all_pairs.join(F.broadcast(correlations), "pair", "left").selectExpr(
        "column_a", "column_b", "coalesce(pair_count, 0) AS pair_count", "correlation"
    )
