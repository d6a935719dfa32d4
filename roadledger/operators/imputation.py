"""Median imputation for numeric columns.

Medians are not interpolated: the median of 1, 2, 3, 4 is 2. NaN is excluded from medians and is not replaced.
Imputed columns are cast to double, and a column with no values keeps its nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns
from roadledger.functions.numbers import finite_or_null
from roadledger.functions.quoting import literal, quoted
from roadledger.operators.quantiles import (
    compute_exact_quantiles,
    build_quantile_sketches,
    extract_sketch_quantiles,
    value_counts,
)
from roadledger.operators.selection import Median, exact_medians
from roadledger.scratch import checkpoint_df, prepare_lookup_table

# Wider integers and decimals tend to be identifiers and amounts, for which a median is not meaningful.
FILLABLE_TYPES = ("int", "float", "double")

_MEDIAN_PERCENTILE = {"median_value": 50}


def get_fillable_columns(df: DataFrame) -> list[str]:
    """Return the columns whose type is eligible for median imputation."""
    return [name for name, data_type in df.dtypes if data_type in FILLABLE_TYPES]


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``measure, value_count, median_value`` per column in one scan, within 1% rank error."""
    return extract_sketch_quantiles(
        build_quantile_sketches(df, columns), _MEDIAN_PERCENTILE
    )


def compute_medians(
    df: DataFrame, columns: Sequence[str], exact: bool = False
) -> dict[str, Median]:
    """Return the median and value count of each column.

    Collecting this small result to the driver ensures that retried tasks impute the same values.
    """
    if exact or not columns:
        return exact_medians(df, columns)
    rows = approximate_medians(df, columns).collect()
    return {row.measure: Median(row.median_value, row.value_count) for row in rows}


def compute_median_fill_values(
    df: DataFrame, columns: Sequence[str], exact: bool = False
) -> dict[str, float | None]:
    """Return a mapping of column name to median, for use with ``fill_nulls``."""
    return {
        name: median.value
        for name, median in compute_medians(df, columns, exact).items()
    }


def _to_double_literal(value: float | None) -> str:
    """Format a value as a SQL double expression that round-trips exactly, including infinities."""
    return f"double({'NULL' if value is None else literal(repr(value))})"


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the named columns to double and replace their nulls. Unlike ``fillna``, this preserves NaN."""
    return df.withColumns(
        {
            name: F.expr(
                f"coalesce(double({quoted(name)}), {_to_double_literal(value)})"
            )
            for name, value in fill_values.items()
        }
    )


def filled_count(fill_values: Mapping[str, float | None]) -> Column:
    """Count the values in each row that ``fill_nulls`` will replace."""
    null_flags = [
        f"int({quoted(name)} IS NULL)"
        for name, value in fill_values.items()
        if value is not None
    ]
    return F.expr(" + ".join(["0", *null_flags]))


def fill_with_medians(df: DataFrame, exact: bool = False) -> DataFrame:
    """Fill nulls in every eligible column with that column's median."""
    return fill_nulls(
        df, compute_median_fill_values(df, get_fillable_columns(df), exact)
    )


def fill_with_group_medians(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Fill nulls with the exact median of the row's group.

    If a group has no values, fall back to coarser groups by dropping keys from the right, ending with the
    global median. All levels are rolled up from a single set of value counts.
    """
    levels = [list(keys[:depth]) for depth in range(len(keys), -1, -1)]
    depth = F.expr(" + ".join(f"1 - grouping({key})" for key in keys) + " AS depth")
    counts = (
        value_counts(df, columns, keys)
        .groupingSets(
            [[*level, "measure", "value"] for level in levels],
            *keys,
            "measure",
            "value",
        )
        .agg(depth, *sum_columns("weight"))
    )
    medians = checkpoint_df(
        compute_exact_quantiles(counts, ["depth", *keys, "measure"], _MEDIAN_PERCENTILE)
    )

    fill_columns = {name: f"_fill_{index}" for index, name in enumerate(columns)}
    median_exprs = [
        F.expr(
            f"max(median_value) FILTER (WHERE measure = {literal(name)}) AS {fill_col}"
        )
        for name, fill_col in fill_columns.items()
    ]
    filled_df = df
    for level in levels[:-1]:
        level_medians = (
            medians.filter(f"depth = {len(level)}").groupBy(*level).agg(*median_exprs)
        )
        filled_df = (
            filled_df.join(prepare_lookup_table(level_medians), level, "left")
            .withColumns(
                {
                    name: F.coalesce(quoted(name), fill_col)
                    for name, fill_col in fill_columns.items()
                }
            )
            .drop(*fill_columns.values())
        )
    global_medians = {
        row.measure: row.median_value for row in medians.filter("depth = 0").collect()
    }
    return fill_nulls(filled_df, dict.fromkeys(columns) | global_medians).select(
        *map(quoted, df.columns)
    )


def compute_imputation_impact(
    reports: DataFrame, columns: Sequence[str], group_col: str = "year"
) -> DataFrame:
    """Return null counts, and mean and stddev before and after exact median imputation, per group and column."""
    medians = compute_median_fill_values(reports, columns, exact=True)
    stack_args = [
        f"{literal(name)}, double({quoted(name)}), {_to_double_literal(median)}"
        for name, median in medians.items()
    ]
    unpivoted_df = reports.selectExpr(
        group_col,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, given, fill_value)",
    )
    filled_df = unpivoted_df.withColumn("filled", F.coalesce("given", "fill_value"))
    return filled_df.groupBy(group_col, "measure").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(given IS NULL) AS null_count"),
        F.expr("max(fill_value) AS fill_value"),
        F.avg(finite_or_null("given")).alias("mean_before"),
        F.stddev_pop(finite_or_null("given")).alias("stddev_before"),
        F.avg(finite_or_null("filled")).alias("mean_after"),
        F.stddev_pop(finite_or_null("filled")).alias("stddev_after"),
    )
