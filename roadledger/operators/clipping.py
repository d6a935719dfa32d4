"""Plausible value ranges using sigma clipping: iteratively remove outliers until convergence."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadledger.operators.quantiles import value_counts
from roadledger.operators.running import split_hot_groups
from roadledger.scratch import checkpoint_df, prepare_lookup_table, write_scratch_table

# The threshold is inclusive; this tolerance prevents rounding errors from clipping boundary values.
_TOLERANCE_FACTOR = 1 + 1e-12
_RESULT_SCHEMA = "value_count bigint, kept_count bigint, kept_min double, kept_max double, kept_mean double"


def compute_clipped_ranges(
    df: DataFrame, columns: Sequence[str], group_col: str = "state", sigmas: float = 4
) -> DataFrame:
    """Return the finite value count and the count, range and mean after clipping, per group and column.

    A single scan counts each distinct value. Readings have low cardinality, so a group's counts nearly
    always fit in one task, which iterates in memory. Groups detected as too large are clipped with one
    distributed aggregation per step.
    """
    finite_counts = value_counts(df, columns, [group_col]).where(
        "abs(value) < double('Infinity')"
    )
    keys = [group_col, "measure"]
    threshold = sigmas * _TOLERANCE_FACTOR
    regular_df, hot_df = split_hot_groups(
        checkpoint_df(finite_counts.where(f"{group_col} IS NOT NULL")), keys
    )
    clipped_df = _clip_with_pandas(regular_df, keys, threshold)
    return (
        clipped_df
        if hot_df is None
        else clipped_df.unionByName(_clip_distributed(hot_df, keys, threshold))
    )


def _clip_with_pandas(
    counts: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def clip_group(key, pdf):
        values = pdf["value"].to_numpy()
        weights = pdf["weight"].to_numpy()
        while len(values) > 1:
            scaled = values / np.abs(values).max()
            deviations = np.abs(scaled - np.average(scaled, weights=weights))
            inlier_mask = deviations <= threshold * np.sqrt(
                np.average(deviations**2, weights=weights)
            )
            if inlier_mask.all():
                break
            values = values[inlier_mask]
            weights = weights[inlier_mask]
        mean = np.sum(values * (weights / weights.sum()))
        return pd.DataFrame(
            [
                (
                    *key,
                    pdf["weight"].sum(),
                    weights.sum(),
                    values.min(),
                    values.max(),
                    mean,
                )
            ]
        )

    return counts.groupBy(*keys).applyInPandas(
        clip_group, f"{counts.select(*keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    )


def _clip_distributed(
    counts: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    def add_group_aggregates(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.join(
            prepare_lookup_table(df.groupBy(*keys).agg(*map(F.expr, aggregates))), keys
        )

    current_df, current_count = write_scratch_table(
        add_group_aggregates(counts, "sum(weight) AS value_count")
    )
    # Scale by the largest absolute value so that sums and squares cannot overflow.
    scaled = "zeroifnull(try_divide(value, greatest(abs(kept_min), abs(kept_max))))"
    norm_weight = "(weight / kept_count)"
    while True:
        df = add_group_aggregates(
            current_df,
            "sum(weight) AS kept_count",
            "min(value) AS kept_min",
            "max(value) AS kept_max",
        )
        df = add_group_aggregates(
            df,
            f"sum({scaled} * {norm_weight}) AS centre",
            f"sum(value * {norm_weight}) AS kept_mean",
        )
        df = add_group_aggregates(
            df, f"sqrt(sum(power({scaled} - centre, 2) * {norm_weight})) AS spread"
        )
        inliers = df.where(
            f"kept_min = kept_max OR abs({scaled} - centre) <= {threshold}d * spread"
        )
        remaining_df, remaining_count = write_scratch_table(
            inliers.select(*current_df.columns)
        )
        if remaining_count == current_count:
            return df.select(
                *keys, *StructType.fromDDL(_RESULT_SCHEMA).names
            ).distinct()
        current_df = remaining_df
        current_count = remaining_count
