"""Hot key detection, and skew-tolerant running sums and row numbers.

A window function sorts each group in a single task. That is cheapest for regular groups, so skew handling
applies only to groups whose row count shows them to be hot.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.scratch import (
    checkpoint_df,
    checkpoint_with_metrics,
    prepare_lookup_table,
    write_scratch_table,
)

HOT_GROUP_ROWS = 100_000
ROWS_PER_RANGE = 1_000_000


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups. The latter is None if no group exceeds ``HOT_GROUP_ROWS``.

    Detecting hot groups takes one count aggregation, which reads only the key columns.
    """
    hot_keys, hot_key_count = write_scratch_table(
        df.groupBy(*keys).count().filter(f"count > {HOT_GROUP_ROWS}")
    )
    if hot_key_count == 0:
        return df, None
    hot_keys = prepare_lookup_table(hot_keys)
    join_condition = [df[key].eqNullSafe(hot_keys[key]) for key in keys]
    return df.join(hot_keys, join_condition, "left_anti"), df.join(
        hot_keys, join_condition, "left_semi"
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``, equivalent to ``row_number``."""
    numbered = running_sum(df.withColumn("_one", F.lit(1)), keys, order_by, "_one")
    return numbered.withColumnRenamed("running_sum", output_col).drop(
        "_one", "group_sum"
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add the inclusive ``running_sum`` of ``value_col`` within each group, and the group total as ``group_sum``.

    ``order_by`` must not have ties within a group of ``keys``, and ``value_col`` must not contain nulls.
    """
    df, metrics = checkpoint_with_metrics(df)
    regular_df, hot_df = (
        split_hot_groups(df, keys) if metrics["rows"] > HOT_GROUP_ROWS else (df, None)
    )
    with_sums = regular_df.withColumns(_window_sums(value_col, keys, order_by))
    if hot_df is None:
        return with_sums
    num_partitions = max(
        math.ceil(metrics["rows"] / ROWS_PER_RANGE),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return with_sums.unionByName(
        _add_running_sums_by_range(hot_df, keys, order_by, value_col, num_partitions)
    )


def _window_sums(
    value_col: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> dict[str, Column]:
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {
        "running_sum": F.sum(value_col).over(running_window),
        "group_sum": F.sum(value_col).over(group_window),
    }


def _add_running_sums_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    num_partitions: int,
) -> DataFrame:
    """Compute running sums per range partition, offset by the group's total in the preceding partitions."""
    # Range boundaries are sampled, so checkpoint to keep them stable. A struct key makes the join null-safe.
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint_df(partitioned).withColumn("_group", F.struct(*keys))
    range_keys = ["_group", "_range"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value_col).alias("own"))
        .withColumns(_window_sums("own", ["_group"], ["_range"]))
        .selectExpr(*range_keys, "running_sum - own AS _before", "group_sum")
    )
    total = (
        F.col("_before") + _window_sums(value_col, range_keys, order_by)["running_sum"]
    )
    return partitioned.join(prepare_lookup_table(offsets), range_keys).select(
        *df.columns, total.alias("running_sum"), "group_sum"
    )
