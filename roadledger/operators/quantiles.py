"""Exact and approximate quantiles. Both kinds return observed values and ignore null and NaN."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.quoting import quoted
from roadledger.operators.running import running_sum

# A KLL sketch of this size takes about 24 kB and has a rank error below 0.3% (at 99% confidence).
SKETCH_SIZE = 1000
# Sketches are merged in two stages, so that no task receives one from every input partition.
PARTITIONS_PER_MERGE = 1000


def merge_bucket() -> Column:
    """Return a grouping column that buckets adjacent partitions for the first-stage sketch merge."""
    return F.expr(f"spark_partition_id() div {PARTITIONS_PER_MERGE}")


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each numeric value per column, returning ``*keys, measure, value, weight``."""
    double_cols = [
        F.expr(f"double({quoted(name)}) AS {quoted(name)}") for name in columns
    ]
    values = df.unpivot(list(keys), double_cols, "measure", "value").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    return values.groupBy(*keys, "measure", "value").agg(F.expr("count(*) AS weight"))


def compute_exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each named percentile per group as the value at rank ``ceil(n * percentile / 100)``.

    ``counts`` has one row per group and ``value``, with its frequency as ``weight``. ``extra_aggs`` are
    additional aggregates to compute over those rows.
    """
    cumulative_counts = running_sum(counts, keys, ["value"], "weight")
    quantile_exprs = [
        F.expr(
            f"min(value) FILTER (WHERE running_sum * 100 >= group_sum * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(*quantile_exprs, *extra_aggs)


def build_quantile_sketches(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Build a mergeable quantile sketch per column and group in one scan, returning ``*keys, measure, sketch``."""
    quoted_cols = [quoted(name) for name in columns]
    sketch_aggs = [
        F.expr(
            f"kll_sketch_agg_double(nanvl(double({name}), NULL), {SKETCH_SIZE}) AS {name}"
        )
        for name in quoted_cols
    ]
    partial_sketches = (
        df.withColumn("_lane", merge_bucket()).groupBy(*keys, "_lane").agg(*sketch_aggs)
    )
    merged = partial_sketches.groupBy(*keys).agg(*map(merged_sketch, columns))
    return merged.unpivot(list(keys), quoted_cols, "measure", "sketch")


def merged_sketch(column: str) -> Column:
    """Aggregate a column of sketches into one. Merging does not increase the rank error."""
    return F.expr(
        f"kll_merge_agg_double({quoted(column)}, {SKETCH_SIZE}) AS {quoted(column)}"
    )


def extract_sketch_quantiles(
    sketches: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Replace ``sketch`` with its exact ``value_count`` and the named quantiles, which are null for empty sketches."""
    quantile_exprs = [
        f"CASE WHEN value_count > 0 THEN kll_sketch_get_quantile_double(sketch, {percentile / 100}d) END AS {name}"
        for name, percentile in percentiles.items()
    ]
    with_counts = sketches.withColumn(
        "value_count", F.kll_sketch_get_n_double("sketch")
    )
    return with_counts.selectExpr("*", *quantile_exprs).drop("sketch")
