"""Approximate aggregations using mergeable sketches or sampling, where exact results would be expensive."""

import re
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns, total_accidents
from roadledger.functions.labels import normalize_label
from roadledger.operators.cleaning import clean_reports
from roadledger.operators.metrics import METRICS, count_metrics
from roadledger.operators.quantiles import (
    merge_bucket,
    merged_sketch,
    build_quantile_sketches,
    extract_sketch_quantiles,
)
from roadledger.schema import MEASURES

PERCENTILES = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}
# A HyperLogLog sketch with 2 ** 14 registers takes 8 kB and has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_quantiles_by_state(
    reports: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate percentiles per state and column within 1% rank error, omitting groups with no values."""
    return extract_sketch_quantiles(
        build_quantile_sketches(reports, columns, ["state"]), PERCENTILES
    ).filter("value_count > 0")


def running_medians(yearly_sketches: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the cumulative count and median per measure, up to and including each of ``years``."""
    cutoff_year = F.explode(F.lit(list(years)).cast("array<int>"))
    cumulative_sketches = (
        yearly_sketches.withColumn("until", cutoff_year)
        .filter("year <= until")
        .groupBy(F.expr("until AS year"), "measure")
        .agg(merged_sketch("sketch"))
    )
    return extract_sketch_quantiles(cumulative_sketches, {"median_value": 50})


def estimate_distinct_reports_and_streets(reports: DataFrame) -> DataFrame:
    """Estimate distinct ID and street counts per state and year, per state, and overall.

    Totals are unions of the finer-grained sketches, so they need no extra scan.
    """
    key_exprs = {
        "ids": "xxhash64(id)",
        "streets": "CASE WHEN street <> '' THEN xxhash64(state, city, street) END",
    }
    sketches = [
        F.expr(f"hll_sketch_agg({key}, {DISTINCT_SKETCH_BITS}) AS {name}")
        for name, key in key_exprs.items()
    ]
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS distinct_{name}")
        for name in key_exprs
    ]
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'all' END AS level"
    )
    return (
        reports.withColumns(
            {"street": normalize_label("street"), "lane": merge_bucket()}
        )
        .groupBy("state", "year", "lane")
        .agg(total_accidents(), *sketches)
        .rollup("state", "year")
        .agg(level, *sum_columns("total_accidents"), *estimates)
        .select(
            "level",
            "state",
            "year",
            "total_accidents",
            "distinct_ids",
            "distinct_streets",
        )
    )


def find_frequent_streets(reports: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find all streets with at least N / ``one_in`` reports, where N is the number of reports with a street.

    A frequent-items sketch of ``20 * one_in`` counters never underestimates, and overestimates by less
    than a fifth of N / ``one_in``. Its memory usage is independent of the number of streets.
    """
    num_counters = 20 * one_in
    # The sketch takes a single string, so length-prefix the composite key to decode its three parts later.
    encoded_key = "concat(length(state), ':', length(city), ':', state, city, street)"
    sketches = (
        reports.withColumn("street", normalize_label("street"))
        .filter("street <> ''")
        .withColumn("lane", merge_bucket())
        .groupBy("lane")
        .agg(
            total_accidents(),
            F.expr(f"approx_top_k_accumulate({encoded_key}, {num_counters}) AS sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in}) AS leaders"
    return (
        sketches.groupBy(F.expr("true AS has_streets"))
        .agg(*sum_columns("total_accidents"), F.expr(top_k_expr))
        .selectExpr(
            "total_accidents", "inline(leaders) AS (packed, estimated_accidents)"
        )
        .filter(f"estimated_accidents * {one_in} >= total_accidents")
        .selectExpr("split(packed, ':', 3) AS part", "estimated_accidents")
        .selectExpr(
            "substring(part[2], 1, int(part[0])) AS state",
            "substring(part[2], 1 + int(part[0]), int(part[1])) AS city",
            "substring(part[2], 1 + int(part[0]) + int(part[1])) AS street",
            "estimated_accidents",
        )
    )


def preview_metrics(raw_df: DataFrame, one_in: int = 10, seed: int = 42) -> DataFrame:
    """Estimate the metrics that have no limit from a random sample of raw reports stored as Parquet.

    Sampling runs before cleaning, so only sampled rows are parsed. Rows are selected by a hash of their relative
    file path and row index. Unlike ``DataFrame.sample``, this is deterministic regardless of input splits,
    and unlike a hash of the row's values, it samples duplicates independently.
    """
    metadata = raw_df.metadataColumn("_metadata")
    root_parts = commonprefix(
        [re.split("/+", path)[:-1] for path in raw_df.inputFiles()]
    )
    relative_path = F.regexp_replace(
        metadata["file_path"], f"^(?:[^/]*+/++){{{len(root_parts)}}}", ""
    )
    normalized_hash = (
        F.xxhash64(F.lit(seed), relative_path, metadata["row_index"]) / 2.0**64 + 0.5
    )
    sample_df = clean_reports(raw_df.filter(normalized_hash < 1 / one_in))
    return count_metrics(
        sample_df, [metric for metric in METRICS if metric.limit is None]
    ).selectExpr(
        "metric",
        "metric_key",
        "total_accidents AS sample_rows",
        f"total_accidents * {one_in} AS estimated_accidents",
    )
