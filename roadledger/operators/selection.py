"""Exact column medians by iterative histogram refinement, without sorting or shuffling the values.

Each scan builds a histogram per column to locate the bucket containing the median. If all values in that
bucket are equal, as is typical for measurements, the search ends. Otherwise the next scan subdivides only that
bucket. Only bucket counts are shuffled, and each scan collects one row per column.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from roadledger.functions.quoting import quoted

# The value range is unknown on the first scan, so it uses log-scale buckets.
BUCKETS_PER_LOG_UNIT = 4096
BUCKETS_PER_RANGE = 16384


class Median(NamedTuple):
    """The lower median of a column's ``value_count`` non-null, non-NaN values; None if there are none."""

    value: float | None
    value_count: int


class _SearchRange(NamedTuple):
    """The inclusive range ``[low, high]`` containing the median, and the median's ``rank`` within it."""

    low: float
    high: float
    rank: int


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute each column's median, reproducibly on any cluster. ``df`` must return the same rows on every scan."""
    medians = dict.fromkeys(columns, Median(None, 0))
    search_ranges: dict[str, _SearchRange | None] = dict.fromkeys(columns)
    while search_ranges:
        buckets = _find_median_buckets(df, search_ranges)
        search_ranges = {
            name: _SearchRange(row.low, row.high, row.rank)
            for name, row in buckets.items()
            if row.low < row.high
        }
        for name, row in buckets.items():
            medians[name] = Median(
                row.low, max(row.searched, medians[name].value_count)
            )
    return medians


def _bucket(value: str, bounds: _SearchRange | None) -> str:
    """Build SQL for a bucket index that is non-decreasing in ``value``; null for null, NaN or out-of-range values."""
    if bounds is None:
        signed_log = f"signum({value}) * log1p(abs({value}))"
        return f"CASE WHEN NOT isnan({value}) THEN floor({signed_log} * {BUCKETS_PER_LOG_UNIT}) END"
    scaled = f"({value} - {bounds.low}d) / {bounds.high - bounds.low}d"
    return f"CASE WHEN {value} BETWEEN {bounds.low}d AND {bounds.high}d THEN floor({scaled} * {BUCKETS_PER_RANGE}) END"


def _find_median_buckets(
    df: DataFrame, search_ranges: Mapping[str, _SearchRange | None]
) -> dict[str, Row]:
    """Return the median bucket's ``low, high, rank`` and the ``searched`` value count for each non-empty column."""
    stack_args, ranks = [], []
    for index, (name, bounds) in enumerate(search_ranges.items()):
        value = f"double({quoted(name)})"
        stack_args.append(f"{index}, {_bucket(value, bounds)}, {value}")
        ranks.append("(searched + 1) div 2" if bounds is None else str(bounds.rank))
    buckets = (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, bucket, value)"
        )
        .filter("bucket IS NOT NULL")
        .groupBy("slot", "bucket")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    window = Window.partitionBy("slot")
    counts = {
        "searched": F.sum("size").over(window),
        "so_far": F.sum("size").over(window.orderBy("bucket")),
    }
    ranked = buckets.withColumns(counts).selectExpr(
        "*", f"array({', '.join(ranks)})[slot] - (so_far - size) AS rank"
    )
    columns = list(search_ranges)
    return {
        columns[row.slot]: row
        for row in ranked.filter("rank BETWEEN 1 AND size").collect()
    }
