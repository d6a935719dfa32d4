"""Accident duration and concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns
from roadledger.functions.reuse import prevent_filter_pushdown
from roadledger.functions.times import MICROS_PER_SECOND, micros_between
from roadledger.operators.quantiles import compute_exact_quantiles
from roadledger.operators.running import split_hot_groups

PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}

_CITY_KEYS = ("state", "city")


def compute_duration_percentiles(reports: DataFrame) -> DataFrame:
    """Compute exact percentiles and the mean of durations in whole seconds, per state and severity.

    Reports with no end time or a negative duration count only towards ``total_accidents``.
    """
    keys = ["state", "severity_category"]
    counts = (
        reports.withColumn("micros", micros_between("start_time", "end_time"))
        .groupBy(
            *keys,
            F.expr(
                f"CASE WHEN micros >= 0 THEN micros div {MICROS_PER_SECOND} END AS value"
            ),
        )
        .count()
        .withColumn("weight", F.expr("CASE WHEN value IS NULL THEN 0 ELSE count END"))
    )
    summary = compute_exact_quantiles(
        counts,
        keys,
        PERCENTILES,
        F.expr("sum(count) AS total_accidents"),
        F.expr("sum(weight) AS timed_accidents"),
        F.expr("try_divide(sum(double(value) * weight), sum(weight)) AS mean_seconds"),
    )
    return summary.select(
        *keys, "total_accidents", "timed_accidents", *PERCENTILES, "mean_seconds"
    )


def compute_peak_open_accidents(reports: DataFrame) -> DataFrame:
    """Return the peak number of concurrently open accidents per city and when it was first reached.

    An accident is open over ``[start_time, end_time)``. The open count is a running sum of start and end
    events. Cities too large for one task are aggregated in stages: by timestamp, by second, by day and
    then overall, so the rows a task has to sort are bounded by time units rather than data volume.
    """
    regular_df, hot_df = split_hot_groups(
        reports.select(*_CITY_KEYS, "start_time", "end_time"), _CITY_KEYS
    )
    intervals = _build_start_end_events(regular_df)
    if hot_df is not None:
        events_by_time = _build_start_end_events(hot_df).groupBy(*_CITY_KEYS, "peak_at")
        rollup_df = events_by_time.agg(
            *sum_columns("timed_accidents", "change", "peak_open")
        )
        for unit in ("second", "day"):
            rollup_df = _merge_intervals(
                rollup_df.withColumn(unit, F.date_trunc(unit, "peak_at")),
                *_CITY_KEYS,
                unit,
            ).drop(unit)
        intervals = intervals.unionByName(rollup_df)
    return _merge_intervals(intervals, *_CITY_KEYS).drop("change")


def _build_start_end_events(reports: DataFrame) -> DataFrame:
    """Emit start and end events, as zero-length intervals, for each report with a positive duration."""
    valid_df = reports.withColumn(
        "end_time", prevent_filter_pushdown(F.col("end_time"))
    ).filter("end_time > start_time")
    events = valid_df.selectExpr(
        *_CITY_KEYS, "stack(2, start_time, 1, end_time, -1) AS (peak_at, change)"
    )
    return events.selectExpr(
        "*", "int(change > 0) AS timed_accidents", "change AS peak_open"
    )


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive time intervals into one per key.

    ``change`` is the net change in open count; ``peak_open``, first reached at ``peak_at``, is relative to the start.
    """
    # End events sort before start events with the same timestamp.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("peak_at", "change")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peaks = intervals.withColumn(
        "peak",
        F.col("peak_open") + F.zeroifnull(F.sum("change").over(preceding_window)),
    )
    return peaks.groupBy(*keys).agg(
        *sum_columns("timed_accidents", "change"),
        F.expr("max(peak) AS peak_open"),
        F.expr("min(struct(-peak, peak_at)).peak_at AS peak_at"),
    )
