"""Sessionization of each city's accidents into episodes, with at most an hour between consecutive starts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.aggregates import serious_count, sum_columns, total_accidents
from roadledger.functions.times import MICROS_PER_HOUR, micros_between

EPISODE_GAP_MICROS = MICROS_PER_HOUR

_CITY_KEYS = ("state", "city")


def build_partial_episodes(reports: DataFrame) -> DataFrame:
    """Build one partial episode per city and clock hour, since accidents in the same hour share an episode.

    This bounds the rows to sort per city by the number of hours, regardless of the accident count.
    """
    time_bounds = [
        F.expr("min(start_time) AS first_start"),
        F.expr("max(start_time) AS last_start"),
    ]
    hourly_groups = reports.groupBy(
        *_CITY_KEYS, F.expr("date_trunc('hour', start_time) AS clock_hour")
    )
    return hourly_groups.agg(*time_bounds, total_accidents(), serious_count()).drop(
        "clock_hour"
    )


def merge_episodes(pieces: DataFrame) -> DataFrame:
    """Merge a city's partial or full episodes that overlap or are at most ``EPISODE_GAP_MICROS`` apart."""
    city_window = Window.partitionBy(*_CITY_KEYS).orderBy("first_start")
    prev_max_start = F.max("last_start").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    time_bounds = [
        F.expr("min(first_start) AS first_start"),
        F.expr("max(last_start) AS last_start"),
    ]
    return (
        pieces.withColumn(
            "after_pause",
            micros_between(prev_max_start, "first_start") > EPISODE_GAP_MICROS,
        )
        .withColumn("episode", F.count_if("after_pause").over(city_window))
        .groupBy(*_CITY_KEYS, "episode")
        .agg(*time_bounds, *sum_columns("total_accidents", "serious_count"))
        .drop("episode")
    )
