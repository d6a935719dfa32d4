"""Breakdowns of clean reports by location, time, weather and severity.

Each function first aggregates the reports to counts. Spark partially aggregates before the shuffle, so a
location with most of the reports does not cause skew. Shares and ranks are then computed from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.aggregates import serious_count, sum_columns, total_accidents
from roadledger.functions.labels import (
    SEVERITY_CATEGORIES,
    light_level,
    normalize_label,
    time_period,
)
from roadledger.scratch import checkpoint_df, checkpoint_with_metrics

CUBE_DIMENSIONS = ("year", "state", "severity_category", "time_period")
# Maps each condition's name in an itemset to its source column.
CONDITION_COLUMNS = {
    "state": "state",
    "weather": "weather_condition",
    "period": "time_period",
    "light": "sunrise_sunset",
    "junction": "junction",
}


def share_within(*keys: str) -> Column:
    """Return a row's share of ``total_accidents`` among rows with the same keys, or null if their total is zero."""
    return F.try_divide(
        "total_accidents", F.sum("total_accidents").over(Window.partitionBy(*keys))
    )


def metric_cube(
    reports: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Count accidents for every subset of the dimensions. The cube runs on pre-aggregated counts."""
    base_counts_df = reports.groupBy(*dimensions).agg(total_accidents())
    return base_counts_df.cube(*dimensions).agg(*sum_columns("total_accidents"))


def place_rollup(reports: DataFrame) -> DataFrame:
    """Roll up counts by city, county, state and country (``depth`` 0), with each row's share of its parent."""
    levels = ("state", "county", "city")
    depth = F.expr("int(3 - bit_count(grouping_id())) AS depth")
    city_counts_df = reports.groupBy(*levels).agg(total_accidents(), serious_count())
    rollup_df = checkpoint_df(
        city_counts_df.rollup(*levels).agg(
            depth, *sum_columns("total_accidents", "serious_count")
        )
    )
    parents_df = rollup_df.filter("depth < 3").selectExpr(
        "struct(depth, state, county) AS parent", "total_accidents AS parent_accidents"
    )
    parent_key = F.expr("""struct(greatest(depth - 1, 0) AS depth,
                  CASE WHEN depth > 1 THEN state END AS state,
                  CASE WHEN depth > 2 THEN county END AS county)""")
    return (
        rollup_df.withColumn("parent", parent_key)
        .join(parents_df, "parent")
        .selectExpr(
            "depth",
            *levels,
            "total_accidents",
            "serious_count",
            "total_accidents / parent_accidents AS share_of_parent",
        )
    )


def top_streets_per_city(reports: DataFrame, limit: int = 10) -> DataFrame:
    """Return the streets with the most accidents in each city, along with the city total.

    The city total is ranked first in the same window as its streets, which avoids a join. Spark applies the
    rank limit before the shuffle, so no task receives all the streets of a large city.
    """
    city_keys = ["state", "city"]
    counts_df = (
        reports.withColumn("street", normalize_label("street"))
        .groupingSets([city_keys, [*city_keys, "street"]], *city_keys, "street")
        .agg(F.expr("grouping(street) = 1 AS is_city"), total_accidents())
        .filter("is_city OR street <> ''")
    )
    rank_window = Window.partitionBy(*city_keys).orderBy(
        F.desc("is_city"), F.desc("total_accidents"), "street"
    )
    return (
        counts_df.withColumn("rank", F.row_number().over(rank_window))
        .filter(f"rank <= {limit + 1}")
        .withColumn(
            "city_accidents",
            F.max("total_accidents").over(Window.partitionBy(*city_keys)),
        )
        .filter("NOT is_city")
        .selectExpr(
            *city_keys,
            "street",
            "rank - 1 AS position",
            "total_accidents",
            "city_accidents",
        )
    )


def weekday_hour_matrix(reports: DataFrame) -> DataFrame:
    """Return counts for all 168 hours of the week, including zeros, with each hour's share of its weekday."""
    group_keys = ["dayofweek", "hour"]
    hour_spine_df = reports.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS dayofweek",
        "int(id - id div 24 * 24) AS hour",
        "NULL AS severity",
    )
    counts_df = (
        reports.select(*group_keys, "severity")
        .unionByName(hour_spine_df)
        .groupBy(*group_keys)
        .agg(
            time_period().alias("time_period"),
            F.expr("count(severity) AS total_accidents"),
            serious_count(),
        )
    )
    return counts_df.withColumn("share_of_day", share_within("dayofweek"))


def _severity_lift(serious_count_sql: str, totals: dict[str, int]) -> Column:
    """Return a row's share of serious accidents divided by the overall share, or null if no report is serious."""
    if not totals["serious"]:
        return F.expr("double(NULL)")
    return F.expr(f"({serious_count_sql}) / total_accidents") / (
        totals["serious"] / totals["reports"]
    )


def severity_by_weather(reports: DataFrame) -> DataFrame:
    """Count severities per non-null weather condition. ``lift`` is its serious share relative to the overall share."""
    category_by_alias = {
        name.lower(): name for name in SEVERITY_CATEGORIES.values()
    } | {"unknown_severity": "UNKNOWN"}
    severity_counts = [
        F.expr(f"count_if(severity_category = '{name}') AS {alias}")
        for alias, name in category_by_alias.items()
    ]
    known_weather_df = reports.filter("weather_condition IS NOT NULL")
    counts_df, totals = checkpoint_with_metrics(
        known_weather_df.groupBy("weather_condition").agg(
            total_accidents(), *severity_counts
        ),
        reports=F.sum("total_accidents"),
        serious=F.expr("sum(high + severe)"),
    )
    return counts_df.withColumns(
        {
            "serious_share": F.expr("(high + severe) / total_accidents"),
            "lift": _severity_lift("high + severe", totals),
        }
    )


def severity_by_daylight(reports: DataFrame) -> DataFrame:
    """Return the severity distribution for each time period and light level."""
    grouped = reports.withColumn("light", light_level()).groupBy(
        "time_period", "light", "severity_category"
    )
    return grouped.agg(total_accidents()).withColumn(
        "share", share_within("time_period", "light")
    )


def frequent_condition_sets(
    reports: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return condition itemsets with support of at least ``1 / support_denominator``, and their severity lift.

    A report has at most one value per condition, so a cube counts all itemsets exactly.
    """
    base_counts_df, totals = checkpoint_with_metrics(
        reports.groupBy(*CONDITION_COLUMNS.values()).agg(
            total_accidents(), serious_count()
        ),
        reports=F.expr("coalesce(sum(total_accidents), 0)"),
        serious=F.sum("serious_count"),
    )
    count_columns = ["total_accidents", "serious_count"]
    item_exprs = [
        f"'{name}=' || nullif(string({column}), '') AS {name}"
        for name, column in CONDITION_COLUMNS.items()
    ]
    item_count = F.expr(
        f"int({len(item_exprs)} - bit_count(grouping_id())) AS item_count"
    )
    return (
        base_counts_df.selectExpr(*item_exprs, *count_columns)
        .cube(*CONDITION_COLUMNS)
        .agg(item_count, *sum_columns(*count_columns))
        .withColumn("items", F.array_compact(F.array(*CONDITION_COLUMNS)))
        .filter(
            f"item_count > 0 AND size(items) = item_count AND total_accidents * {support_denominator} >= {totals['reports']}"
        )
        .selectExpr(
            "array_join(items, '|') AS conditions", "item_count", *count_columns
        )
        .withColumn("lift", _severity_lift("serious_count", totals))
    )
