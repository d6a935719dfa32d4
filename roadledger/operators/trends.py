"""Daily, monthly and yearly trends in accident counts.

Reports are aggregated by calendar period before window functions are applied, so window partition
sizes depend on the date range rather than the number of reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns, total_accidents
from roadledger.functions.surges import is_surge
from roadledger.operators.breakdowns import share_within
from roadledger.scratch import checkpoint_with_metrics


def compute_daily_counts(reports: DataFrame, *keys: str) -> DataFrame:
    """Count accidents by ``keys`` and start date, with ``day_number`` (days since the epoch) and date parts."""
    day_number = F.expr("unix_date(date(start_time)) AS day_number")
    date_parts = [
        f"{part}(date_from_unix_date(day_number)) AS {part}"
        for part in ("year", "month", "dayofweek")
    ]
    return (
        reports.groupBy(*keys, day_number)
        .agg(total_accidents())
        .selectExpr("*", *date_parts)
    )


def find_reporting_gaps(reports: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days with no reports between each state's first and last report."""
    report_days = reports.selectExpr("state", "date(start_time) AS day").distinct()
    return (
        report_days.withColumn(
            "previous_day",
            F.lag("day").over(Window.partitionBy("state").orderBy("day")),
        )
        .selectExpr(
            "state",
            "previous_day + 1 AS first_day",
            "day - 1 AS last_day",
            "datediff(day, previous_day) - 1 AS gap_days",
        )
        .filter(f"gap_days >= {min_days}")
    )


def rank_states_by_year(reports: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's top states by accident count, with their rank and count in the previous calendar year."""
    rank_window = Window.partitionBy("year").orderBy(F.desc("total_accidents"), "state")
    previous_year_window = (
        Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    )
    ranked = (
        reports.groupBy("year", "state")
        .agg(total_accidents())
        .select(
            "year",
            "state",
            F.row_number().over(rank_window).alias("position"),
            "total_accidents",
        )
        .withColumn("share", share_within("year"))
    )
    previous_year_cols = {
        "previous_position": F.max("position").over(previous_year_window),
        "previous_count": F.zeroifnull(
            F.max("total_accidents").over(previous_year_window)
        ),
    }
    return ranked.withColumns(previous_year_cols).filter(f"position <= {limit}")


def compute_monthly_counts(reports: DataFrame) -> DataFrame:
    """Count accidents by ``state`` and ``month_number`` (months since January of year 0)."""
    return reports.groupBy(
        "state", F.expr("year * 12 + month - 1 AS month_number")
    ).agg(total_accidents())


def compute_monthly_trend(reports: DataFrame) -> DataFrame:
    """Return zero-filled monthly counts per state, with year-over-year growth and a rolling 12-month total."""
    counts, bounds = checkpoint_with_metrics(
        compute_monthly_counts(reports),
        first=F.zeroifnull(F.min("month_number")),
        last=F.zeroifnull(F.max("month_number")),
    )
    window = Window.partitionBy("state").orderBy("month_number")
    # Fill gaps across the dataset's full date range: each row generates the missing months after it,
    # and a state's first row also generates those before it.
    months_expr = f"""sequence(CASE WHEN is_first THEN {bounds["first"]} ELSE month_number END,
                           coalesce(next_number - 1, {bounds["last"]}))"""
    boundary_cols = {
        "is_first": F.row_number().over(window) == 1,
        "next_number": F.lead("month_number").over(window),
    }
    filled_counts = (
        counts.withColumns(boundary_cols)
        .selectExpr(
            "state",
            "month_number AS counted",
            "total_accidents",
            f"explode({months_expr}) AS number",
        )
        .selectExpr(
            "state",
            "number AS month_number",
            "CASE WHEN number = counted THEN total_accidents ELSE 0 END AS total_accidents",
        )
    )
    lookback_cols = {
        "year_ago_accidents": F.lag("total_accidents", 12).over(window),
        "last_twelve": F.sum("total_accidents").over(window.rowsBetween(-11, 0)),
    }
    return filled_counts.withColumns(lookback_cols).selectExpr(
        "state",
        "make_date(int(month_number div 12), pmod(month_number, 12) + 1, 1) AS month_start",
        "total_accidents",
        "year_ago_accidents",
        "try_divide(total_accidents - year_ago_accidents, year_ago_accidents) AS growth",
        f"CASE WHEN month_number >= {bounds['first'] + 11} THEN last_twelve END AS rolling_12",
    )


def detect_daily_spikes(reports: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Find days when a state's count far exceeded its trailing mean, with the most frequent weather condition.

    Days too close to the start of the dataset to have a full baseline window are excluded.
    """
    main_weather = F.expr(
        """(min(struct(-total_accidents, weather_condition)) FILTER (WHERE weather_condition IS NOT NULL))
           .weather_condition AS main_weather"""
    )
    daily_counts, bounds = checkpoint_with_metrics(
        compute_daily_counts(reports, "state", "weather_condition")
        .groupBy("state", "day_number")
        .agg(*sum_columns("total_accidents"), main_weather),
        first=F.zeroifnull(F.min("day_number")),
    )
    baseline_window = (
        Window.partitionBy("state")
        .orderBy("day_number")
        .rangeBetween(-baseline_days, -1)
    )
    return (
        daily_counts.withColumn(
            "earlier", F.zeroifnull(F.sum("total_accidents").over(baseline_window))
        )
        .filter(is_surge("total_accidents", "earlier", baseline_days))
        .filter(f"day_number >= {bounds['first'] + baseline_days}")
        .selectExpr(
            "state",
            "date_from_unix_date(day_number) AS day",
            "total_accidents",
            f"earlier / {baseline_days} AS baseline",
            "main_weather",
        )
    )


def compute_weather_label_drift(reports: DataFrame) -> DataFrame:
    """Compute each weather label's current and previous year share, and the drift between the two distributions.

    ``year_distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    counts = (
        reports.filter("weather_condition IS NOT NULL")
        .groupBy("year", "weather_condition")
        .count()
    )
    stack_expr = "stack(2, year, count, 0L, year + 1, 0L, count) AS (year, total_accidents, previous_count)"
    window = Window.partitionBy("year")
    share_cols = {
        "share": share_within("year"),
        "previous_share": F.try_divide(
            "previous_count", F.sum("previous_count").over(window)
        ),
    }
    return (
        counts.selectExpr("weather_condition", stack_expr)
        .groupBy("year", "weather_condition")
        .agg(*sum_columns("total_accidents", "previous_count"))
        .withColumns(share_cols)
        .filter("share IS NOT NULL AND previous_share IS NOT NULL")
        .withColumn(
            "year_distance",
            F.least(
                F.lit(1.0), F.expr("sum(abs(share - previous_share) / 2)").over(window)
            ),
        )
    )
