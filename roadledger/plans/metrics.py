"""Queries that compute, publish, reconcile and chart the eight accident metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.jobs import charts
from roadledger.jobs.metrics import publish_report_metrics
from roadledger.jobs.reconciliation import reconcile
from roadledger.operators import metrics
from roadledger.operators.drawing import render_bar_charts
from roadledger.operators.layout import cached
from roadledger.operators.metrics import (
    Metric,
    count_metrics,
    metric_table,
    rank_metrics,
)
from roadledger.plans import sql
from roadledger.plans.inputs import clean_accidents, raw_accidents
from roadledger.scratch import create_scratch_dir
from roadledger.sources.metric_store import (
    publish_datasets,
    publish_metrics,
    read_metric,
    read_metrics,
)
from roadledger.sources.tables import read_table, write_table


def _build_metric_sql(
    key: str, alias: str, order_by: str, limit_clause: str = ""
) -> str:
    return f"""
    WITH {sql.CLEAN_CTE}
    SELECT {key} AS "{alias}", count(*) AS "Total_Accidents"
    FROM clean WHERE {key} IS NOT NULL GROUP BY 1 ORDER BY {order_by} {limit_clause}"""


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per year, in chronological order."""
    return metric_table(clean_accidents(spark, data_dir), metrics.BY_YEAR)


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per calendar month across all years."""
    return metric_table(clean_accidents(spark, data_dir), metrics.BY_MONTH)


def count_by_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per day of week, ordered Sunday to Saturday."""
    return metric_table(clean_accidents(spark, data_dir), metrics.BY_DAYOFWEEK)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 states by accident count."""
    return metric_table(clean_accidents(spark, data_dir), metrics.TOP_STATES)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities by accident count. Same-named cities in different states are counted together."""
    return metric_table(clean_accidents(spark, data_dir), metrics.TOP_CITIES)


def top_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 weather conditions by accident count."""
    return metric_table(clean_accidents(spark, data_dir), metrics.TOP_WEATHER)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per severity category, most frequent first."""
    return metric_table(clean_accidents(spark, data_dir), metrics.BY_SEVERITY)


def time_period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per time-of-day period, most frequent first."""
    return metric_table(clean_accidents(spark, data_dir), metrics.BY_TIME_PERIOD)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per hour of day using a custom metric sorted by key."""
    return metric_table(
        clean_accidents(spark, data_dir),
        Metric("accidents_by_hour", "hour", "Hour", is_calendar=True),
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city names using a custom metric sorted by accident count."""
    return metric_table(
        clean_accidents(spark, data_dir), Metric("all_cities", "city", "City")
    )


COUNT_BY_YEAR_SQL = _build_metric_sql("year", "Year", "1")
COUNT_BY_MONTH_SQL = _build_metric_sql("month", "Month", "1")
COUNT_BY_DAYOFWEEK_SQL = _build_metric_sql("dayofweek", "DayOfWeek", "1")
TOP_STATES_SQL = _build_metric_sql("state", "State", "2 DESC, 1", "LIMIT 10")
TOP_CITIES_SQL = _build_metric_sql("city", "City", "2 DESC, 1", "LIMIT 10")
TOP_WEATHER_SQL = _build_metric_sql(
    "weather_condition", "Weather_Condition", "2 DESC, 1", "LIMIT 15"
)
SEVERITY_DISTRIBUTION_SQL = _build_metric_sql(
    "severity_category", "Severity_Category", "2 DESC, 1"
)
TIME_PERIOD_DISTRIBUTION_SQL = _build_metric_sql(
    "time_period", "Time_Period", "2 DESC, 1"
)
COUNT_BY_HOUR_SQL = _build_metric_sql("hour", "Hour", "1")
CITY_RANKING_SQL = _build_metric_sql("city", "City", "2 DESC, 1")


def temporal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by year, month and day of week in a single scan, ranking each in calendar order."""
    selected_metrics = metrics.TEMPORAL_METRICS
    return rank_metrics(
        count_metrics(clean_accidents(spark, data_dir), selected_metrics),
        selected_metrics,
    ).withColumns(
        {
            "metric": F.expr("replace(metric, 'accidents_')"),
            "metric_key": F.expr("int(metric_key)"),
        }
    )


TEMPORAL_METRICS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT replace(metric, 'accidents_', '') AS metric, number AS metric_key, total_accidents, position
FROM ({sql.ranked_metrics()}) WHERE number IS NOT NULL"""


def categorical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three top-N lists and two distributions in a single scan, ranking each by descending count."""
    selected_metrics = metrics.CATEGORICAL_METRICS
    return rank_metrics(
        count_metrics(clean_accidents(spark, data_dir), selected_metrics),
        selected_metrics,
    )


CATEGORICAL_METRICS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT metric, metric_key, total_accidents, position
FROM ({sql.ranked_metrics()}) WHERE number IS NULL AND is_listed"""


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every metric per state, except the state ranking itself."""
    selected_metrics = [metric for metric in metrics.METRICS if metric.key != "state"]
    return rank_metrics(
        count_metrics(clean_accidents(spark, data_dir), selected_metrics, by=["state"]),
        selected_metrics,
        by=["state"],
    )


METRICS_BY_STATE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT state, metric, metric_key, total_accidents, position
FROM ({sql.ranked_metrics(by="state,")}) WHERE is_listed AND metric <> 'top_states'"""


def metric_bundle_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight metric datasets for the snapshot and read them back."""
    output_dir = create_scratch_dir(spark, "metrics")
    publish_report_metrics(raw_accidents(spark, data_dir), output_dir)
    return read_metrics(spark, output_dir)


def cached_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight metric datasets from cached counts, then unpersist the counts."""
    output_dir = create_scratch_dir(spark, "metrics")
    with cached(count_metrics(clean_accidents(spark, data_dir))) as counts_df:
        counts_df.count()
        publish_metrics(counts_df, output_dir)
    return read_metrics(spark, output_dir)


PUBLISHED_METRICS_SQL = f"WITH {sql.CLEAN_CTE} {sql.PUBLISHED_METRICS}"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the state ranking and read that dataset back."""
    output_dir = create_scratch_dir(spark, "metrics")
    publish_datasets(
        spark, {metrics.TOP_STATES.name: top_states(spark, data_dir)}, output_dir
    )
    return read_metric(spark, output_dir, metrics.TOP_STATES)


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full city ranking, overwrite it with the top 10, and read the table back."""
    output_dir = create_scratch_dir(spark, "cities")
    write_table(sort_by_count(spark, data_dir), output_dir, "cities")
    write_table(top_cities(spark, data_dir), output_dir, "cities")
    return read_table(spark, output_dir, "cities")


def metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics and reconcile their listed, below-cutoff and null-key counts with the clean row count."""
    output_dir = create_scratch_dir(spark, "metrics")
    return reconcile(
        publish_report_metrics(raw_accidents(spark, data_dir), output_dir), output_dir
    )


METRIC_RECONCILIATION_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT metric,
       count(*) FILTER (is_listed) AS listed_keys,
       coalesce(sum(total_accidents) FILTER (is_listed), 0)::BIGINT AS listed_rows,
       count(metric_key) FILTER (NOT is_listed) AS cut_keys,
       coalesce(sum(total_accidents) FILTER (NOT is_listed AND metric_key IS NOT NULL), 0)::BIGINT AS cut_rows,
       coalesce(sum(total_accidents) FILTER (metric_key IS NULL), 0)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM clean) AS clean_rows
FROM (VALUES {sql.expand_template("('@')", sql.METRIC_NAMES)}) AS names (metric) LEFT JOIN ({sql.ranked_metrics()}) USING (metric)
GROUP BY metric"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics, then build chart series from the output directory."""
    output_dir = create_scratch_dir(spark, "metrics")
    publish_report_metrics(raw_accidents(spark, data_dir), output_dir)
    return charts.build_chart_series(spark, output_dir)


CHART_SERIES_SQL = f"""
WITH {sql.CLEAN_CTE},
captions (metric, title, x_label) AS (VALUES
    ('accidents_by_year', 'Accidents By Year', 'Year'),
    ('accidents_by_month', 'Accidents By Month', 'Month'),
    ('accidents_by_dayofweek', 'Accidents By Dayofweek', 'Dayofweek'),
    ('top_states', 'Top States', 'State'),
    ('top_cities', 'Top Cities', 'City'),
    ('top_weather', 'Top Weather', 'Weather Condition'),
    ('severity_distribution', 'Severity Distribution', 'Severity Category'),
    ('time_period_distribution', 'Time Period Distribution', 'Time Period'))
SELECT metric, title, x_label, 'Total Accidents' AS y_label, metric_key AS x, total_accidents AS y, position
FROM ({sql.ranked_metrics()}) JOIN captions USING (metric) WHERE is_listed"""


def chart_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each of the eight published metrics as an SVG bar chart."""
    return render_bar_charts(chart_series(spark, data_dir))
