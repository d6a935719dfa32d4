"""Queries for the full transform stage and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions import labels
from roadledger.functions.aggregates import total_accidents
from roadledger.functions.quoting import quoted
from roadledger.operators.cleaning import drop_incomplete, normalize_labels, parse_times
from roadledger.operators.enrichment import enrich_reports
from roadledger.operators.imputation import get_fillable_columns
from roadledger.operators.layout import get_default_num_partitions, maybe_repartition
from roadledger.plans import sql
from roadledger.plans.inputs import clean_accidents, raw_accidents
from roadledger.schema import LABEL_COLUMNS
from roadledger.scratch import create_scratch_dir
from roadledger.sources.enriched_table import publish_enriched


def clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reports, normalize labels, impute numeric nulls with approximate medians and derive features."""
    return enrich_reports(raw_accidents(spark, data_dir)).reports


def enriched_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched reports by year and state, then summarize the stored rows per year and state."""
    published_df = publish_enriched(
        clean_and_enrich(spark, data_dir), create_scratch_dir(spark, "enriched")
    )
    return published_df.groupBy("year", "state").agg(
        total_accidents(),
        F.expr("count(DISTINCT id) AS distinct_ids"),
        F.expr("min(start_time) AS first_start"),
        F.expr("max(start_time) AS last_start"),
    )


ENRICHED_TABLE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT year, state, count(*) AS total_accidents, count(DISTINCT id) AS distinct_ids,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM clean GROUP BY ALL"""


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that remain after cleaning."""
    return clean_accidents(spark, data_dir).selectExpr("count(*) AS clean_rows")


CLEAN_ROW_COUNT_SQL = f"WITH {sql.CLEAN_CTE} SELECT count(*) AS clean_rows FROM clean"


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's start and end times as timestamps. Malformed values become null."""
    return parse_times(raw_accidents(spark, data_dir)).select(
        "id", "start_time", "end_time"
    )


PARSED_TIMES_SQL = f"""
SELECT id, {sql.parse_timestamp("start_time")} AS start_time, {sql.parse_timestamp("end_time")} AS end_time FROM accidents"""


def require_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a valid start time."""
    return drop_incomplete(parse_timestamps(spark, data_dir), ["start_time"])


WITH_START_TIME_SQL = f"SELECT * FROM ({PARSED_TIMES_SQL}) WHERE start_time IS NOT NULL"


def require_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a non-null state and city."""
    return drop_incomplete(raw_accidents(spark, data_dir), ["state", "city"]).select(
        "id", "state", "city"
    )


WITH_LOCATION_SQL = (
    "SELECT id, state, city FROM accidents WHERE state IS NOT NULL AND city IS NOT NULL"
)


def require_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a non-null severity, including out-of-range values."""
    return drop_incomplete(raw_accidents(spark, data_dir), ["severity"]).select(
        "id", "severity"
    )


WITH_SEVERITY_SQL = "SELECT id, severity FROM accidents WHERE severity IS NOT NULL"


def known_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean reports with a non-null weather condition, as used in the weather ranking."""
    return drop_incomplete(
        clean_accidents(spark, data_dir), ["weather_condition"]
    ).select("id", "weather_condition")


KNOWN_WEATHER_SQL = f"WITH {sql.CLEAN_CTE} SELECT id, weather_condition FROM clean WHERE weather_condition IS NOT NULL"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the label columns of every report."""
    return normalize_labels(raw_accidents(spark, data_dir)).select("id", *LABEL_COLUMNS)


NORMALIZED_LABELS_SQL = f"SELECT id, {sql.expand_template(sql.normalize_label('@') + ' AS @', sql.LABELS)} FROM accidents"


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns whose data type is eligible for median imputation."""
    raw_df = raw_accidents(spark, data_dir)
    return raw_df.select(*map(quoted, get_fillable_columns(raw_df)))


NUMERIC_COLUMNS_SQL = (
    f"SELECT {sql.expand_template('@', sql.NUMERIC_COLUMNS)} FROM accidents"
)


def _select_time_feature(spark: SparkSession, data_dir: str, feature: str) -> DataFrame:
    return clean_accidents(spark, data_dir).select("id", "start_time", feature)


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year from each clean report's start time."""
    return _select_time_feature(spark, data_dir, "year")


def derive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month (1-12) from each clean report's start time."""
    return _select_time_feature(spark, data_dir, "month")


def derive_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour (0-23) from each clean report's start time."""
    return _select_time_feature(spark, data_dir, "hour")


def derive_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of week (1 = Sunday, 7 = Saturday) from each clean report's start time."""
    return _select_time_feature(spark, data_dir, "dayofweek")


def time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time-of-day period from each clean report's start time."""
    return _select_time_feature(spark, data_dir, "time_period")


START_YEAR_SQL = f"WITH {sql.CLEAN_CTE} SELECT id, start_time, year FROM clean"
START_MONTH_SQL = f"WITH {sql.CLEAN_CTE} SELECT id, start_time, month FROM clean"
START_HOUR_SQL = f"WITH {sql.CLEAN_CTE} SELECT id, start_time, hour FROM clean"
START_DAYOFWEEK_SQL = (
    f"WITH {sql.CLEAN_CTE} SELECT id, start_time, dayofweek FROM clean"
)
TIME_PERIOD_SQL = f"WITH {sql.CLEAN_CTE} SELECT id, start_time, time_period FROM clean"


def severity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's severity code to its category label."""
    severity_df = raw_accidents(spark, data_dir).select("id", "severity")
    return severity_df.withColumn("severity_category", labels.severity_category())


SEVERITY_CATEGORY_SQL = (
    f"SELECT id, severity, {sql.SEVERITY_CATEGORY} AS severity_category FROM accidents"
)


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the raw reports evenly across at least 16 partitions."""
    return maybe_repartition(
        raw_accidents(spark, data_dir), get_default_num_partitions(spark)
    )


RAW_REPORTS_SQL = "SELECT * FROM accidents"


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the clean reports by year and state into at least 16 partitions."""
    return maybe_repartition(
        clean_accidents(spark, data_dir),
        get_default_num_partitions(spark),
        ["year", "state"],
    )


CLEAN_REPORTS_SQL = sql.cleaned("accidents")
