"""Median, quantile and median imputation queries."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators import imputation
from roadledger.operators.clipping import compute_clipped_ranges
from roadledger.operators.estimates import estimate_quantiles_by_state
from roadledger.plans import sql
from roadledger.plans.inputs import clean_accidents
from roadledger.schema import FEATURE_COLUMNS, MEASURES
from roadledger.scratch import create_scratch_dir
from roadledger.sources.sketch_store import YearlySketchStore

CLIPPED_MEASURES = ("temperature_f", "pressure_in", "wind_speed_mph")


def _select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``id``, the imputable columns and ``traffic_volume`` (never imputed) from the clean reports."""
    reports_df = clean_accidents(spark, data_dir).drop(*FEATURE_COLUMNS)
    return reports_df.select(
        "id", *imputation.get_fillable_columns(reports_df), "traffic_volume"
    )


def approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each numeric column, as used by the transform stage."""
    numeric_df = _select_numeric_columns(spark, data_dir)
    medians_df = imputation.approximate_medians(
        numeric_df, imputation.get_fillable_columns(numeric_df)
    )
    return medians_df.withColumnRenamed("measure", "column_name")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the numeric columns of the clean reports with approximate medians."""
    return imputation.fill_with_medians(_select_numeric_columns(spark, data_dir))


def impute_exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls with exact, deterministic medians and add a per-row ``filled_count``."""
    numeric_df = _select_numeric_columns(spark, data_dir)
    medians = imputation.compute_median_fill_values(
        numeric_df, imputation.get_fillable_columns(numeric_df), exact=True
    )
    return imputation.fill_nulls(
        numeric_df.withColumn("filled_count", imputation.filled_count(medians)), medians
    )


EXACT_MEDIAN_FILL_SQL = f"""
WITH {sql.CLEAN_CTE}, medians AS (SELECT {sql.expand_template(sql.lower_median("@") + " AS @", sql.NUMERIC_COLUMNS)} FROM clean)
SELECT id, {sql.expand_template("coalesce(clean.@::DOUBLE, (SELECT @ FROM medians)) AS @", sql.NUMERIC_COLUMNS)}, traffic_volume,
       {sql.expand_template("(clean.@ IS NULL AND (SELECT @ FROM medians) IS NOT NULL)::INT", sql.NUMERIC_COLUMNS, " + ")} AS filled_count
FROM clean"""


def impute_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather readings with the median for the same state and month, where available."""
    readings_df = clean_accidents(spark, data_dir).select(
        "id", "state", "month", *MEASURES
    )
    return imputation.fill_with_group_medians(readings_df, MEASURES, ["state", "month"])


_GROUP_FILL_TEMPLATE = f"""coalesce(@, {sql.lower_median("@")} OVER (PARTITION BY state, month),
                           {sql.lower_median("@")} OVER (PARTITION BY state), {sql.lower_median("@")} OVER ()) AS @"""
STATE_MONTH_FILL_SQL = f"WITH {sql.CLEAN_CTE} SELECT id, state, month, {sql.expand_template(_GROUP_FILL_TEMPLATE, sql.MEASURES)} FROM clean"


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and the effect of imputation on mean and standard deviation, per year and measure."""
    return imputation.compute_imputation_impact(
        clean_accidents(spark, data_dir), MEASURES
    )


IMPUTATION_IMPACT_SQL = f"""
WITH {sql.CLEAN_CTE},
filled AS (
    SELECT year, measure, value, {sql.lower_median("value")} OVER (PARTITION BY measure) AS fill_value,
           coalesce(value, fill_value) AS after
    FROM ({sql.readings()}))
SELECT year, measure, count(*) AS row_count, count(*) - count(value) AS null_count, fill_value,
       avg(value) FILTER (isfinite(value)) AS mean_before, stddev_pop(value) FILTER (isfinite(value)) AS stddev_before,
       avg(after) FILTER (isfinite(after)) AS mean_after, stddev_pop(after) FILTER (isfinite(after)) AS stddev_after
FROM filled GROUP BY ALL"""


def approx_running_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per year and measure, then estimate cumulative medians by year from the sketches alone."""
    sketch_store = YearlySketchStore(
        spark, f"{create_scratch_dir(spark, 'sketches')}/years"
    )
    sketch_store.add_years(clean_accidents(spark, data_dir))
    return sketch_store.running_medians()


def approx_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the weather readings for each state's accidents."""
    return estimate_quantiles_by_state(clean_accidents(spark, data_dir))


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's temperature, pressure and wind speed ranges, excluding faulty sensor readings."""
    return compute_clipped_ranges(clean_accidents(spark, data_dir), CLIPPED_MEASURES)
