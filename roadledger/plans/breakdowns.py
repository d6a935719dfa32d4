"""Accident count breakdowns by location, time, weather and severity."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators import breakdowns, estimates, measures
from roadledger.plans import sql
from roadledger.plans.inputs import clean_accidents, raw_accidents


def metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by year, state, severity and time of day, including all cube subtotals."""
    return breakdowns.metric_cube(clean_accidents(spark, data_dir))


METRIC_CUBE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT year, state, severity_category, time_period, count(*) AS total_accidents
FROM clean GROUP BY CUBE (year, state, severity_category, time_period) HAVING count(*) > 0"""


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accident counts at city, county, state and national level."""
    return breakdowns.place_rollup(clean_accidents(spark, data_dir))


PLACE_ROLLUP_SQL = f"""
WITH {sql.CLEAN_CTE},
places AS (
    SELECT (3 - bit_count(grouping(state, county, city)))::INT AS depth, state, county, city,
           count(*) AS total_accidents, {sql.SERIOUS_COUNT} AS serious_count
    FROM clean GROUP BY ROLLUP (state, county, city) HAVING count(*) > 0)
SELECT *, total_accidents / sum(total_accidents) OVER (
    PARTITION BY depth, CASE WHEN depth > 1 THEN state END, CASE WHEN depth > 2 THEN county END) AS share_of_parent
FROM places"""


def top_streets_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten streets in each city by accident count."""
    return breakdowns.top_streets_per_city(clean_accidents(spark, data_dir))


TOP_STREETS_PER_CITY_SQL = f"""
WITH {sql.CLEAN_CTE},
streets AS (
    SELECT state, city, {sql.normalize_label("street")} AS street, count(*) AS total_accidents,
           (sum(count(*)) OVER (PARTITION BY state, city))::BIGINT AS city_accidents
    FROM clean GROUP BY 1, 2, 3)
SELECT state, city, street,
       row_number() OVER (PARTITION BY state, city ORDER BY total_accidents DESC, street)::INT AS position,
       total_accidents, city_accidents
FROM streets WHERE street <> '' QUALIFY position <= 10"""


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by day of week and hour, including combinations with no accidents."""
    return breakdowns.weekday_hour_matrix(clean_accidents(spark, data_dir))


WEEKDAY_HOUR_MATRIX_SQL = f"""
WITH {sql.CLEAN_CTE},
week AS (SELECT dayofweek::INT AS dayofweek, unnest(range(24))::INT AS hour FROM range(1, 8) AS days (dayofweek))
SELECT dayofweek, hour, {sql.TIME_PERIOD} AS time_period, count(severity) AS total_accidents,
       {sql.SERIOUS_COUNT} AS serious_count,
       total_accidents / nullif(sum(total_accidents) OVER (PARTITION BY dayofweek), 0) AS share_of_day
FROM week LEFT JOIN clean USING (dayofweek, hour) GROUP BY dayofweek, hour"""


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate severity by weather condition, with the lift in the share of serious accidents."""
    return breakdowns.severity_by_weather(clean_accidents(spark, data_dir))


SEVERITY_BY_WEATHER_SQL = f"""
WITH {sql.CLEAN_CTE}, known AS (SELECT * FROM clean WHERE weather_condition IS NOT NULL)
SELECT weather_condition, count(*) AS total_accidents,
       count(*) FILTER (severity = 1) AS low, count(*) FILTER (severity = 2) AS moderate,
       count(*) FILTER (severity = 3) AS high, count(*) FILTER (severity = 4) AS severe,
       count(*) FILTER (severity NOT BETWEEN 1 AND 4) AS unknown_severity,
       (high + severe) / total_accidents AS serious_share,
       serious_share / (SELECT nullif({sql.SERIOUS_COUNT}, 0) / count(*) FROM known) AS lift
FROM known GROUP BY weather_condition"""


def severity_by_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity distribution by time of day and light condition."""
    return breakdowns.severity_by_daylight(clean_accidents(spark, data_dir))


SEVERITY_BY_DAYLIGHT_SQL = f"""
WITH {sql.CLEAN_CTE},
lit AS (
    SELECT *, [sunrise_sunset, civil_twilight, nautical_twilight] AS limits,
           CASE WHEN len([x FOR x IN limits IF x IN ('DAY', 'NIGHT')]) < 3 THEN 'UNKNOWN'
                ELSE coalesce(['DAY', 'CIVIL', 'NAUTICAL'][list_position(limits, 'DAY')], 'DARK') END AS light
    FROM clean)
SELECT time_period, light, severity_category, count(*) AS total_accidents,
       total_accidents / sum(total_accidents) OVER (PARTITION BY time_period, light) AS share
FROM lit GROUP BY 1, 2, 3"""


def serious_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of location, weather, time and road conditions, with their serious-accident lift."""
    return breakdowns.frequent_condition_sets(clean_accidents(spark, data_dir))


SERIOUS_CONDITION_SETS_SQL = f"""
WITH {sql.CLEAN_CTE},
baskets AS (
    SELECT severity, [item FOR item IN ['state=' || nullif(state, ''), 'weather=' || nullif(weather_condition, ''),
                                        'period=' || time_period, 'light=' || nullif(sunrise_sunset, ''),
                                        'junction=' || junction] IF item IS NOT NULL] AS items
    FROM clean),
subsets AS (
    SELECT severity, [items[i + 1] FOR i IN range(5) IF (mask >> i) & 1 = 1] AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM baskets))
SELECT array_to_string(chosen, '|') AS conditions, len(chosen)::INT AS item_count, count(*) AS total_accidents,
       {sql.SERIOUS_COUNT} AS serious_count,
       serious_count / total_accidents / (SELECT nullif({sql.SERIOUS_COUNT}, 0) / count(*) FROM clean) AS lift
FROM subsets GROUP BY chosen HAVING count(*) * 200 >= (SELECT count(*) FROM clean)"""


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each weather measure."""
    return measures.compute_measure_histograms(clean_accidents(spark, data_dir))


MEASURE_HISTOGRAMS_SQL = f"""
WITH {sql.CLEAN_CTE},
widths (measure, width) AS (VALUES ('temperature_f', 10::DOUBLE), ('humidity_pct', 10), ('pressure_in', 0.5),
                                   ('visibility_mi', 1), ('wind_speed_mph', 5), ('precipitation_in', 0.125))
SELECT measure, try_cast(floor(value / width) AS BIGINT) AS band, band * width AS band_start,
       count(*) AS total_accidents, {sql.SERIOUS_COUNT} AS serious_count
FROM ({sql.readings()}) JOIN widths USING (measure) WHERE isfinite(value) AND abs(value) <= 1e15
GROUP BY measure, band, width"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among severity and the weather measures."""
    return measures.compute_measure_correlations(clean_accidents(spark, data_dir))


_VARIABLES = sorted(("severity", *sql.MEASURES))
MEASURE_CORRELATIONS_SQL = f"""
WITH {sql.CLEAN_CTE},
usable AS (
    SELECT CASE WHEN severity BETWEEN 1 AND 4 THEN severity END AS severity,
           {sql.expand_template("CASE WHEN isfinite(@) THEN @ END AS @", sql.MEASURES)}
    FROM clean)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count({a} + {b}) AS pair_count,
               nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation FROM usable"""
    for a in _VARIABLES
    for b in _VARIABLES
    if a < b
)


def approx_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct report and street counts by state and year, including totals."""
    return estimates.estimate_distinct_reports_and_streets(
        clean_accidents(spark, data_dir)
    )


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets that account for at least 0.1% of all accidents."""
    return estimates.find_frequent_streets(clean_accidents(spark, data_dir))


def sampled_metric_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five full metric distributions from a 10% random sample of reports."""
    return estimates.preview_metrics(raw_accidents(spark, data_dir))
