"""Time series queries for accident rankings, trends, spikes and durations."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators import durations, trends
from roadledger.plans import sql
from roadledger.plans.inputs import clean_accidents


def state_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 10 states by accident count, with their previous-year rank."""
    return trends.rank_states_by_year(clean_accidents(spark, data_dir))


STATE_RANK_BY_YEAR_SQL = f"""
WITH {sql.CLEAN_CTE},
ranked AS (
    SELECT year, state, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, state)::INT AS position,
           count(*) AS total_accidents, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM clean GROUP BY year, state)
SELECT ranked.*, earlier.position AS previous_position, coalesce(earlier.total_accidents, 0) AS previous_count
FROM ranked LEFT JOIN ranked AS earlier ON earlier.state = ranked.state AND earlier.year = ranked.year - 1
WHERE ranked.position <= 10"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled monthly series per state, with year-over-year growth and a rolling 12-month total."""
    return trends.compute_monthly_trend(clean_accidents(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH {sql.CLEAN_CTE},
counts AS (SELECT state, date_trunc('month', start_time)::DATE AS month_start, count(*) AS n FROM clean GROUP BY ALL),
grid AS (
    SELECT state, unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                          FROM counts))::DATE AS month_start
    FROM (SELECT DISTINCT state FROM counts)),
series AS (
    SELECT state, month_start, coalesce(n, 0) AS total_accidents FROM grid LEFT JOIN counts USING (state, month_start))
SELECT *, lag(total_accidents, 12) OVER (PARTITION BY state ORDER BY month_start) AS year_ago_accidents,
       (total_accidents - year_ago_accidents) / nullif(year_ago_accidents, 0) AS growth,
       CASE WHEN count(*) OVER twelve = 12 THEN sum(total_accidents) OVER twelve END::BIGINT AS rolling_12
FROM series WINDOW twelve AS (PARTITION BY state ORDER BY month_start ROWS 11 PRECEDING)"""


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a state's accident count far exceeds its average over the previous 28 days."""
    return trends.detect_daily_spikes(clean_accidents(spark, data_dir))


DAILY_SPIKES_SQL = f"""
WITH {sql.CLEAN_CTE},
skies AS (SELECT state, start_time::DATE AS day, weather_condition, count(*) AS n FROM clean GROUP BY ALL),
days AS (
    SELECT state, day, sum(n)::BIGINT AS total_accidents,
           first(weather_condition ORDER BY weather_condition IS NULL, n DESC, weather_condition) AS main_weather,
           coalesce(sum(sum(n)) OVER four_weeks, 0) AS earlier
    FROM skies GROUP BY state, day
    WINDOW four_weeks AS (PARTITION BY state ORDER BY day
                          RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT state, day, total_accidents, earlier / 28 AS baseline, main_weather FROM days
WHERE total_accidents >= 5 AND total_accidents * 28 > 3 * earlier AND day >= (SELECT min(day) + 28 FROM days)"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident duration percentiles by state and severity."""
    return durations.compute_duration_percentiles(clean_accidents(spark, data_dir))


DURATION_PERCENTILES_SQL = f"""
WITH {sql.CLEAN_CTE},
timed AS (
    SELECT *, CASE WHEN end_time >= start_time
                   THEN (epoch_us(end_time) - epoch_us(start_time)) // 1000000 END AS seconds
    FROM clean)
SELECT state, severity_category, count(*) AS total_accidents, count(seconds) AS timed_accidents,
       {sql.expand_template("list(seconds ORDER BY seconds)[(@ * count(seconds) + 99) // 100] AS p@_seconds", ("50", "90", "99"))},
       avg(seconds) AS mean_seconds
FROM timed GROUP BY state, severity_category"""


def peak_open_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open accidents per city, for sizing response crews."""
    return durations.compute_peak_open_accidents(clean_accidents(spark, data_dir))


PEAK_OPEN_ACCIDENTS_SQL = f"""
WITH {sql.CLEAN_CTE},
changes AS (
    SELECT state, city, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS step
    FROM clean WHERE end_time > start_time),
levels AS (SELECT *, sum(step) OVER (PARTITION BY state, city ORDER BY instant) AS level FROM changes)
SELECT state, city, count(*) // 2 AS timed_accidents, max(level)::BIGINT AS peak_open,
       first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels GROUP BY ALL"""
