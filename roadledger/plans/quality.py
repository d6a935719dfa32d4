"""Data quality queries that audit the snapshot and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators import audits, repairs, spelling, trends
from roadledger.plans import sql
from roadledger.plans.inputs import clean_accidents, raw_accidents
from roadledger.schema import DAYLIGHT_COLUMNS, NON_NULL_COLUMNS
from roadledger.scratch import create_scratch_dir
from roadledger.sources.quarantine import quarantine_reports
from roadledger.sources.tables import read_table

CATEGORICAL_COLUMNS = (
    "state",
    "weather_condition",
    *DAYLIGHT_COLUMNS,
    "time_period",
    "severity_category",
)

_HAS_START_TIME = f"{sql.parse_timestamp('start_time')} IS NOT NULL"


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required and numeric columns before cleaning, after cleaning and after imputation."""
    return audits.null_audit(raw_accidents(spark, data_dir))


NULL_AUDIT_SQL = f"WITH {sql.CLEAN_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, (SELECT count(*) - count({name}) FROM accidents) AS raw_nulls,
               count(*) - count({name}) AS clean_nulls,
               count(*) FILTER ({f"isnan({name})" if name in sql.NUMERIC_COLUMNS else "false"}) AS clean_nans,
               CASE WHEN count({name}) = clean_nans THEN clean_nulls ELSE 0 END AS filled_nulls
        FROM clean"""
    for name in ("start_time", "state", "city", *sql.NUMERIC_COLUMNS)
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped and retained by each required-field rule."""
    return audits.cleaning_funnel(raw_accidents(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH outcomes AS (
    SELECT [{_HAS_START_TIME}, state IS NOT NULL AND city IS NOT NULL, severity IS NOT NULL,
            weather_condition IS NOT NULL] AS passes, coalesce(list_position(passes, false), 5) AS stops_at
    FROM accidents)
SELECT step, rule,
       (SELECT count(*) FROM outcomes WHERE stops_at >= step) AS rows_in,
       (SELECT count(*) FROM outcomes WHERE stops_at = step) AS rows_dropped,
       (SELECT count(*) FROM outcomes WHERE stops_at > step) AS rows_out,
       (SELECT count(*) FROM outcomes WHERE NOT passes[step]) AS rows_failing
FROM (VALUES (1, 'start_time'), (2, 'location'), (3, 'severity'), (4, 'weather')) AS rules (step, rule)"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the reports dropped by cleaning and return their required fields and rejection reasons."""
    rejected_df = audits.rejected_reports(raw_accidents(spark, data_dir))
    quarantined_df = quarantine_reports(
        rejected_df, f"{create_scratch_dir(spark, 'quarantine')}/reports"
    )
    return quarantined_df.select("id", *NON_NULL_COLUMNS, "reasons")


REJECTED_ROWS_SQL = f"""
SELECT id, severity, start_time, state, city,
       concat_ws(',', CASE WHEN start_time IS NULL THEN 'null_start_time'
                           WHEN NOT ({_HAS_START_TIME}) THEN 'bad_start_time' END,
                 {sql.expand_template("CASE WHEN @ IS NULL THEN 'null_@' END", ("state", "city", "severity"))}) AS reasons
FROM accidents WHERE reasons <> ''"""


def rejected_row_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest start times and locations for rejected reports, and flag those that would then pass cleaning."""
    return repairs.suggest_repairs(raw_accidents(spark, data_dir))


_CELL_EXPR = """CASE WHEN abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
                THEN [floor(100 * start_lat), floor(100 * start_lng)] END"""
REPAIRED_ROWS_SQL = rf"""
WITH {sql.CLEAN_CTE},
places AS (SELECT {_CELL_EXPR} AS cell, state AS usual_state, city AS usual_city, count(*) AS n FROM clean GROUP BY ALL),
usual AS (FROM places QUALIFY row_number() OVER (PARTITION BY cell ORDER BY n DESC, usual_state, usual_city) = 1),
rejected AS (
    SELECT id, severity, regexp_replace(start_time, '^(\d\d?)/(\d\d?)/(\d{{4}})', '\3-\1-\2') AS reordered,
           {sql.normalize_label("state")} AS state, {sql.normalize_label("city")} AS city, {_CELL_EXPR} AS cell
    FROM accidents WHERE NOT ({_HAS_START_TIME} AND severity IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL)),
repaired AS (
    SELECT id, severity, {sql.parse_timestamp("reordered")} AS start_time,
           coalesce(state, CASE WHEN city IS NULL OR city = usual_city THEN usual_state END) AS state,
           coalesce(city, CASE WHEN state IS NULL OR state = usual_state THEN usual_city END) AS city
    FROM rejected LEFT JOIN usual USING (cell))
SELECT *, {sql.expand_template("@ IS NOT NULL", ("severity", "start_time", "state", "city"), " AND ")} AS is_repaired
FROM repaired"""


def strict_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each malformed timestamp with the number of rows that would fail a run in strict mode."""
    return audits.malformed_times(raw_accidents(spark, data_dir))


MALFORMED_TIMES_SQL = f"""
SELECT column_name, raw_value, count(*) AS row_count, count(*) FILTER (blocks) AS blocking_rows, min(id) AS first_id
FROM (SELECT id, 'start_time' AS column_name, start_time AS raw_value, true AS blocks FROM accidents
      UNION ALL
      SELECT id, 'end_time', end_time,
             {_HAS_START_TIME} AND severity IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL FROM accidents)
WHERE raw_value IS NOT NULL AND {sql.parse_timestamp("raw_value")} IS NULL GROUP BY ALL"""


def domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned categorical columns against their allowed values."""
    allowed_values_df = read_table(spark, data_dir, "allowed_values")
    return audits.domain_audit(
        clean_accidents(spark, data_dir), CATEGORICAL_COLUMNS, allowed_values_df
    )


DOMAIN_AUDIT_SQL = f"""
WITH {sql.CLEAN_CTE},
found AS ({sql.expand_template("SELECT '@' AS column_name, @ AS value FROM clean", CATEGORICAL_COLUMNS, " UNION ALL ")})
SELECT column_name, value, count(*) AS row_count,
       EXISTS (FROM allowed_values WHERE column_name = found.column_name AND allowed_value = value) AS is_valid
FROM found WHERE value IS NOT NULL GROUP BY column_name, value"""


def text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each label is uppercase with no surrounding whitespace, before and after cleaning."""
    return audits.text_audit(raw_accidents(spark, data_dir))


TEXT_AUDIT_SQL = rf"""
WITH {sql.CLEAN_CTE},
found (stage, column_name, value) AS (
    {sql.expand_template("SELECT 'raw', '@', @ FROM accidents", sql.LABELS, " UNION ALL ")}
    UNION ALL {sql.expand_template("SELECT 'clean', '@', @ FROM clean", sql.LABELS, " UNION ALL ")})
SELECT *, count(*) AS row_count,
       value = upper(value) AND NOT regexp_matches(value, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$') AS is_valid
FROM found WHERE value <> '' GROUP BY ALL"""


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, distinguishing exact duplicates from conflicting versions."""
    return audits.duplicate_ids(raw_accidents(spark, data_dir))


_COMPARED_COLUMNS = (
    *sql.REPORT[1:],
    *sql.NUMERIC_COLUMNS[-4:],
    "traffic_volume",
    "junction",
    "street",
    "zipcode",
    "description",
)
DUPLICATE_IDS_SQL = f"""
SELECT id, count(*) AS row_count, count(DISTINCT accidents) AS version_count,
       concat_ws(',', {sql.expand_template("CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END", _COMPARED_COLUMNS)}) AS differing_columns
FROM accidents GROUP BY id HAVING count(*) > 1"""


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate IDs inflate each published count."""
    return audits.duplicate_impact(clean_accidents(spark, data_dir))


DUPLICATE_IMPACT_SQL = f"""
WITH {sql.CLEAN_CTE},
earliest AS (
    FROM clean QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY start_time, state, city, weather_condition NULLS FIRST, severity) = 1),
once AS (
    WITH clean AS (FROM earliest) SELECT metric, metric_key, total_accidents AS n FROM ({sql.ranked_metrics()}))
SELECT metric, metric_key, total_accidents, coalesce(n, 0) AS distinct_accidents, position,
       1 - distinct_accidents / total_accidents AS repeat_share
FROM ({sql.ranked_metrics()}) LEFT JOIN once USING (metric, metric_key) WHERE is_listed"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of seven or more days in which a state has no reports."""
    return trends.find_reporting_gaps(clean_accidents(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH {sql.CLEAN_CTE}, days AS (SELECT DISTINCT state, start_time::DATE AS day FROM clean)
SELECT state, day + 1 AS first_day, lead(day) OVER (PARTITION BY state ORDER BY day) - 1 AS last_day,
       (last_day - first_day + 1)::INT AS gap_days
FROM days QUALIFY gap_days >= 7"""


def weather_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather label distribution year over year to detect renamed labels."""
    return trends.compute_weather_label_drift(clean_accidents(spark, data_dir))


WEATHER_LABEL_DRIFT_SQL = f"""
WITH {sql.CLEAN_CTE},
mix AS (
    SELECT year, weather_condition, count(*) AS n, n / sum(n) OVER (PARTITION BY year) AS part
    FROM clean WHERE weather_condition IS NOT NULL GROUP BY year, weather_condition),
compared AS (
    SELECT year, weather_condition, coalesce(mix.n, 0) AS total_accidents, coalesce(earlier.n, 0) AS previous_count,
           coalesce(mix.part, 0) AS share, coalesce(earlier.part, 0) AS previous_share
    FROM mix FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM mix) AS earlier USING (year, weather_condition))
SELECT *, sum(abs(share - previous_share)) OVER (PARTITION BY year) / 2 AS year_distance
FROM compared WHERE year IN (SELECT year FROM mix) AND year - 1 IN (SELECT year FROM mix)"""


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare city spellings that uppercasing and trimming do not resolve."""
    return spelling.find_city_spelling_variants(clean_accidents(spark, data_dir))


# DuckDB's levenshtein counts bytes, so it only prefilters pairs; each position is then checked for a single edit.
CITY_SPELLING_VARIANTS_SQL = f"""
WITH {sql.CLEAN_CTE}, cities AS (SELECT state, city, count(*) AS n FROM clean WHERE city <> '' GROUP BY ALL)
SELECT state, rare.city, rare.n AS total_accidents, usual.city AS suggested_city, usual.n AS suggested_accidents
FROM cities AS rare JOIN cities AS usual USING (state)
WHERE usual.n >= 10 * rare.n AND CASE WHEN levenshtein(rare.city, usual.city) <= 4 THEN list_bool_or([
    left(rare.city, i) = left(usual.city, i)
    AND (substr(rare.city, i + 2) IN (substr(usual.city, i + 1), substr(usual.city, i + 2))
         OR substr(rare.city, i + 1) = substr(usual.city, i + 2))
    FOR i IN range(length(rare.city) + 1)]) END
QUALIFY row_number() OVER (PARTITION BY state, rare.city ORDER BY usual.n DESC, usual.city) = 1"""
