"""DuckDB SQL fragments shared by the ``*_SQL`` constants.

They reimplement the business rules without importing the library, so they can validate it independently.
"""

MEASURES = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)
NUMERIC_COLUMNS = (
    "severity",
    *MEASURES,
    "start_lat",
    "start_lng",
    "distance_mi",
    "lanes_blocked",
)
LABELS = (
    "state",
    "city",
    "county",
    "weather_condition",
    "sunrise_sunset",
    "civil_twilight",
    "nautical_twilight",
)
REPORT = (
    "id",
    "severity",
    "start_time",
    "end_time",
    *LABELS[:4],
    *MEASURES,
    *LABELS[4:],
)

# Each entry is (metric name, grouping key, numeric sort key for calendar metrics, top-N limit).
_METRICS = (
    ("accidents_by_year", "year", "year", "NULL"),
    ("accidents_by_month", "month", "month", "NULL"),
    ("accidents_by_dayofweek", "dayofweek", "dayofweek", "NULL"),
    ("top_states", "state", "NULL", "10"),
    ("top_cities", "city", "NULL", "10"),
    ("top_weather", "weather_condition", "NULL", "15"),
    ("severity_distribution", "severity_category", "NULL", "NULL"),
    ("time_period_distribution", "time_period", "NULL", "NULL"),
)
METRIC_NAMES = tuple(metric[0] for metric in _METRICS)

SERIOUS_COUNT = "count(*) FILTER (severity IN (3, 4))"
TIME_PERIOD = """CASE WHEN hour BETWEEN 6 AND 11 THEN 'MORNING' WHEN hour BETWEEN 12 AND 17 THEN 'AFTERNOON'
                      WHEN hour BETWEEN 18 AND 21 THEN 'EVENING' ELSE 'NIGHT' END"""
SEVERITY_CATEGORY = """CASE severity WHEN 1 THEN 'LOW' WHEN 2 THEN 'MODERATE' WHEN 3 THEN 'HIGH'
                                     WHEN 4 THEN 'SEVERE' ELSE 'UNKNOWN' END"""


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def parse_timestamp(column: str) -> str:
    """Build SQL that parses a string as a UTC timestamp, yielding null unless it is a valid ISO date or datetime."""
    date_pattern = r"\d{4}-\d\d?-\d\d?"
    time_pattern = r"[ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d+)?)?"
    offset_pattern = r"(Z|[+-]\d\d(:?\d\d)?)"
    truncated_expr = rf"regexp_replace(trim({column}, ' '), '(\.\d{{6}})\d+', '\1')"
    return f"""CASE WHEN regexp_full_match({column}, ' *{date_pattern}({time_pattern})? *') THEN try_cast({truncated_expr} AS TIMESTAMP)
                    WHEN regexp_full_match({column}, ' *{date_pattern}{time_pattern}{offset_pattern} *')
                    THEN make_timestamp(epoch_us(try_cast({truncated_expr} AS TIMESTAMPTZ))) END"""


def normalize_label(column: str) -> str:
    """Build SQL that trims and uppercases a string. Expands sharp s to ``SS``, which DuckDB's ``upper`` does not."""
    return f"upper(replace(trim({column}, ' '), 'ß', 'SS'))"


def lower_median(column: str) -> str:
    """Build SQL for the lower median of a column, ignoring NaN values."""
    return f"quantile_disc(CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END, 0.5)"


def cleaned(table: str) -> str:
    """Build SQL that selects a table's valid rows, with normalized labels and derived features."""
    return f"""
    SELECT *, year(start_time)::INT AS year, month(start_time)::INT AS month, hour(start_time)::INT AS hour,
           dayofweek(start_time)::INT + 1 AS dayofweek,
           {TIME_PERIOD} AS time_period, {SEVERITY_CATEGORY} AS severity_category
    FROM (SELECT * REPLACE ({parse_timestamp("start_time")} AS start_time, {parse_timestamp("end_time")} AS end_time,
                            {expand_template(normalize_label("@") + " AS @", LABELS)})
          FROM {table})
    WHERE start_time IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND severity IS NOT NULL"""


def readings(columns: tuple[str, ...] = MEASURES) -> str:
    """Build SQL that unpivots the given columns of ``clean`` into ``measure`` and ``value``."""
    return expand_template(
        "SELECT *, '@' AS measure, @::DOUBLE AS value FROM clean",
        columns,
        " UNION ALL ",
    )


def ranked_metrics(by: str = "") -> str:
    """Build SQL that counts and ranks every metric's keys over ``clean``, adding ``position`` and ``is_listed``."""
    counts_sql = " UNION ALL ".join(
        f"""SELECT {by} '{name}' AS metric, {key}::VARCHAR AS metric_key, {sort_key}::INT AS number,
                   {limit}::INT AS cut, count(*) AS total_accidents FROM clean GROUP BY ALL"""
        for name, key, sort_key, limit in _METRICS
    )
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {by} metric ORDER BY metric_key IS NULL, number,
                                                                   total_accidents DESC, metric_key)::INT AS position,
           metric_key IS NOT NULL AND (cut IS NULL OR position <= cut) AS is_listed
    FROM ({counts_sql})"""


CLEAN_CTE = f"clean AS ({cleaned('accidents')})"
MESSAGES_CTE = """messages AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(reported_at)) AS reported_at) FROM accident_feed)"""
NEW_REPORTS_CTES = f"""{MESSAGES_CTE}, new_reports AS ({cleaned("messages WHERE change_type = 'new'")})"""
PUBLISHED_METRICS = f"SELECT metric, metric_key, total_accidents FROM ({ranked_metrics()}) WHERE is_listed"
