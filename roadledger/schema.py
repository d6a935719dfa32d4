"""Column names and schemas for accident reports."""

from typing import NamedTuple


class ReportField(NamedTuple):
    """A report field's column name, CSV header name and declared data type."""

    name: str
    header: str
    type: str


REPORT_FIELDS = (
    ReportField("id", "ID", "string"),
    ReportField("severity", "Severity", "int"),
    ReportField("start_time", "Start_Time", "string"),
    ReportField("end_time", "End_Time", "string"),
    ReportField("state", "State", "string"),
    ReportField("city", "City", "string"),
    ReportField("county", "County", "string"),
    ReportField("weather_condition", "Weather_Condition", "string"),
    ReportField("temperature_f", "Temperature(F)", "double"),
    ReportField("humidity_pct", "Humidity(%)", "double"),
    ReportField("pressure_in", "Pressure(in)", "double"),
    ReportField("visibility_mi", "Visibility(mi)", "double"),
    ReportField("wind_speed_mph", "Wind_Speed(mph)", "double"),
    ReportField("precipitation_in", "Precipitation(in)", "double"),
    ReportField("sunrise_sunset", "Sunrise_Sunset", "string"),
    ReportField("civil_twilight", "Civil_Twilight", "string"),
    ReportField("nautical_twilight", "Nautical_Twilight", "string"),
)

REPORT_COLUMNS = tuple(field.name for field in REPORT_FIELDS)
COLUMN_TO_HEADER = {field.name: field.header for field in REPORT_FIELDS}

TIME_COLUMNS = ("start_time", "end_time")
MEASURES = tuple(field.name for field in REPORT_FIELDS if field.type == "double")
DAYLIGHT_COLUMNS = ("sunrise_sunset", "civil_twilight", "nautical_twilight")
LABEL_COLUMNS = ("state", "city", "county", "weather_condition", *DAYLIGHT_COLUMNS)
FEATURE_COLUMNS = (
    "year",
    "month",
    "hour",
    "dayofweek",
    "time_period",
    "severity_category",
)

REPORT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in REPORT_FIELDS)
# Change feed message schema. change_type is 'new', 'correct' or 'withdraw'.
MESSAGE_SCHEMA = (
    f"feed_id bigint, reported_at timestamp, change_type string, {REPORT_SCHEMA}"
)
# Report schema after cleaning, which parses start_time and end_time as timestamps.
CLEAN_REPORT_SCHEMA = ", ".join(
    f"{field.name} {'timestamp' if field.name in TIME_COLUMNS else field.type}"
    for field in REPORT_FIELDS
)

# Reports with a null in any of these columns are dropped.
NON_NULL_COLUMNS = ("severity", "start_time", "state", "city")
# Input columns required for cleaning and for computing all metrics, respectively.
CLEANING_INPUTS = ("severity", "start_time", "end_time", "state", "city")
METRIC_INPUTS = (*CLEANING_INPUTS, "weather_condition")
