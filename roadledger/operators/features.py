"""Columns derived from a report's start time and severity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.labels import severity_category, time_period


def add_calendar_features(df: DataFrame, time_column: str = "start_time") -> DataFrame:
    """Add ``year``, ``month``, ``hour`` and ``dayofweek`` (1 is Sunday) from a timestamp column."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "hour": F.hour,
        "dayofweek": F.dayofweek,
    }
    return df.withColumns(
        {name: extract(time_column) for name, extract in extractors.items()}
    )


def add_features(reports: DataFrame) -> DataFrame:
    """Add the calendar features, ``time_period`` and ``severity_category``."""
    labels = {"time_period": time_period(), "severity_category": severity_category()}
    return add_calendar_features(reports).withColumns(labels)
