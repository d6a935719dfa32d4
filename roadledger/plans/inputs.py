"""Shared input readers for the named queries.

Named queries are entry points, so each reader sets the session time zone to UTC, which all report timestamps use.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.cleaning import clean_reports
from roadledger.session import use_utc
from roadledger.sources.csv_archive import Archive, read_archive
from roadledger.sources.tables import read_table


def raw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot of accident reports."""
    use_utc(spark)
    return read_table(spark, data_dir, "accidents")


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned snapshot with derived features and no imputation."""
    return clean_reports(raw_accidents(spark, data_dir))


def accident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed messages sent after the snapshot."""
    use_utc(spark)
    return read_table(spark, data_dir, "accident_feed")


def archived_deliveries(spark: SparkSession, data_dir: str) -> Archive:
    """Read the file and line tables of archived CSV deliveries."""
    use_utc(spark)
    return read_archive(spark, data_dir)
