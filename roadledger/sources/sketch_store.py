"""Yearly quantile sketches, used to compute imputation medians without rescanning the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.estimates import running_medians
from roadledger.operators.quantiles import build_quantile_sketches
from roadledger.schema import MEASURES
from roadledger.sources.files import Files
from roadledger.sources.tables import read_parquet

_SCHEMA = "measure string, sketch binary, year int"


class YearlySketchStore:
    """Quantile sketches partitioned by year, with one sketch of a few kilobytes per measure."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add_years(self, reports: DataFrame, columns: Sequence[str] = MEASURES) -> None:
        """Write sketches for one or more complete years of clean reports, overwriting only those partitions."""
        writer = build_quantile_sketches(reports, columns, ["year"]).write.partitionBy(
            "year"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def years(self) -> list[int]:
        """Return the stored years in ascending order."""
        partitions = Files(self.spark).matching(self.path, "year=*")
        return sorted(
            int(partition.name.removeprefix("year=")) for partition in partitions
        )

    def running_medians(self) -> DataFrame:
        """Return ``year, measure, value_count, median_value``, cumulative through each stored year."""
        return running_medians(
            read_parquet(self.spark, self.path, _SCHEMA), self.years()
        )
