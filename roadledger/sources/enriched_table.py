"""Persist enriched reports so downstream jobs do not need to repeat the cleaning."""

from pyspark.sql import DataFrame

from roadledger.operators.layout import cluster_by_keys
from roadledger.sources.tables import read_parquet

ENRICHED_TABLE = "enriched_reports"


def publish_enriched(reports_df: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``enriched_reports.parquet`` in a folder of tables, and return it as stored.

    There is a folder per year. Within it the rows of a state lie together in time order, so Parquet's
    statistics skip the other states. States get no folders of their own: every misspelt state would add
    tiny files, and Spark reads an empty folder name back as null.
    """
    path = f"{data_dir}/{ENRICHED_TABLE}.parquet"
    writer = cluster_by_keys(
        reports_df, ["year", "state"], then_by=["start_time"]
    ).write.partitionBy("year")
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return read_parquet(reports_df.sparkSession, path, reports_df.schema)
