"""Cleaned reports partitioned by the month of their start time."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadledger.operators.feed import get_distinct_new_reports
from roadledger.operators.layout import cluster_by_keys
from roadledger.schema import CLEAN_REPORT_SCHEMA
from roadledger.scratch import checkpoint_df, prepare_lookup_table
from roadledger.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    read_parquet,
    require_success_marker,
)

_SCHEMA = f"{CLEAN_REPORT_SCHEMA}, feed_id bigint, month_start date"


class MonthlyTable:
    """A table of cleaned reports partitioned by ``month_start``.

    Each row records the ``feed_id`` of its source message, which is null for rows from the initial load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, reports_df: DataFrame) -> None:
        """Create the table from a snapshot of cleaned reports. Fails if the table exists."""
        self._write(reports_df.drop("feed_id"), "errorifexists")

    def read(self) -> DataFrame:
        """Read all stored reports. Filter on ``month_start`` for partition pruning."""
        return read_parquet(self.spark, self.path, _SCHEMA)

    def backfill(self, messages_df: DataFrame) -> None:
        """Append cleaned new reports from the feed, however late they arrive, skipping IDs in the initial snapshot.

        The load is append-only and idempotent. Messages already in the table are skipped, so it is safe
        to rerun after either a partial failure or a successful run.
        """
        require_success_marker(self.spark, self.path)
        incoming_df = checkpoint_df(get_distinct_new_reports(messages_df))
        # The stored table is large, so filter it to the incoming IDs before any shuffle.
        matched_df = self.read().join(
            prepare_lookup_table(incoming_df.select("id").distinct()), "id", "left_semi"
        )
        existing_df = checkpoint_df(matched_df.select("id", "feed_id").distinct())
        new_df = incoming_df.join(
            existing_df.filter("feed_id IS NULL"), "id", "left_anti"
        ).join(existing_df, "feed_id", "left_anti")
        self._write(new_df, "append")

    def _write(self, reports_df: DataFrame, mode: str) -> None:
        df = reports_df.withColumn("month_start", F.trunc("start_time", "month")).to(
            StructType.fromDDL(_SCHEMA)
        )
        writer = (
            cluster_by_keys(df, ["month_start"])
            .write.partitionBy("month_start")
            .options(**SUCCESS_MARKER_OPTIONS)
        )
        # With the default attempt ID, the job commit would also pick up task output left by a killed load.
        writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        ).parquet(self.path, mode=mode)
