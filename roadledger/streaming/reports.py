"""Streaming jobs that maintain report tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadledger.operators.cleaning import normalize_labels
from roadledger.operators.feed import new_reports
from roadledger.operators.imputation import fill_nulls
from roadledger.schema import FEATURE_COLUMNS, REPORT_COLUMNS
from roadledger.sources.batch_tables import UpsertTable
from roadledger.sources.tables import read_parquet
from roadledger.streaming.runner import build_batch_writer, deduplicate_messages


def enriched_reports(
    messages: DataFrame, folder: str, medians: Mapping[str, float | None]
) -> DataStreamWriter:
    """Enrich each clean new report, impute nulls with ``medians`` and append it to a table exactly once."""
    reports = fill_nulls(new_reports(messages), {"severity": None, **medians})
    output_df = deduplicate_messages(
        reports.select("feed_id", *REPORT_COLUMNS, *FEATURE_COLUMNS)
    )
    return output_df.writeStream.format("parquet").options(
        path=f"{folder}/reports", checkpointLocation=f"{folder}/progress"
    )


def read_enriched_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched reports from all committed batches, each with its ``feed_id``."""
    return read_parquet(spark, f"{folder}/reports")


def _get_latest_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/latest", ["id"])


def latest_reports(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Track each report's latest message, message count and highest valid severity, regardless of arrival order."""
    normalized_df = normalize_labels(messages).selectExpr(
        "id",
        "feed_id",
        "reported_at",
        "severity",
        "state",
        "city",
        "change_type = 'withdraw' AS is_withdrawn",
    )
    reports = (
        deduplicate_messages(normalized_df)
        .groupBy("id")
        .agg(
            F.expr(
                "max(struct(reported_at, feed_id, severity, state, city, is_withdrawn)) AS last"
            ),
            F.expr("count(*) AS message_count"),
            F.expr(
                "max(CASE WHEN severity BETWEEN 1 AND 4 THEN severity END) AS max_severity"
            ),
        )
    )
    output_df = reports.select(
        "id",
        *[f"last.{name}" for name in normalized_df.columns[1:]],
        "message_count",
        "max_severity",
    )
    return build_batch_writer(
        output_df,
        folder,
        "update",
        _get_latest_table(messages.sparkSession, folder).upsert,
    )


def read_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row for each id, including withdrawn reports."""
    return _get_latest_table(spark, folder).read()
