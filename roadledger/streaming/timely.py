"""Streaming jobs for on-time reports: those sent within a day of the accident.

Each micro-batch appends only its own partial aggregates, which are combined on read or during compaction. No
state is kept in memory, and a message is counted no matter how far out of order it is delivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadledger.functions.aggregates import serious_count, sum_columns, total_accidents
from roadledger.operators.episodes import build_partial_episodes, merge_episodes
from roadledger.operators.feed import MESSAGE_ORDER, is_late, new_reports
from roadledger.operators.layout import cluster_by_day
from roadledger.schema import REPORT_COLUMNS
from roadledger.sources.batch_tables import AppendOnlyTable
from roadledger.streaming.runner import build_deduplicating_writer


def _sum_hourly_counts(additions: DataFrame) -> DataFrame:
    return additions.groupBy("state", "window_start").agg(
        *sum_columns("total_accidents", "serious_count")
    )


def _get_count_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{folder}/counts", _sum_hourly_counts)


def _get_late_report_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{folder}/late", lambda reports: cluster_by_day(reports, "reported_at")
    )


def hourly_counts(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Count on-time reports per state and start hour, and write late reports to ``<folder>/late``."""
    count_table = _get_count_table(messages.sparkSession, folder)
    late_table = _get_late_report_table(messages.sparkSession, folder)
    hour = F.expr("date_trunc('hour', start_time) AS window_start")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.write(batch_df.filter(is_late()), batch_id)
        count_table.write(
            batch_df.filter(~is_late())
            .groupBy("state", hour)
            .agg(total_accidents(), serious_count()),
            batch_id,
        )

    return build_deduplicating_writer(
        new_reports(messages).select(*MESSAGE_ORDER, *REPORT_COLUMNS),
        folder,
        write_batch,
    )


def read_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``state, window_start, total_accidents, serious_count``, summed over all batches."""
    return _sum_hourly_counts(_get_count_table(spark, folder).read())


def read_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean new reports that were excluded from the hourly counts for being late."""
    return (
        _get_late_report_table(spark, folder)
        .read()
        .select(*MESSAGE_ORDER, *REPORT_COLUMNS)
    )


def _get_episode_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{folder}/episodes", merge_episodes)


def city_episodes(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Sessionize each city's on-time reports into episodes, which later reports may extend or merge.

    Spark's session windows would need a watermark on the start time. Open episodes would not be emitted, and a
    single mistyped start time far in the future would advance the watermark and drop all subsequent reports.
    """
    episode_table = _get_episode_table(messages.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        episode_table.write(merge_episodes(build_partial_episodes(batch_df)), batch_id)

    reports = (
        new_reports(messages)
        .filter(~is_late())
        .select(*MESSAGE_ORDER, "state", "city", "start_time", "severity")
    )
    return build_deduplicating_writer(reports, folder, write_batch)


def read_city_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return episodes with at least two accidents, including those that are still open."""
    return merge_episodes(_get_episode_table(spark, folder).read()).filter(
        "total_accidents >= 2"
    )
