"""Streaming aggregations for monitoring that handle arbitrarily late and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadledger.functions.aggregates import total_accidents
from roadledger.functions.surges import MIN_SURGE_ACCIDENTS, is_surge
from roadledger.operators.cleaning import all_not_null, parse_times
from roadledger.operators.feed import is_late, new_reports
from roadledger.operators.layout import cached
from roadledger.operators.metrics import METRICS, count_metrics
from roadledger.operators.trends import compute_daily_counts
from roadledger.schema import NON_NULL_COLUMNS
from roadledger.scratch import checkpoint_with_metrics, prepare_lookup_table
from roadledger.sources.batch_tables import UpsertTable
from roadledger.sources.metric_store import read_metrics, publish_metrics_staged
from roadledger.streaming.runner import build_batch_writer, deduplicate_messages

BASELINE_DAYS = 365


def live_metrics(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Publish the eight metrics over all new reports so far to ``<folder>/metrics`` after every micro-batch.

    Readers see the previous batch's datasets until the new ones are fully written.
    """

    def publish_batch(counts: DataFrame, batch_id: int) -> None:
        with cached(counts):
            counts.count()
            publish_metrics_staged(counts, f"{folder}/metrics", f"{folder}/editions")

    reports = deduplicate_messages(
        new_reports(messages).select("feed_id", *[metric.key for metric in METRICS])
    )
    return build_batch_writer(count_metrics(reports), folder, "complete", publish_batch)


def read_live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published metrics: ``metric, metric_key, total_accidents``."""
    return read_metrics(spark, f"{folder}/metrics")


def _get_health_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/health", ["day"])


def feed_health(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Count deliveries, distinct messages and new reports (total, rejected, missing weather, late) per send date."""
    is_new = F.expr("change_type = 'new'")
    is_clean = all_not_null(NON_NULL_COLUMNS)
    flags = {
        "messages": F.lit(True),
        "new_reports": is_new,
        "rejected_reports": is_new & ~is_clean,
        "missing_weather": is_new & is_clean & F.isnull("weather_condition"),
        "late_reports": is_new & is_clean & is_late(),
    }
    dated_df = parse_times(messages).withColumn("day", F.to_date("reported_at"))
    deliveries = dated_df.selectExpr("day", "true AS delivered_rows")
    deduplicated_df = deduplicate_messages(
        dated_df.withColumns(flags).select("feed_id", "day", *flags)
    )
    health_counts = (
        deliveries.unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *[
                F.expr(f"count_if({name}) AS {name}")
                for name in ("delivered_rows", *flags)
            ]
        )
    )
    return build_batch_writer(
        health_counts,
        folder,
        "update",
        _get_health_table(messages.sparkSession, folder).upsert,
    )


def read_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed health counts for each day on which messages were sent."""
    return _get_health_table(spark, folder).read()


def compute_state_baselines(history: DataFrame) -> DataFrame:
    """Return ``state, baseline_reports``: clean report counts for the year ending on the last day of ``history``."""
    daily_counts, stats = checkpoint_with_metrics(
        compute_daily_counts(history, "state"), last=F.zeroifnull(F.max("day_number"))
    )
    last_year_df = daily_counts.filter(f"day_number > {stats['last'] - BASELINE_DAYS}")
    return prepare_lookup_table(
        last_year_df.groupBy("state").agg(
            F.expr("sum(total_accidents) AS baseline_reports")
        )
    )


def _get_alert_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/alerts", ["state", "day"])


def surge_alerts(
    messages: DataFrame, folder: str, baselines: DataFrame
) -> DataStreamWriter:
    """Emit an alert as soon as a state's daily count far exceeds its baseline, and update it in later batches."""
    reports = deduplicate_messages(
        new_reports(messages).selectExpr("feed_id", "state", "date(start_time) AS day")
    )
    daily_counts = (
        reports.groupBy("state", "day")
        .agg(total_accidents())
        .filter(f"total_accidents >= {MIN_SURGE_ACCIDENTS}")
    )
    alerts = (
        daily_counts.join(baselines, "state", "left")
        .withColumn("baseline_reports", F.zeroifnull("baseline_reports"))
        .filter(is_surge("total_accidents", "baseline_reports", BASELINE_DAYS))
        .selectExpr(
            *daily_counts.columns, f"baseline_reports / {BASELINE_DAYS} AS baseline"
        )
    )
    return build_batch_writer(
        alerts, folder, "update", _get_alert_table(messages.sparkSession, folder).upsert
    )


def read_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``state, day, total_accidents, baseline`` for every alert so far."""
    return _get_alert_table(spark, folder).read()
