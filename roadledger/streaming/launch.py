"""Launch streaming jobs by name against a landing directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.cleaning import clean_reports
from roadledger.operators.imputation import compute_median_fill_values
from roadledger.schema import MEASURES
from roadledger.session import session_settings, use_utc
from roadledger.streaming import monitoring, reports, timely
from roadledger.streaming.csv_landing import ingest_landed_reports
from roadledger.streaming.runner import (
    STREAM_SETTINGS,
    FeedJob,
    read_message_stream,
    run_job,
)

SECONDS_BETWEEN_BATCHES = 60


def enrichment_from(history: DataFrame) -> FeedJob:
    """Build the enrichment job, imputing nulls with exact medians computed from raw historical reports."""
    return partial(
        reports.enriched_reports,
        medians=compute_median_fill_values(
            clean_reports(history), MEASURES, exact=True
        ),
    )


def alerts_against(history: DataFrame) -> FeedJob:
    """Build the alert job, with per-state baselines computed from the last year of raw historical reports."""
    return partial(
        monitoring.surge_alerts,
        baselines=monitoring.compute_state_baselines(clean_reports(history)),
    )


_JOBS = {
    "latest": reports.latest_reports,
    "metrics": monitoring.live_metrics,
    "health": monitoring.feed_health,
    "hourly": timely.hourly_counts,
    "episodes": timely.city_episodes,
}
_JOBS_WITH_HISTORY = {"enrich": enrichment_from, "alerts": alerts_against}
STREAM_JOBS = ("csv", *_JOBS, *_JOBS_WITH_HISTORY)


def _get_feed_job(name: str, history: DataFrame | None) -> FeedJob:
    if name in _JOBS_WITH_HISTORY:
        if history is None:
            raise ValueError(f"the {name} stream needs the stored history")
        return _JOBS_WITH_HISTORY[name](history)
    return _JOBS[name]


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    folder: str,
    *,
    history: DataFrame | None = None,
    follow: bool = False,
    interval_seconds: int = SECONDS_BETWEEN_BATCHES,
) -> None:
    """Run a job on the files in ``landing``: CSV files for the 'csv' job, Parquet message files otherwise.

    :param folder: directory for the job's checkpoint and output. Reuse it to resume the job.
    :param history: the raw snapshot, required by jobs that use it for baselines or imputation.
    :param follow: poll for new files every ``interval_seconds`` instead of stopping once all are processed.
    """
    use_utc(spark)
    with session_settings(spark, STREAM_SETTINGS):
        if name == "csv":
            writer = ingest_landed_reports(spark, landing, folder)
        else:
            writer = _get_feed_job(name, history)(
                read_message_stream(spark, landing), folder
            )
        run_job(writer, interval_seconds if follow else None)
