"""Main batch job that computes and publishes the eight metrics from CSV accident reports."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.jobs.csv_input import CsvInput, RunSummary, log_run_summary
from roadledger.operators.cleaning import (
    fail_on_malformed_timestamps,
    all_not_null,
    require_columns,
    standardize_reports,
)
from roadledger.operators.metrics import BY_YEAR, count_metrics
from roadledger.schema import METRIC_INPUTS, NON_NULL_COLUMNS
from roadledger.scratch import checkpoint_with_metrics
from roadledger.session import run_concurrently
from roadledger.sources.csv_reports import (
    Delivery,
    choose_source,
    find_missing_headers,
    read_reports,
)
from roadledger.sources.metric_store import publish_metrics

logger = logging.getLogger(__name__)


class MetricCounts(NamedTuple):
    """Checkpointed counts for every metric and key, with the input and clean row totals."""

    counts: DataFrame
    input_rows: int
    clean_rows: int


def compute_metric_counts(raw_df: DataFrame, strict: bool = False) -> MetricCounts:
    """Compute all metric counts and the input and clean row totals in a single scan of five columns.

    Incomplete reports are aggregated as a separate group rather than filtered out, which keeps the totals
    exact under task retries. Imputation is skipped because no metric uses imputed values.
    """
    require_columns(raw_df, METRIC_INPUTS)
    reports_df = standardize_reports(
        fail_on_malformed_timestamps(raw_df) if strict else raw_df
    )
    is_year_metric = f"metric = '{BY_YEAR.name}'"
    counts_df, totals = checkpoint_with_metrics(
        count_metrics(
            reports_df.withColumn("is_clean", all_not_null(NON_NULL_COLUMNS)),
            by=["is_clean"],
        ),
        input=F.expr(f"sum(CASE WHEN {is_year_metric} THEN total_accidents END)"),
        clean=F.expr(
            f"sum(CASE WHEN {is_year_metric} AND is_clean THEN total_accidents END)"
        ),
    )
    return MetricCounts(
        counts_df.filter("is_clean").drop("is_clean"),
        totals["input"] or 0,
        totals["clean"] or 0,
    )


def publish_report_metrics(
    raw_df: DataFrame, output_dir: str, strict: bool = False
) -> MetricCounts:
    """Compute and publish metrics for raw reports. The output is not modified until all input is aggregated."""
    metric_counts = compute_metric_counts(raw_df, strict)
    publish_metrics(metric_counts.counts, output_dir)
    return metric_counts


def run_metrics(
    spark: SparkSession, source: CsvInput, output_dir: str, strict: bool = False
) -> RunSummary:
    """Publish the metrics for one delivery. The run fails if a file is missing a required column.

    :param strict: fail on a malformed timestamp instead of parsing it as null.
    """
    files = source.choose_files(spark, METRIC_INPUTS)
    metric_counts = publish_report_metrics(
        source.read(spark, files), output_dir, strict
    )
    return log_run_summary(files, metric_counts.input_rows, metric_counts.clean_rows)


def run_multi_source_metrics(
    spark: SparkSession, deliveries: Sequence[Delivery], output_dir: str
) -> RunSummary:
    """Publish combined metrics for multiple deliveries. Invalid deliveries and files are logged, not fatal."""
    files = []
    for delivery, source in zip(
        deliveries, run_concurrently(spark, partial(choose_source, spark), deliveries)
    ):
        logger.log(
            logging.INFO if source.files else logging.WARNING,
            "source of %s: %s",
            delivery.name,
            source.kind,
        )
        files += source.files
    for file in files:
        if missing_columns := find_missing_headers(file.header):
            logger.warning(
                "%s lacks required columns: %s", file.path, ", ".join(missing_columns)
            )
    metric_counts = publish_report_metrics(
        read_reports(spark, files, recursiveFileLookup="true"), output_dir
    )
    return log_run_summary(files, metric_counts.input_rows, metric_counts.clean_rows)
