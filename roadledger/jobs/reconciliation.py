"""Reconciliation of published metrics against the clean report count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.jobs.metrics import MetricCounts
from roadledger.operators.metrics import METRICS, Metric, rank_metrics
from roadledger.scratch import checkpoint_with_metrics
from roadledger.session import create_small_dataframe
from roadledger.sources.metric_store import read_metrics

_RECONCILIATION_COLUMNS = (
    "listed_keys",
    "listed_rows",
    "cut_keys",
    "cut_rows",
    "null_key_rows",
    "clean_rows",
)


class ReconciliationError(RuntimeError):
    """Raised when a published metric does not reconcile with the clean report count."""


def reconcile(
    expected: MetricCounts, output_dir: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return per-metric counts of keys and reports that are published, excluded by the limit, or have a null key.

    The ``listed_*`` counts come from the published datasets and all others from the input, so a stale
    or corrupt dataset raises ``ReconciliationError``.
    """
    spark = expected.counts.sparkSession
    published_df = read_metrics(spark, output_dir, metrics)
    keyed_df = expected.counts.filter("metric_key IS NOT NULL")
    null_key_df = expected.counts.filter("metric_key IS NULL")
    combined_df = create_small_dataframe(
        spark,
        [(m.name, expected.clean_rows) for m in metrics],
        "metric string, clean_rows bigint",
    )
    for counts_df in (
        published_df.selectExpr(
            "metric", "1 AS listed_keys", "total_accidents AS listed_rows"
        ),
        null_key_df.selectExpr("metric", "total_accidents AS null_key_rows"),
        # Compute the excluded counts as all non-null keys minus those within the limit.
        keyed_df.selectExpr("metric", "1 AS cut_keys", "total_accidents AS cut_rows"),
        rank_metrics(keyed_df, metrics).selectExpr(
            "metric", "-1 AS cut_keys", "-total_accidents AS cut_rows"
        ),
    ):
        combined_df = combined_df.unionByName(counts_df, allowMissingColumns=True)
    summary_df, check_results = checkpoint_with_metrics(
        combined_df.groupBy("metric").agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in _RECONCILIATION_COLUMNS]
        ),
        off=F.expr(
            "collect_list(CASE WHEN listed_rows + cut_rows + null_key_rows <> clean_rows THEN metric END)"
        ),
    )
    if mismatched_metrics := sorted(check_results["off"]):
        raise ReconciliationError(
            f"not adding up to {expected.clean_rows} clean rows: {', '.join(mismatched_metrics)}"
        )
    return summary_df
