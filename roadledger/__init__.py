"""Cleaning, metrics and analysis of road-accident reports on Apache Spark."""

from roadledger.operators.cleaning import MissingColumnsError, clean_reports
from roadledger.operators.enrichment import enrich_reports
from roadledger.operators.metrics import (
    METRICS,
    Metric,
    count_metrics,
    metric_table,
    metric_tables,
)

__all__ = [
    "METRICS",
    "Metric",
    "MissingColumnsError",
    "clean_reports",
    "count_metrics",
    "enrich_reports",
    "metric_table",
    "metric_tables",
]
