"""The full transform stage: cleaning, imputation and feature derivation."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadledger.operators.cleaning import clean_reports, get_existing_columns
from roadledger.operators.imputation import (
    fill_nulls,
    get_fillable_columns,
    compute_medians,
)
from roadledger.operators.layout import maybe_repartition
from roadledger.schema import FEATURE_COLUMNS

logger = logging.getLogger(__name__)


class EnrichmentResult(NamedTuple):
    """The enriched reports, their row count and the medians used for imputation."""

    reports: DataFrame
    clean_rows: int
    medians: dict[str, float | None]


def enrich_reports(
    raw_df: DataFrame,
    strict: bool = False,
    exact: bool = False,
    partitions: int | None = None,
) -> EnrichmentResult:
    """Clean raw reports, fill their numeric nulls with medians and append the six derived features.

    This call triggers one scan to compute the medians and row count of the clean reports.
    The returned DataFrame is lazy.

    :param strict: fail on a malformed timestamp instead of parsing it as null.
    :param exact: use exact medians instead of approximations with up to 1% rank error.
    :param partitions: if set, repartition by year and state into this many partitions.
    """
    reports = clean_reports(raw_df, strict)
    feature_columns = get_existing_columns(raw_df, FEATURE_COLUMNS)
    columns = [
        name for name in get_fillable_columns(raw_df) if name not in feature_columns
    ]
    # The hour is never null in a clean report, so its value count equals the row count.
    median_stats = compute_medians(reports, [*columns, "hour"], exact)
    clean_rows = median_stats["hour"].value_count
    medians = {name: median_stats[name].value for name in columns}
    logger.info("%d clean rows", clean_rows)
    return EnrichmentResult(
        maybe_repartition(fill_nulls(reports, medians), partitions, ["year", "state"]),
        clean_rows,
        medians,
    )
