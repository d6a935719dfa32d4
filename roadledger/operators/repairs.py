"""Suggested repairs that would let rejected reports pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.geo import has_valid_coordinates, grid_cell_columns
from roadledger.operators.cleaning import (
    as_timestamp,
    clean_reports,
    all_not_null,
    is_clean,
    normalize_labels,
)
from roadledger.schema import NON_NULL_COLUMNS
from roadledger.scratch import checkpoint_df, prepare_lookup_table

# The most common malformed timestamp format is month-first: 03/14/2021 08:30.
_MONTH_FIRST_PATTERN = r"^(\d\d?)/(\d\d?)/(\d{4})"
_CELL_KEYS = ["cell_y", "cell_x"]


def _add_grid_cell(reports: DataFrame) -> DataFrame:
    return reports.withColumns(
        {
            name: F.when(has_valid_coordinates(), index)
            for name, index in grid_cell_columns().items()
        }
    )


def suggest_repairs(raw_reports: DataFrame) -> DataFrame:
    """Return each rejected report with its original or suggested start time, state and city, plus ``is_repaired``.

    Month-first start times are rewritten year-first. A missing state or city is imputed from the most frequent pair
    among clean reports in the same grid cell, unless that pair conflicts with the report. Severity is never imputed.
    """
    rejected = normalize_labels(
        _add_grid_cell(raw_reports.filter(~is_clean(raw_reports)))
    )
    reformatted = rejected.withColumn(
        "start_time", F.regexp_replace("start_time", _MONTH_FIRST_PATTERN, "$3-$1-$2")
    )
    start_time = as_timestamp(reformatted, "start_time").alias("start_time")
    candidates = checkpoint_df(
        reformatted.select("id", "severity", start_time, "state", "city", *_CELL_KEYS)
    )

    cells_to_impute = (
        candidates.filter("state IS NULL OR city IS NULL")
        .select(*_CELL_KEYS)
        .distinct()
    )
    top_locations = (
        _add_grid_cell(clean_reports(raw_reports))
        .join(prepare_lookup_table(cells_to_impute), _CELL_KEYS, "left_semi")
        .groupBy(*_CELL_KEYS, "state", "city")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(F.expr("min(struct(-count, state, city)) AS usual"))
        .selectExpr(
            *_CELL_KEYS, "usual.state AS usual_state", "usual.city AS usual_city"
        )
    )
    is_consistent = F.expr("(state = usual_state AND city = usual_city) IS NOT FALSE")
    imputed_cols = {
        name: F.coalesce(name, F.when(is_consistent, F.col(f"usual_{name}")))
        for name in ("state", "city")
    }
    repaired = candidates.join(
        prepare_lookup_table(top_locations), _CELL_KEYS, "left"
    ).withColumns(imputed_cols)
    return repaired.select(
        "id", *NON_NULL_COLUMNS, all_not_null(NON_NULL_COLUMNS).alias("is_repaired")
    )
