"""Data-quality audits of raw reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns
from roadledger.functions.labels import is_normalized, normalize_label
from roadledger.functions.quoting import literal, quoted
from roadledger.operators.cleaning import (
    as_timestamp,
    get_strict_failure_conditions,
    all_not_null,
    is_clean,
    is_malformed_timestamp,
    get_existing_columns,
)
from roadledger.operators.features import add_features
from roadledger.operators.imputation import get_fillable_columns
from roadledger.operators.metrics import count_metrics, rank_metrics
from roadledger.schema import LABEL_COLUMNS, NON_NULL_COLUMNS
from roadledger.scratch import prepare_lookup_table


def null_audit(raw_df: DataFrame) -> DataFrame:
    """Count nulls per required or fillable column in the raw data, after cleaning, and after imputation.

    Imputation leaves nulls only in columns with no values at all, so one scan covers all three stages.
    """
    numeric_columns = get_fillable_columns(raw_df)
    count_exprs = []
    for name in dict.fromkeys(
        [*get_existing_columns(raw_df, NON_NULL_COLUMNS), *numeric_columns]
    ):
        is_null = f"{quoted(name)} IS NULL"
        is_nan = f"isnan({quoted(name)})" if name in numeric_columns else "false"
        count_exprs.append(f"""struct({literal(name)} AS column_name,
                       count_if({is_null}) AS raw_nulls,
                       count_if(_clean AND {is_null}) AS clean_nulls,
                       count_if(_clean AND {is_nan}) AS clean_nans,
                       count_if(_clean) AS clean_rows)""")
    counts_df = raw_df.withColumn("_clean", is_clean(raw_df)).selectExpr(
        f"inline(array({', '.join(count_exprs)}))"
    )
    remaining_nulls = F.expr(
        "CASE WHEN clean_nulls + clean_nans = clean_rows THEN clean_nulls ELSE 0 END"
    )
    return counts_df.withColumn("filled_nulls", remaining_nulls).drop("clean_rows")


def cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count input, dropped and output rows for each rule in order, plus its failures across all reports.

    The first three rules define a clean report; only the weather ranking applies the fourth.
    """
    rules = {
        "start_time": F.isnotnull(as_timestamp(raw_df, "start_time")),
        "location": all_not_null(["state", "city"]),
        "severity": all_not_null(["severity"]),
        "weather": all_not_null(["weather_condition"]),
    }
    step_exprs, passes_previous = [], "true"
    for step, rule in enumerate(rules, start=1):
        step_exprs.append(f"""struct({step} AS step, '{rule}' AS rule,
                       count_if({passes_previous}) AS rows_in,
                       count_if({passes_previous} AND NOT passes_{rule}) AS rows_dropped,
                       count_if({passes_previous} AND passes_{rule}) AS rows_out,
                       count_if(NOT passes_{rule}) AS rows_failing)""")
        passes_previous += f" AND passes_{rule}"
    rule_results_df = raw_df.select(
        *[condition.alias(f"passes_{rule}") for rule, condition in rules.items()]
    )
    return rule_results_df.selectExpr(f"inline(array({', '.join(step_exprs)}))")


def rejected_reports(raw_df: DataFrame) -> DataFrame:
    """Return the raw reports that cleaning drops, with a comma-separated list of all rejection ``reasons``."""
    rejection_rules = {
        "null_start_time": F.isnull("start_time"),
        "bad_start_time": is_malformed_timestamp(raw_df, "start_time"),
        "null_state": F.isnull("state"),
        "null_city": F.isnull("city"),
        "null_severity": F.isnull("severity"),
    }
    reasons = F.concat_ws(
        ",",
        *[F.when(condition, reason) for reason, condition in rejection_rules.items()],
    )
    return raw_df.filter(~is_clean(raw_df)).withColumn("reasons", reasons)


def malformed_times(raw_df: DataFrame) -> DataFrame:
    """Count rows and strict-mode failures for each distinct malformed start or end time, with an example id."""
    error_structs = [
        F.when(
            is_malformed_timestamp(raw_df, column),
            F.struct(
                F.lit(column).alias("column_name"),
                F.expr(f"string({column}) AS raw_value"),
                fails_strict_mode.alias("blocks"),
            ),
        )
        for column, fails_strict_mode in get_strict_failure_conditions(raw_df).items()
    ]
    return (
        raw_df.select("id", F.inline(F.array(*error_structs)))
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(blocks) AS blocking_rows"),
            F.expr("min(id) AS first_id"),
        )
    )


def domain_audit(
    df: DataFrame, columns: Sequence[str], allowed_df: DataFrame
) -> DataFrame:
    """Count each distinct non-null value of the text columns and validate it against ``allowed_df``.

    ``allowed_df`` has the columns ``column_name`` and ``allowed_value``, which must match exactly.
    """
    join_keys = ["column_name", "value"]
    lookup_df = allowed_df.selectExpr(
        "column_name", "allowed_value AS value", "true AS is_listed"
    ).distinct()
    counts_df = (
        df.unpivot([], list(columns), *join_keys)
        .filter("value IS NOT NULL")
        .groupBy(*join_keys)
        .count()
    )
    return counts_df.join(lookup_df, join_keys, "left").selectExpr(
        *join_keys, "count AS row_count", "is_listed IS NOT NULL AS is_valid"
    )


def text_audit(raw_df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Count each distinct non-empty label before and after cleaning, and check that it is upper case and trimmed.

    Raw values are aggregated first, so normalization runs once per distinct label instead of once per report.
    """
    label_counts_df = (
        raw_df.withColumn("_clean", is_clean(raw_df))
        .unpivot(
            "_clean", get_existing_columns(raw_df, columns), "column_name", "given"
        )
        .groupBy("column_name", "given")
        .agg(F.expr("count(*) AS raw_rows"), F.expr("count_if(_clean) AS clean_rows"))
        .withColumn("cleaned", normalize_label("given"))
    )
    stack_expr = "stack(2, 'raw', given, raw_rows, 'clean', cleaned, clean_rows) AS (stage, value, row_count)"
    return (
        label_counts_df.selectExpr("column_name", stack_expr)
        .filter("value <> '' AND row_count > 0")
        .groupBy("stage", "column_name", "value")
        .agg(*sum_columns("row_count"))
        .withColumn("is_valid", is_normalized(F.col("value")))
    )


def duplicate_ids(raw_df: DataFrame, key: str = "id") -> DataFrame:
    """Return each duplicate id with its row count, number of distinct versions and the columns that differ.

    Duplicates are detected from the id column alone, so only their rows are compared across all columns.
    """
    [key] = get_existing_columns(raw_df, [key])
    non_key_columns = [name for name in raw_df.columns if name != key]
    duplicate_keys_df = raw_df.groupBy(key).count().filter("count > 1").select(key)
    versions_df = (
        raw_df.join(prepare_lookup_table(duplicate_keys_df), key, "left_semi")
        .groupBy(*map(quoted, raw_df.columns))
        .agg(F.expr("count(*) AS _copies"))
    )
    differing_columns = [
        F.expr(
            f"CASE WHEN min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
            f" THEN {literal(name)} END"
        )
        for name, column in zip(non_key_columns, map(quoted, non_key_columns))
    ]
    return versions_df.groupBy(key).agg(
        F.expr("sum(_copies) AS row_count"),
        F.expr("count(*) AS version_count"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def duplicate_impact(reports: DataFrame) -> DataFrame:
    """Compare clean report counts for each ranked metric key before and after deduplicating by id.

    Deduplication keeps the earliest report, breaking ties by lowest state, city, weather and severity.
    """
    columns = ["start_time", "state", "city", "weather_condition", "severity"]
    deduplicated_df = reports.groupBy("id").agg(
        F.min(F.struct(*columns)).alias("first")
    )
    combined_df = reports.selectExpr(*columns, "false AS once").union(
        deduplicated_df.selectExpr("first.*", "true AS once")
    )
    counts_df = (
        count_metrics(add_features(combined_df), by=["once"])
        .groupBy("metric", "metric_key")
        .agg(
            F.expr("sum(total_accidents) FILTER (WHERE NOT once) AS total_accidents"),
            F.expr(
                "coalesce(sum(total_accidents) FILTER (WHERE once), 0) AS distinct_accidents"
            ),
        )
    )
    return rank_metrics(counts_df).withColumn(
        "repeat_share", F.expr("1 - distinct_accidents / total_accidents")
    )
