"""Reporting delays and later revisions, which indicate how reliable recent figures are."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns, total_accidents
from roadledger.functions.labels import severity_category
from roadledger.functions.quoting import quoted
from roadledger.functions.times import MICROS_PER_MINUTE, micros_between
from roadledger.operators.breakdowns import share_within
from roadledger.operators.cleaning import drop_incomplete, parse_times
from roadledger.operators.feed import is_late, build_report_history
from roadledger.operators.quantiles import compute_exact_quantiles
from roadledger.operators.running import split_hot_groups
from roadledger.schema import NON_NULL_COLUMNS
from roadledger.scratch import prepare_lookup_table, write_scratch_table

DELAY_PERCENTILES = {"p50_minutes": 50, "p90_minutes": 90, "p99_minutes": 99}
# Target number of rows, or exploded column values, that one task holds when diffing two releases.
ROWS_PER_TASK = 250_000

_BUCKETS_PER_TASK = 100
_IN_ONE_RELEASE = "(old_rows = 0 OR new_rows = 0)"


def compute_reporting_delays(new_reports: DataFrame) -> DataFrame:
    """Compute exact per-state percentiles of the delay from accident start to report, in whole minutes.

    Reports sent before their start time are counted as ``early_reports`` and excluded from the percentiles.
    """
    delay_minutes = F.expr(
        f"CASE WHEN micros >= 0 THEN micros div {MICROS_PER_MINUTE} END AS value"
    )
    counts = (
        new_reports.withColumn("micros", micros_between("start_time", "reported_at"))
        .groupBy("state", delay_minutes)
        .agg(F.expr("count(*) AS reports"), F.count_if(is_late()).alias("late"))
        .withColumn("weight", F.expr("CASE WHEN value IS NULL THEN 0 ELSE reports END"))
    )
    totals = {
        "new_reports": "reports",
        "early_reports": "reports - weight",
        "late_reports": "late",
    }
    sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()]
    return compute_exact_quantiles(counts, ["state"], DELAY_PERCENTILES, *sums).select(
        "state", *totals, *DELAY_PERCENTILES
    )


def compute_severity_revisions(snapshot: DataFrame, messages: DataFrame) -> DataFrame:
    """Count transitions from each report's initial severity category to its latest one, including withdrawals.

    ``origin`` is 'snapshot' if the id is in the snapshot, where its highest severity is the initial one. Otherwise it
    is 'feed' and the first 'new' message is used. Origins are counted separately because most snapshot reports were
    finalized long before the feed began. ``share`` is the row's fraction of its origin and ``first_category``.
    """
    initial = snapshot.groupBy("id").agg(F.max("severity").alias("severity"))
    is_withdrawn = F.col("change_type") == "withdraw"
    categorized = messages.withColumn(
        "category", F.when(is_withdrawn, "WITHDRAWN").otherwise(severity_category())
    )
    feed_categories = categorized.groupBy("id").agg(
        F.expr(
            "min_by(category, (reported_at, feed_id)) FILTER (WHERE change_type = 'new') AS first_sent"
        ),
        F.expr("max_by(category, (reported_at, feed_id)) AS last_sent"),
    )
    reports = feed_categories.join(
        initial.select("id", severity_category().alias("initial")), "id", "full"
    ).selectExpr(
        "if(initial IS NULL, 'feed', 'snapshot') AS origin",
        "coalesce(initial, first_sent) AS first_category",
        "coalesce(last_sent, initial) AS last_category",
    )
    transitions = (
        reports.filter("first_category IS NOT NULL")
        .groupBy(*reports.columns)
        .agg(total_accidents())
    )
    return transitions.withColumn("share", share_within("origin", "first_category"))


def compute_count_revisions(snapshot: DataFrame, messages: DataFrame) -> DataFrame:
    """Count clean reports per accident month, as of the snapshot and the end of each month in which the count changed.

    ``known_in_month`` is null for the snapshot, whose rows are valid until the first message for their id. Each
    version contributes +1 at ``valid_from`` and -1 at ``valid_to``, which avoids joining it to every month in its
    validity interval.
    """
    snapshot_expiry = prepare_lookup_table(
        messages.groupBy("id").agg(F.min("reported_at").alias("valid_to"))
    )
    initial = snapshot.select("id", *NON_NULL_COLUMNS).join(
        snapshot_expiry, "id", "left"
    )
    versions = build_report_history(messages, NON_NULL_COLUMNS).unionByName(
        initial, allowMissingColumns=True
    )
    deltas = drop_incomplete(parse_times(versions)).selectExpr(
        "trunc(start_time, 'month') AS accident_month",
        "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)",
    )
    monthly_changes = (
        deltas.filter("step = 1 OR moment IS NOT NULL")
        .groupBy("accident_month", F.trunc("moment", "month").alias("known_in_month"))
        .agg(F.sum("step").alias("change"))
        .filter("change <> 0")
    )
    running_window = Window.partitionBy("accident_month").orderBy(
        F.asc_nulls_first("known_in_month")
    )
    return monthly_changes.withColumn(
        "total_accidents", F.sum("change").over(running_window)
    )


def diff_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``id, change_kind, old_rows, new_rows, changed_columns`` for each id whose distinct rows differ.

    ``change_kind`` is 'added', 'removed' or 'changed'. For changed ids, ``changed_columns`` lists the columns whose
    values differ between releases. Row order and duplicates are ignored, null equals only null, and NaN equals NaN.
    Rows with a null id are skipped.

    Nearly all rows in a release are distinct, so map-side aggregation would hold a whole file split in memory. Rows
    are first repartitioned, with the partition count scaled to the row count: by id, or round-robin for hot ids.
    """
    combined = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    num_partitions = _estimate_num_partitions(old.sparkSession, combined.count())
    # Counting by hash bucket detects hot ids without a counter for every id.
    bucket = F.pmod(F.xxhash64("id"), F.lit(num_partitions * _BUCKETS_PER_TASK))
    regular_df, hot_df = split_hot_groups(
        combined.filter("id IS NOT NULL").withColumn("_bucket", bucket), ["_bucket"]
    )

    versions = _count_row_versions(
        regular_df.repartition(num_partitions, "id"), old.columns
    )
    has_changes = F.bool_or(F.expr(_IN_ONE_RELEASE)).over(Window.partitionBy("id"))
    diff = _diff_versions(
        versions.withColumn("_differs", has_changes).filter("_differs"),
        old.columns,
        ["id"],
    )
    if hot_df is None:
        return diff
    return diff.unionByName(
        _diff_versions(
            _count_row_versions(hot_df.repartition(num_partitions), old.columns),
            old.columns,
        )
    )


def _estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def _count_row_versions(combined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct row's occurrences in the two releases, as ``old_rows`` and ``new_rows``."""
    count_aggs = F.expr("count_if(NOT _is_new) AS old_rows"), F.expr(
        "count_if(_is_new) AS new_rows"
    )
    return combined.groupBy(*map(quoted, columns)).agg(*count_aggs)


def _diff_versions(
    versions: DataFrame, columns: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Diff each id, given all of its row versions. Repartitions round-robin if ``partition_by`` is empty."""
    versions, row_count = write_scratch_table(versions)
    versions = versions.repartition(
        _estimate_num_partitions(versions.sparkSession, row_count * len(columns)),
        *partition_by,
    )
    exploded_values = F.posexplode(
        F.array(*(F.col(quoted(name)).cast("string") for name in columns))
    )
    value_counts = (
        versions.select("id", "old_rows", "new_rows", exploded_values)
        .groupBy("id", "pos", "col")
        .agg(
            F.expr(f"bool_or({_IN_ONE_RELEASE}) AS differs"),
            *sum_columns("old_rows", "new_rows"),
        )
    )
    changed_cols = [
        F.when(F.expr(f"bool_or(pos = {pos} AND {_IN_ONE_RELEASE})"), name)
        for pos, name in enumerate(columns)
    ]
    reports = value_counts.groupBy("id").agg(
        F.expr("bool_or(differs) AS differs"),
        F.concat_ws(",", *changed_cols).alias("names"),
        # Each row appears once per column after the explode, so sum over the first column only.
        *(
            F.expr(f"sum({count_col}) FILTER (WHERE pos = 0) AS {count_col}")
            for count_col in ("old_rows", "new_rows")
        ),
    )
    return reports.filter("differs").selectExpr(
        "id",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_kind",
        "old_rows",
        "new_rows",
        f"CASE WHEN NOT {_IN_ONE_RELEASE} THEN names END AS changed_columns",
    )
