"""Queries that apply the change feed to stored tables and published metrics, and measure the revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.jobs.refresh import MetricRefresher
from roadledger.operators import feed, revisions
from roadledger.plans import sql
from roadledger.plans.inputs import accident_feed, clean_accidents, raw_accidents
from roadledger.schema import CLEANING_INPUTS, NON_NULL_COLUMNS
from roadledger.scratch import create_scratch_dir
from roadledger.sources.metric_store import read_metrics
from roadledger.sources.monthly_table import MonthlyTable
from roadledger.sources.report_table import ReportTable
from roadledger.sources.tables import read_table, write_table


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot, upsert the feed in two batches, and return the merged table.

    Batch order does not matter; here amendments are applied before the reports they amend.
    """
    table = ReportTable.create(
        raw_accidents(spark, data_dir), create_scratch_dir(spark, "reports")
    )
    messages = accident_feed(spark, data_dir)
    table.apply(messages.filter("change_type <> 'new'"))
    table.apply(messages.filter("change_type = 'new'"))
    return table.read()


MERGED_REPORTS_SQL = f"""
SELECT {sql.expand_template("@", sql.REPORT)}, NULL::BIGINT AS feed_id FROM accidents ANTI JOIN accident_feed USING (id)
UNION ALL
SELECT {sql.expand_template("@", sql.REPORT)}, feed_id FROM accident_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, feed_id DESC) = 1 AND change_type <> 'withdraw'"""


def incremental_metric_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot's metrics, refresh them incrementally from the feed, and read them back."""
    scratch_dir = create_scratch_dir(spark, "refresh")
    refresher = MetricRefresher(
        raw_accidents(spark, data_dir), f"{scratch_dir}/state", f"{scratch_dir}/output"
    )
    refresher.publish()
    refresher.apply(accident_feed(spark, data_dir))
    return read_metrics(spark, f"{scratch_dir}/output")


REFRESHED_METRICS_SQL = (
    f"WITH clean AS ({sql.cleaned(f'({MERGED_REPORTS_SQL})')}) {sql.PUBLISHED_METRICS}"
)


def month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned snapshot by month, backfill new reports from the feed, and count rows per month."""
    table = MonthlyTable(spark, f"{create_scratch_dir(spark, 'monthly')}/reports")
    table.create(clean_accidents(spark, data_dir))
    table.backfill(accident_feed(spark, data_dir))
    return (
        table.read()
        .groupBy("month_start")
        .agg(
            F.expr("count_if(feed_id IS NULL) AS rows_before"),
            F.expr("count(feed_id) AS rows_added"),
            F.expr("count(*) AS rows_after"),
        )
    )


BACKFILLED_MONTHS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.NEW_REPORTS_CTES}
SELECT date_trunc('month', start_time)::DATE AS month_start, count(*) FILTER (NOT is_added) AS rows_before,
       count(*) FILTER (is_added) AS rows_added, count(*) AS rows_after
FROM (SELECT start_time, false AS is_added FROM clean
      UNION ALL SELECT start_time, true FROM new_reports ANTI JOIN clean USING (id))
GROUP BY ALL"""


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of every report version in the feed with its validity interval."""
    scratch_dir = create_scratch_dir(spark, "history")
    write_table(
        feed.build_report_history(accident_feed(spark, data_dir), NON_NULL_COLUMNS),
        scratch_dir,
        "history",
    )
    return read_table(spark, scratch_dir, "history")


REPORT_HISTORY_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT feed_id, id, (count(*) FILTER (change_type <> 'withdraw') OVER sent)::INT AS version,
       severity, start_time, state, city, reported_at AS valid_from, lead(reported_at) OVER sent AS valid_to,
       valid_to IS NULL AS is_current
FROM messages WINDOW sent AS (PARTITION BY id ORDER BY reported_at, feed_id) QUALIFY change_type <> 'withdraw'"""


def count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track revisions to the snapshot's monthly counts caused by late reports, corrections and withdrawals."""
    return revisions.compute_count_revisions(
        raw_accidents(spark, data_dir), accident_feed(spark, data_dir)
    )


# Rebuild the merged table as of the end of each feed month and recompute its counts.
COUNT_REVISIONS_SQL = f"""
WITH {sql.MESSAGES_CTE},
moments AS (SELECT date_trunc('month', reported_at)::DATE AS known_in_month FROM messages UNION SELECT NULL),
deciding AS (
    SELECT * FROM moments JOIN messages ON reported_at < known_in_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY known_in_month, id ORDER BY reported_at DESC, feed_id DESC) = 1),
merged AS (
    SELECT * FROM (FROM moments, accidents) ANTI JOIN deciding USING (known_in_month, id)
    UNION ALL BY NAME SELECT * FROM deciding WHERE change_type <> 'withdraw'),
counts AS (
    SELECT date_trunc('month', start_time)::DATE AS accident_month, known_in_month AS counted_in, count(*) AS n
    FROM ({sql.cleaned("merged")}) GROUP BY ALL),
standing AS (
    SELECT accident_month, known_in_month,
           coalesce(max(n) FILTER (counted_in IS NOT DISTINCT FROM known_in_month), 0) AS total_accidents
    FROM counts, moments GROUP BY ALL)
SELECT accident_month, known_in_month,
       total_accidents - lag(total_accidents, 1, 0) OVER (PARTITION BY accident_month
                                                          ORDER BY known_in_month NULLS FIRST) AS change,
       total_accidents
FROM standing QUALIFY change <> 0"""


def severity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from initial to latest report severity, including withdrawals."""
    return revisions.compute_severity_revisions(
        raw_accidents(spark, data_dir), accident_feed(spark, data_dir)
    )


SEVERITY_REVISIONS_SQL = f"""
WITH firsts AS (
    SELECT id, 'snapshot' AS origin, max(severity) AS severity FROM accidents GROUP BY id
    UNION ALL
    SELECT id, 'feed', first(severity ORDER BY reported_at, feed_id)
    FROM accident_feed ANTI JOIN accidents USING (id) WHERE change_type = 'new' GROUP BY id),
lasts AS (SELECT id, max(severity) AS severity FROM ({MERGED_REPORTS_SQL}) GROUP BY id)
SELECT origin, first_category, coalesce(category, 'WITHDRAWN') AS last_category, count(*) AS total_accidents,
       total_accidents / sum(total_accidents) OVER (PARTITION BY origin, first_category) AS share
FROM (SELECT id, origin, {sql.SEVERITY_CATEGORY} AS first_category FROM firsts)
LEFT JOIN (SELECT id, {sql.SEVERITY_CATEGORY} AS category FROM lasts) USING (id)
GROUP BY 1, 2, 3"""


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between accident start and report time for each state."""
    messages = accident_feed(spark, data_dir).select(
        *feed.MESSAGE_ORDER, "change_type", *CLEANING_INPUTS
    )
    return revisions.compute_reporting_delays(feed.get_distinct_new_reports(messages))


REPORTING_DELAYS_SQL = f"""
WITH {sql.NEW_REPORTS_CTES},
delayed AS (
    SELECT state, epoch_us(reported_at) - epoch_us(start_time) AS micros,
           CASE WHEN micros >= 0 THEN micros // 60000000 END AS delay
    FROM new_reports)
SELECT state, count(*) AS new_reports, count(*) - count(delay) AS early_reports,
       count(*) FILTER (micros > 86400000000) AS late_reports,
       {sql.expand_template("list(delay ORDER BY delay)[(@ * count(delay) + 99) // 100] AS p@_minutes", ("50", "90", "99"))}
FROM delayed GROUP BY state"""
