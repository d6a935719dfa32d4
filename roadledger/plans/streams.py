"""Streaming queries. Each replays the stored feed through a job and returns its table after the final batch."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans import sql
from roadledger.plans.inputs import accident_feed, raw_accidents
from roadledger.scratch import create_scratch_dir
from roadledger.streaming import monitoring, reports, timely
from roadledger.streaming.launch import alerts_against, enrichment_from
from roadledger.streaming.replay import replay_feed
from roadledger.streaming.runner import FeedJob

_IS_LATE = "reported_at > start_time + INTERVAL 24 HOUR"


def _run_replay(
    spark: SparkSession, data_dir: str, job: FeedJob, in_order: bool = False
) -> str:
    work_dir = create_scratch_dir(spark, "stream")
    replay_feed(accident_feed(spark, data_dir), work_dir, job, in_order)
    return work_dir


def stream_clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich new reports as they arrive, imputing nulls with the snapshot's medians."""
    job = enrichment_from(raw_accidents(spark, data_dir))
    return reports.read_enriched_reports(spark, _run_replay(spark, data_dir, job))


ENRICHED_NEW_REPORTS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.NEW_REPORTS_CTES}
SELECT * EXCLUDE (reported_at, change_type)
         REPLACE (severity::DOUBLE AS severity,
                  {sql.expand_template(f"coalesce(@, (SELECT {sql.lower_median('@')} FROM clean)) AS @", sql.MEASURES)})
FROM new_reports"""


def stream_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's latest state from new reports, corrections and withdrawals arriving in any order."""
    return reports.read_latest_reports(
        spark, _run_replay(spark, data_dir, reports.latest_reports)
    )


LATEST_REPORTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT id, feed_id, reported_at, severity, {sql.normalize_label("state")} AS state, {sql.normalize_label("city")} AS city,
       change_type = 'withdraw' AS is_withdrawn, count(*) OVER (PARTITION BY id) AS message_count,
       max(severity) FILTER (severity BETWEEN 1 AND 4) OVER (PARTITION BY id) AS max_severity
FROM messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, feed_id DESC) = 1"""


def stream_metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the eight metric datasets as new reports arrive."""
    return monitoring.read_live_metrics(
        spark, _run_replay(spark, data_dir, monitoring.live_metrics)
    )


NEW_REPORT_METRICS_SQL = f"WITH {sql.NEW_REPORTS_CTES}, clean AS (SELECT * FROM new_reports) {sql.PUBLISHED_METRICS}"


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed health: redeliveries, rejected reports, missing weather and late arrivals."""
    return monitoring.read_feed_health(
        spark, _run_replay(spark, data_dir, monitoring.feed_health)
    )


FEED_HEALTH_SQL = f"""
WITH {sql.NEW_REPORTS_CTES},
deliveries AS (SELECT feed_id, count(*) AS copies FROM accident_feed GROUP BY ALL),
accepted AS (SELECT feed_id, weather_condition IS NULL AS is_bare, {_IS_LATE} AS is_late FROM new_reports)
SELECT reported_at::DATE AS day, sum(copies)::BIGINT AS delivered_rows, count(*) AS messages,
       count(*) FILTER (change_type = 'new') AS new_reports,
       count(*) FILTER (change_type = 'new' AND is_late IS NULL) AS rejected_reports,
       count(*) FILTER (is_bare) AS missing_weather, count(*) FILTER (is_late) AS late_reports
FROM messages JOIN deliveries USING (feed_id) LEFT JOIN accepted USING (feed_id) GROUP BY ALL"""


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on days when a state's accident count far exceeds its daily average over the snapshot's last year."""
    job = alerts_against(raw_accidents(spark, data_dir))
    return monitoring.read_surge_alerts(spark, _run_replay(spark, data_dir, job))


SURGE_ALERTS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.NEW_REPORTS_CTES},
last_year AS (
    SELECT state, count(*) AS n FROM clean
    WHERE start_time::DATE > (SELECT max(start_time)::DATE - 365 FROM clean) GROUP BY ALL),
days AS (SELECT state, start_time::DATE AS day, count(*) AS total_accidents FROM new_reports GROUP BY ALL)
SELECT days.*, coalesce(n, 0) / 365 AS baseline FROM days LEFT JOIN last_year USING (state)
WHERE total_accidents >= 5 AND total_accidents * 365 > 3 * coalesce(n, 0)"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per state in hourly windows, excluding reports that arrive more than 24 hours late."""
    return timely.read_hourly_counts(
        spark, _run_replay(spark, data_dir, timely.hourly_counts, in_order=True)
    )


HOURLY_COUNTS_SQL = f"""
WITH {sql.NEW_REPORTS_CTES}
SELECT state, date_trunc('hour', start_time) AS window_start, count(*) AS total_accidents,
       {sql.SERIOUS_COUNT} AS serious_count
FROM new_reports WHERE NOT {_IS_LATE} GROUP BY ALL"""


def stream_city_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's accidents into episodes as they arrive, using a one-hour inactivity gap."""
    return timely.read_city_episodes(
        spark, _run_replay(spark, data_dir, timely.city_episodes, in_order=True)
    )


CITY_EPISODES_SQL = f"""
WITH {sql.NEW_REPORTS_CTES},
marked AS (
    SELECT *, start_time > lag(start_time) OVER (PARTITION BY state, city ORDER BY start_time)
                           + INTERVAL 60 MINUTE AS after_pause
    FROM new_reports WHERE NOT {_IS_LATE}),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY state, city ORDER BY start_time) AS episode FROM marked)
SELECT state, city, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS total_accidents,
       {sql.SERIOUS_COUNT} AS serious_count
FROM numbered GROUP BY state, city, episode HAVING count(*) >= 2"""
