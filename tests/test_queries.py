"""Compare named queries with their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from roadledger.plans import (
    breakdowns,
    changes,
    geography,
    ingestion,
    medians,
    metrics,
    discover_queries,
    quality,
    streams,
    timelines,
    transform,
)
from roadledger.sources.csv_reports import read_reports
from roadledger.sources.tables import read_table
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.csv_to_metric_store: ingestion.CSV_METRICS_SQL,
    ingestion.csv_deliveries_to_metric_store: ingestion.DELIVERY_METRICS_SQL,
    ingestion.csv_scan: ingestion.CSV_ROUND_TRIP_SQL,
    ingestion.csv_ingest: ingestion.CSV_REPORTS_SQL,
    ingestion.evenly_spread_ingest: ingestion.CSV_REPORTS_SQL,
    ingestion.source_fallback: ingestion.SOURCE_CHOICE_SQL,
    ingestion.csv_directory_scan: ingestion.FOLDER_SCAN_SQL,
    ingestion.input_profile: ingestion.FILE_PROFILE_SQL,
    ingestion.csv_schema_inference: ingestion.INFERRED_TYPES_SQL,
    ingestion.csv_quarantine: ingestion.QUARANTINED_LINES_SQL,
    ingestion.stream_csv_ingest: ingestion.LANDED_REPORTS_SQL,
    transform.enriched_table_publish: transform.ENRICHED_TABLE_SQL,
    transform.clean_row_count: transform.CLEAN_ROW_COUNT_SQL,
    transform.parse_timestamps: transform.PARSED_TIMES_SQL,
    transform.require_start_time: transform.WITH_START_TIME_SQL,
    transform.require_location: transform.WITH_LOCATION_SQL,
    transform.require_severity: transform.WITH_SEVERITY_SQL,
    transform.known_weather: transform.KNOWN_WEATHER_SQL,
    transform.normalize_text: transform.NORMALIZED_LABELS_SQL,
    transform.numeric_columns: transform.NUMERIC_COLUMNS_SQL,
    transform.derive_year: transform.START_YEAR_SQL,
    transform.derive_month: transform.START_MONTH_SQL,
    transform.derive_hour: transform.START_HOUR_SQL,
    transform.derive_dayofweek: transform.START_DAYOFWEEK_SQL,
    transform.time_period: transform.TIME_PERIOD_SQL,
    transform.severity_category: transform.SEVERITY_CATEGORY_SQL,
    transform.rebalance: transform.RAW_REPORTS_SQL,
    transform.partition_by_key: transform.CLEAN_REPORTS_SQL,
    metrics.count_by_year: metrics.COUNT_BY_YEAR_SQL,
    metrics.count_by_month: metrics.COUNT_BY_MONTH_SQL,
    metrics.count_by_dayofweek: metrics.COUNT_BY_DAYOFWEEK_SQL,
    metrics.top_states: metrics.TOP_STATES_SQL,
    metrics.top_cities: metrics.TOP_CITIES_SQL,
    metrics.top_weather: metrics.TOP_WEATHER_SQL,
    metrics.severity_distribution: metrics.SEVERITY_DISTRIBUTION_SQL,
    metrics.time_period_distribution: metrics.TIME_PERIOD_DISTRIBUTION_SQL,
    metrics.sort_by_key: metrics.COUNT_BY_HOUR_SQL,
    metrics.sort_by_count: metrics.CITY_RANKING_SQL,
    metrics.temporal_metrics: metrics.TEMPORAL_METRICS_SQL,
    metrics.categorical_metrics: metrics.CATEGORICAL_METRICS_SQL,
    metrics.metrics_by_state: metrics.METRICS_BY_STATE_SQL,
    metrics.metric_bundle_sink: metrics.PUBLISHED_METRICS_SQL,
    metrics.cached_reuse: metrics.PUBLISHED_METRICS_SQL,
    metrics.parquet_scan: metrics.TOP_STATES_SQL,
    metrics.parquet_overwrite: metrics.TOP_CITIES_SQL,
    metrics.metric_reconciliation: metrics.METRIC_RECONCILIATION_SQL,
    metrics.chart_series: metrics.CHART_SERIES_SQL,
    quality.null_audit: quality.NULL_AUDIT_SQL,
    quality.cleaning_funnel: quality.CLEANING_FUNNEL_SQL,
    quality.rejected_rows: quality.REJECTED_ROWS_SQL,
    quality.rejected_row_repairs: quality.REPAIRED_ROWS_SQL,
    quality.strict_time_check: quality.MALFORMED_TIMES_SQL,
    quality.domain_audit: quality.DOMAIN_AUDIT_SQL,
    quality.text_audit: quality.TEXT_AUDIT_SQL,
    quality.duplicate_id_audit: quality.DUPLICATE_IDS_SQL,
    quality.duplicate_impact: quality.DUPLICATE_IMPACT_SQL,
    quality.reporting_gaps: quality.REPORTING_GAPS_SQL,
    quality.weather_label_drift: quality.WEATHER_LABEL_DRIFT_SQL,
    quality.city_spelling_variants: quality.CITY_SPELLING_VARIANTS_SQL,
    medians.impute_exact_median: medians.EXACT_MEDIAN_FILL_SQL,
    medians.impute_by_state_month: medians.STATE_MONTH_FILL_SQL,
    medians.imputation_impact: medians.IMPUTATION_IMPACT_SQL,
    breakdowns.metric_cube: breakdowns.METRIC_CUBE_SQL,
    breakdowns.place_rollup: breakdowns.PLACE_ROLLUP_SQL,
    breakdowns.top_streets_per_city: breakdowns.TOP_STREETS_PER_CITY_SQL,
    breakdowns.weekday_hour_matrix: breakdowns.WEEKDAY_HOUR_MATRIX_SQL,
    breakdowns.severity_by_weather: breakdowns.SEVERITY_BY_WEATHER_SQL,
    breakdowns.severity_by_daylight: breakdowns.SEVERITY_BY_DAYLIGHT_SQL,
    breakdowns.serious_condition_sets: breakdowns.SERIOUS_CONDITION_SETS_SQL,
    breakdowns.measure_histograms: breakdowns.MEASURE_HISTOGRAMS_SQL,
    breakdowns.measure_correlations: breakdowns.MEASURE_CORRELATIONS_SQL,
    timelines.state_rank_by_year: timelines.STATE_RANK_BY_YEAR_SQL,
    timelines.monthly_trend: timelines.MONTHLY_TREND_SQL,
    timelines.daily_spikes: timelines.DAILY_SPIKES_SQL,
    timelines.duration_percentiles: timelines.DURATION_PERCENTILES_SQL,
    timelines.peak_open_accidents: timelines.PEAK_OPEN_ACCIDENTS_SQL,
    geography.secondary_accidents: geography.SECONDARY_ACCIDENTS_SQL,
    geography.accident_chains: geography.ACCIDENT_CHAINS_SQL,
    geography.hotspot_regions: geography.HOTSPOT_REGIONS_SQL,
    changes.feed_upsert: changes.MERGED_REPORTS_SQL,
    changes.incremental_metric_refresh: changes.REFRESHED_METRICS_SQL,
    changes.month_backfill: changes.BACKFILLED_MONTHS_SQL,
    changes.report_history: changes.REPORT_HISTORY_SQL,
    changes.count_revisions: changes.COUNT_REVISIONS_SQL,
    changes.severity_revisions: changes.SEVERITY_REVISIONS_SQL,
    changes.reporting_delays: changes.REPORTING_DELAYS_SQL,
    streams.stream_clean_and_enrich: streams.ENRICHED_NEW_REPORTS_SQL,
    streams.stream_latest_report: streams.LATEST_REPORTS_SQL,
    streams.stream_metric_store: streams.NEW_REPORT_METRICS_SQL,
    streams.stream_quality_monitor: streams.FEED_HEALTH_SQL,
    streams.stream_surge_alerts: streams.SURGE_ALERTS_SQL,
    streams.stream_hourly_counts: streams.HOURLY_COUNTS_SQL,
    streams.stream_city_episodes: streams.CITY_EPISODES_SQL,
}
QUERIES_WITHOUT_SQL = [
    query for query in discover_queries().values() if query not in SQL_BY_QUERY
]


def name_of(query) -> str:
    return query.__name__


def compare(spark, query, data_dir: str) -> None:
    assert_matches_sql(
        query(spark.newSession(), data_dir), SQL_BY_QUERY[query], data_dir
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {}
    for case in cases:
        with suppress(pytest.skip.Exception):
            data_dirs[case["query"], case["tables"]] = request.getfixturevalue(
                case["tables"]
            )
    pool = ThreadPoolExecutor(4)
    yield {
        (query, tables): pool.submit(compare, spark, query, path)
        for (query, tables), path in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, request, query, tables):
    request.getfixturevalue(tables)
    comparisons[query, tables].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=name_of)
def test_query_returns_no_data_for_empty_tables(spark, empty_dir, query):
    result_rows = query(spark, empty_dir).collect()
    assert [row for row in result_rows if row.asDict().get("value_count") != 0] == []


def test_only_named_queries_set_session_time_zone(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    read_table(session, odd_dir, "accidents")
    read_reports(session, [])
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert_matches_sql(
        transform.parse_timestamps(session, odd_dir),
        transform.PARSED_TIMES_SQL,
        odd_dir,
    )
