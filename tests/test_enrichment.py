"""Tests for the transform stage and the eight metrics, using six reports with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from roadledger import (
    METRICS,
    Metric,
    count_metrics,
    enrich_reports,
    metric_table,
    metric_tables,
)
from roadledger.operators.layout import (
    cached,
    materialize_with_stats,
    maybe_repartition,
)
from roadledger.schema import FEATURE_COLUMNS, COLUMN_TO_HEADER
from roadledger.sources.enriched_table import publish_enriched
from tests.builders import (
    FULL_HEADER,
    raw,
    report,
    rows,
    sorted_rows,
    values,
    write_lines,
)

COLUMNS = (
    "id",
    "severity",
    "start_time",
    "state",
    "city",
    "weather_condition",
    "temperature_f",
    "lanes_blocked",
)
REPORTS = [
    ("R-1", 1, "2019-02-03 06:00:00", "nk", "Oakby", "Fair", 10.0, 1),
    ("R-2", 2, "2019-10-12 17:59:59", "NK ", "Elmton", " fair", 40.0, 2),
    ("R-3", 2, "2020-10-13 18:00:00", "TV", "Oakby", "Sleet", 20.0, None),
    ("R-4", 4, "2020-02-29", "BR", "Ashford", None, 30.0, 3),
    ("R-5", 7, "2020-12-31 23:10:00", "TV", "Yewdale", "Mist", None, 0),
    ("R-6", 3, "2020-05-05 12:00:00", None, "Oakby", "Fair", 99.0, 4),
]
EXPECTED_METRICS = {
    "accidents_by_year": [(2019, 2), (2020, 3)],
    "accidents_by_month": [(2, 2), (10, 2), (12, 1)],
    "accidents_by_dayofweek": [(1, 1), (3, 1), (5, 1), (7, 2)],
    "top_states": [("NK", 2), ("TV", 2), ("BR", 1)],
    "top_cities": [("OAKBY", 2), ("ASHFORD", 1), ("ELMTON", 1), ("YEWDALE", 1)],
    "top_weather": [("FAIR", 2), ("MIST", 1), ("SLEET", 1)],
    "severity_distribution": [
        ("MODERATE", 2),
        ("LOW", 1),
        ("SEVERE", 1),
        ("UNKNOWN", 1),
    ],
    "time_period_distribution": [
        ("NIGHT", 2),
        ("AFTERNOON", 1),
        ("EVENING", 1),
        ("MORNING", 1),
    ],
}


@pytest.fixture(scope="module")
def given(spark):
    return raw(spark, [dict(zip(COLUMNS, row)) for row in REPORTS])


@pytest.fixture(scope="module")
def enriched(given):
    return enrich_reports(given).reports


def test_features_are_appended_after_input_columns(given, enriched):
    assert enriched.columns == [*given.columns, *FEATURE_COLUMNS]
    assert rows(enriched, *FEATURE_COLUMNS) == [
        (2019, 2, 6, 1, "MORNING", "LOW"),
        (2019, 10, 17, 7, "AFTERNOON", "MODERATE"),
        (2020, 10, 18, 3, "EVENING", "MODERATE"),
        (2020, 2, 0, 7, "NIGHT", "SEVERE"),
        (2020, 12, 23, 5, "NIGHT", "UNKNOWN"),
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_nulls_are_imputed_with_lower_median_of_clean_reports(given, exact):
    result = enrich_reports(given, exact=exact)
    assert result.clean_rows == 5
    assert values(result.reports, "temperature_f") == [10.0, 40.0, 20.0, 30.0, 20.0]
    assert values(result.reports, "lanes_blocked") == [1.0, 2.0, 1.0, 3.0, 0.0]
    assert result.medians["humidity_pct"] is None


def test_types_after_enrichment(enriched):
    types = dict(enriched.dtypes)
    assert [types[name] for name in ("severity", "lanes_blocked", "distance_mi")] == [
        "double"
    ] * 3
    assert (types["traffic_volume"], types["year"]) == ("bigint", "int")
    assert types["start_time"] == types["end_time"] == "timestamp"


def test_csv_header_names_work_as_column_names(given):
    reports = enrich_reports(given.withColumnsRenamed(COLUMN_TO_HEADER)).reports
    assert values(reports, "Temperature(F)")[-1] == 20.0
    assert {
        name: rows(df) for name, df in metric_tables(count_metrics(reports)).items()
    } == EXPECTED_METRICS


def test_enriches_dataframe_from_spark_csv_reader(spark, tmp_path):
    line = "R-1,3,2021-03-04 08:30:00,2021-03-04 09:00:00,aa,Aton,Lake ,Rain,50,80,29.9,10,3.5,0,Day,Day,Day"
    input_df = spark.read.csv(
        write_lines(tmp_path / "reports.csv", FULL_HEADER, line),
        header=True,
        inferSchema=True,
    )
    reports, clean_rows, medians = enrich_reports(input_df)
    assert (clean_rows, medians["Humidity(%)"]) == (1, 80.0)
    assert rows(
        metric_table(reports, Metric("top_counties", "county", "County", limit=5))
    ) == [("LAKE", 1)]


def test_enrichment_is_idempotent(enriched):
    assert rows(enrich_reports(enriched).reports) == rows(enriched)


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.name)
def test_metric_table_has_two_columns_and_ordered_rows(enriched, metric):
    df = metric_table(enriched, metric)
    assert df.dtypes == [
        (metric.heading, metric.key_type),
        ("Total_Accidents", "bigint"),
    ]
    assert rows(df) == EXPECTED_METRICS[metric.name]


def test_repartitions_by_year_and_state_when_requested(spark):
    reports = [
        report(state=f"S{i % 5}", start_time=f"202{i % 2}-01-01") for i in range(100)
    ]
    df = enrich_reports(raw(spark, reports), partitions=16).reports.withColumn(
        "partition", F.spark_partition_id()
    )
    assert df.rdd.getNumPartitions() == 16
    assert len(set(rows(df, "year", "state", "partition"))) == 10


def test_repartitions_evenly_when_requested(spark):
    df = maybe_repartition(spark.range(0, 160, numPartitions=1), 16)
    assert df.rdd.glom().map(len).collect() == [10] * 16
    assert materialize_with_stats(df)[1] == (160, 1, 16)


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_publish_overwrites_table_and_preserves_state_values(spark, enriched, tmp_path):
    (tmp_path / "notes.txt").touch()
    publish_enriched(enriched, str(tmp_path))
    states = ["", "A\t", "A/B=C"]
    published_df = publish_enriched(
        enrich_reports(raw(spark, [report(state=s) for s in states])).reports,
        str(tmp_path),
    )
    assert sorted_rows(published_df, "year", "state") == [
        (2021, state) for state in states
    ]
    assert set(published_df.columns) == set(enriched.columns)
    assert (tmp_path / "notes.txt").exists()
