"""Tests for parsing timestamps, dropping incomplete reports, normalizing labels and deriving features."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from roadledger import MissingColumnsError, clean_reports, count_metrics
from roadledger.functions.labels import severity_category, time_period
from roadledger.functions.times import parse_timestamp
from roadledger.session import session_settings
from tests.builders import clean, raw, report, rows, values

VALID_TIMES = {
    "2021-03-04 08:30:15": datetime(2021, 3, 4, 8, 30, 15),
    "2021-03-04T08:30:15": datetime(2021, 3, 4, 8, 30, 15),
    "2020-02-29": datetime(2020, 2, 29),
    "2021-12-31 23:59:59.999999999": datetime(2021, 12, 31, 23, 59, 59, 999999),
    "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    "2021-3-4 8:30": datetime(2021, 3, 4, 8, 30),
    "  2021-03-04 08:30 ": datetime(2021, 3, 4, 8, 30),
    "2021-03-04T08:30:00Z": datetime(2021, 3, 4, 8, 30),
    "2021-01-01 01:00:00+02:00": datetime(2020, 12, 31, 23),
    "2021-03-04T08:30+01": datetime(2021, 3, 4, 7, 30),
}
MALFORMED_TIMES = (
    *(
        "",
        " ",
        "now",
        "epoch",
        "2021",
        "2021-03",
        "08:30:00",
        "T08:30:00",
        "03/04/2021 08:30:00",
        "20210304",
    ),
    *(
        "2021-02-29",
        "2021-02-30 08:30:00",
        "2021-03-04 25:00:00",
        "2021-03-04 08:60:00",
        "2021-03-04 08:30 PM",
    ),
    *(
        "2021-03-04_08:30:00",
        "2021-03-04 08:30:00 America/Denver",
        "2021-03-04 and later",
        "2021-03-04\n",
    ),
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_iso_timestamps(spark, ansi):
    expected = VALID_TIMES | dict.fromkeys([*MALFORMED_TIMES, None])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = raw(spark, [report(start_time=text) for text in expected])
        assert (
            dict(rows(raw_df.select("start_time", parse_timestamp("start_time"))))
            == expected
        )


def test_drops_reports_missing_required_values(spark):
    incomplete = [
        report(**{name: None}) for name in ("severity", "start_time", "state", "city")
    ]
    valid = [
        report(id="blank", state="", city="  "),
        report(id="range", severity=99),
        report(id="end", end_time="?"),
    ]
    reports = clean(spark, [*incomplete, report(start_time="soon"), *valid])
    assert rows(reports, "id", "end_time") == [
        ("blank", None),
        ("range", None),
        ("end", None),
    ]


def test_preserves_duplicate_reports(spark):
    assert clean(spark, [report()] * 3).count() == 3


def test_uppercases_labels_and_trims_only_spaces(spark):
    expected = {
        " new  york ": "NEW  YORK",
        "   ": "",
        "Straße": "STRASSE",
        "é\t": "É\t",
        "\xa0a": "\xa0A",
    }
    reports = clean(spark, [report(city=city, street=city) for city in expected])
    assert rows(reports, "street", "city", "county") == [
        (text, label, None) for text, label in expected.items()
    ]


def test_maps_hours_to_time_periods(spark):
    hours = spark.range(25).selectExpr("nullif(id, 24) AS hour")
    expected = (
        ["NIGHT"] * 6
        + ["MORNING"] * 6
        + ["AFTERNOON"] * 6
        + ["EVENING"] * 4
        + ["NIGHT"] * 3
    )
    assert values(hours.withColumn("period", time_period()), "period") == expected


def test_maps_severity_codes_to_categories(spark):
    codes = spark.sql(
        "SELECT explode(array(1d, 2d, 3d, 4d, 0d, 5d, 2.5d, NULL)) AS severity"
    )
    expected = ["LOW", "MODERATE", "HIGH", "SEVERE"] + ["UNKNOWN"] * 4
    assert values(codes.withColumn("name", severity_category()), "name") == expected


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="end_time, state"):
        clean_reports(raw(spark, [report()]).drop("state", "end_time"))


def test_allows_missing_optional_columns_and_preserves_column_name_case(spark):
    raw_df = spark.createDataFrame(
        [(2, datetime(2021, 3, 7, 22), date(2021, 3, 8), " ca", "aton")],
        "Severity int, Start_Time timestamp, End_Time date, State string, City string",
    )
    [row] = clean_reports(raw_df).collect()
    assert (row.State, row.City, row.End_Time) == ("CA", "ATON", datetime(2021, 3, 8))
    assert (row.dayofweek, row.time_period) == (1, "NIGHT")


@pytest.mark.parametrize(
    "faulty",
    [
        report(start_time="nope"),
        report(start_time="nope", state=None),
        report(end_time="nope"),
    ],
)
def test_strict_mode_reports_malformed_value_even_if_unused_downstream(spark, faulty):
    with pytest.raises(PySparkException, match="malformed .*_time: 'nope'"):
        count_metrics(
            clean_reports(raw(spark, [report(), faulty]), strict=True)
        ).collect()


def test_strict_mode_allows_nulls_and_malformed_end_times_in_dropped_reports(spark):
    reports = raw(
        spark, [report(), report(start_time=None), report(city=None, end_time="nope")]
    )
    assert rows(clean_reports(reports, strict=True)) == rows(clean_reports(reports))
