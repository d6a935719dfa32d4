"""Edge-case tests for the audit and breakdown queries, using small inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from roadledger.plans import breakdowns, ingestion, medians, metrics, quality, timelines
from tests.builders import report, sorted_rows, write_tables

NAN = math.nan


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given reports and any additional tables."""
    return lambda query, accidents=(), **tables: query(
        spark, write_tables(tmp_path, accidents=accidents, **tables)
    )


def close(expected: list[tuple]) -> list:
    return [pytest.approx(row) for row in expected]


def test_null_audit(run):
    records = [
        report(temperature_f=NAN, humidity_pct=50.0),
        report(state=""),
        report(start_time="soon", temperature_f=70.0),
        report(severity=None, city=None, lanes_blocked=1),
    ]
    actual = {
        name: tuple(counts)
        for name, *counts in sorted_rows(run(quality.null_audit, records))
    }
    all_null_cols = "pressure_in visibility_mi wind_speed_mph precipitation_in start_lat start_lng distance_mi".split()
    assert actual == dict.fromkeys(all_null_cols, (4, 2, 0, 2)) | {
        "severity": (1, 0, 0, 0),
        "start_time": (0, 0, 0, 0),
        "state": (0, 0, 0, 0),
        "city": (1, 0, 0, 0),
        "temperature_f": (2, 1, 1, 1),
        "humidity_pct": (3, 1, 0, 0),
        "lanes_blocked": (3, 2, 0, 2),
    }


def test_domain_audit(run):
    records = [
        report(state=" aa", weather_condition="rain"),
        report(state=" ", severity=5),
        report(state="Z", city=None),
    ]
    pairs = [
        ("state", "AA"),
        ("state", "BB"),
        ("weather_condition", "Rain"),
        ("severity_category", "MODERATE"),
    ]
    allowed = [
        {"column_name": column, "allowed_value": value} for column, value in pairs
    ]
    assert sorted_rows(run(quality.domain_audit, records, allowed_values=allowed)) == [
        ("severity_category", "MODERATE", 1, True),
        ("severity_category", "UNKNOWN", 1, False),
        ("state", "", 1, False),
        ("state", "AA", 1, True),
        ("time_period", "MORNING", 2, False),
        ("weather_condition", "RAIN", 1, False),
    ]


def test_text_audit(run):
    records = [
        report(city="Straße ", county=""),
        report(city="\tX", county=" "),
        report(city="Y ", severity=None),
    ]
    assert sorted_rows(run(quality.text_audit, records)) == [
        ("clean", "city", "\tX", 1, False),
        ("clean", "city", "STRASSE", 1, True),
        ("clean", "state", "AA", 2, True),
        ("raw", "city", "\tX", 1, False),
        ("raw", "city", "Straße ", 1, False),
        ("raw", "city", "Y ", 1, False),
        ("raw", "county", " ", 1, False),
        ("raw", "state", "AA", 3, True),
    ]


def test_cleaning_funnel(run):
    invalid = report(start_time="2021-02-30", state=None, severity=None)
    records = [
        invalid,
        report(city=None),
        report(severity=None),
        report(severity=99),
        report(weather_condition=""),
    ]
    assert sorted_rows(run(quality.cleaning_funnel, records)) == [
        (1, "start_time", 5, 1, 4, 1),
        (2, "location", 4, 1, 3, 2),
        (3, "severity", 3, 1, 2, 2),
        (4, "weather", 2, 1, 1, 4),
    ]


def test_rejected_rows(run):
    nulls = report(start_time=None, state=None, city=None, severity=None)
    records = [
        nulls,
        *[report(id="R-2", start_time="", state=" a")] * 2,
        report(state="", severity=0, end_time="never"),
    ]
    assert sorted_rows(run(quality.rejected_rows, records)) == [
        (
            "R-1",
            None,
            None,
            None,
            None,
            "null_start_time,null_state,null_city,null_severity",
        ),
        *[("R-2", 2, "", " a", "Aton", "bad_start_time")] * 2,
    ]


def test_strict_time_check(run):
    records = [
        report(id="R-9", end_time="03/04/2021"),
        report(id="R-10", end_time="03/04/2021", city=None),
        report(id="R-3", start_time="2021-03-04 25:00:00", end_time=""),
        report(start_time=" 2021-03-04T08:30:00+01:00 "),
        report(start_time=None),
    ]
    assert sorted_rows(run(quality.strict_time_check, records)) == [
        ("end_time", "", 1, 0, "R-3"),
        ("end_time", "03/04/2021", 2, 1, "R-10"),
        ("start_time", "2021-03-04 25:00:00", 1, 1, "R-3"),
    ]


def test_duplicate_impact(run):
    records = [
        *[report()] * 3,
        report(id="R-2"),
        report(state="BB", start_time="2021-03-05"),
    ]
    assert sorted_rows(
        run(quality.duplicate_impact, records)
        .filter("metric = 'top_states'")
        .drop("metric")
    ) == [
        ("AA", 4, 2, 1, 0.5),
        ("BB", 1, 0, 2, 1.0),
    ]


def test_csv_schema_inference(run):
    columns = {
        "int": ["+007", '"2147483647"'],
        "bigint": ["1", "2147483648"],
        "double": ["NaN", "9223372036854775808"],
        "date": ["2021-02-28", ""],
        "timestamp": ["2021-02-28", "2021-02-28T08:30:00"],
        "boolean": ["TRUE", "false"],
        "string": ["2021-02-28", "2021-02-30"],
    }
    file = {
        "file_id": 1,
        "delivery": "d",
        "is_primary": True,
        "header_line": ",".join([*columns, "unused"]),
    }
    lines = [
        {"line_id": i, "file_id": 1, "line_text": ",".join(row)}
        for i, row in enumerate(zip(*columns.values()))
    ]
    assert sorted_rows(
        run(ingestion.csv_schema_inference, csv_files=[file], csv_lines=lines).drop(
            "file_id"
        )
    ) == [
        (1, "int", "int", 2),
        (2, "bigint", "bigint", 2),
        (3, "double", "double", 2),
        (4, "date", "date", 1),
        (5, "timestamp", "timestamp", 2),
        (6, "boolean", "boolean", 2),
        (7, "string", "string", 2),
        (8, "unused", "string", 0),
    ]


def test_weather_label_drift(run):
    labels = {
        2018: ["fair", "rain"],
        2019: ["clear", "clear", "clear", "rain", None],
        2020: [None],
        2021: ["rain"],
    }
    records = [
        report(start_time=f"{year}-01-01", weather_condition=label)
        for year in labels
        for label in labels[year]
    ]
    assert sorted_rows(run(quality.weather_label_drift, records)) == [
        (2019, "CLEAR", 3, 0, 0.75, 0.0, 0.75),
        (2019, "FAIR", 0, 1, 0.0, 0.5, 0.75),
        (2019, "RAIN", 1, 1, 0.25, 0.5, 0.75),
    ]


def test_metrics_by_state(run):
    records = [report(city=city, start_time="2021-10-03") for city in "ABCDEFGHIJK"]
    result_df = run(
        metrics.metrics_by_state,
        [*records, report(city="K", start_time="2021-02-01"), report(state="BB")],
    )
    assert sorted_rows(
        result_df.filter("state = 'AA' AND metric <> 'top_cities'").drop("state")
    ) == [
        ("accidents_by_dayofweek", "1", 11, 1),
        ("accidents_by_dayofweek", "2", 1, 2),
        ("accidents_by_month", "10", 11, 2),
        ("accidents_by_month", "2", 1, 1),
        ("accidents_by_year", "2021", 12, 1),
        ("severity_distribution", "MODERATE", 12, 1),
        ("time_period_distribution", "NIGHT", 12, 1),
    ]
    cities = sorted_rows(
        result_df.filter("metric = 'top_cities'"), "state", "position", "metric_key"
    )
    assert [city for _, _, city in cities] == [*"KABCDEFGHI", "ATON"]


def test_metric_cube(run):
    cube = run(
        breakdowns.metric_cube, [report(), report(), report(state=" ", severity=0)]
    )
    assert cube.count() == 4 * 7
    assert sorted_rows(
        cube.filter("year = 2021 AND time_period IS NULL").drop("year", "time_period")
    ) == [
        (None, None, 3),
        (None, "MODERATE", 2),
        (None, "UNKNOWN", 1),
        ("", None, 1),
        ("", "UNKNOWN", 1),
        ("AA", None, 2),
        ("AA", "MODERATE", 2),
    ]


def test_place_rollup(run):
    records = [
        report(severity=3),
        report(city="B", severity=5),
        report(county=" "),
        report(county="", severity=4),
    ]
    assert sorted_rows(run(breakdowns.place_rollup, records)) == [
        (0, None, None, None, 4, 2, 1.0),
        (1, "AA", None, None, 4, 2, 1.0),
        (2, "AA", None, None, 2, 1, 0.5),
        (2, "AA", "", None, 2, 1, 0.5),
        (3, "AA", None, "ATON", 1, 1, 0.5),
        (3, "AA", None, "B", 1, 0, 0.5),
        (3, "AA", "", "ATON", 2, 1, 1.0),
    ]


def test_top_streets_per_city(run):
    records = [
        *(report(street=street) for street in [*"ABCDEFGHIJÉ", " é", None, " "]),
        report(state="BB", street="Z"),
    ]
    assert sorted_rows(run(breakdowns.top_streets_per_city, records).drop("city")) == [
        *[
            ("AA", street, position, 1, 14)
            for position, street in enumerate("ABCDEFGHI", 2)
        ],
        ("AA", "É", 1, 2, 14),
        ("BB", "Z", 1, 1, 1),
    ]


def test_weekday_hour_matrix(run):
    sunday_records = [
        *[report(start_time="2021-03-07")] * 3,
        report(start_time="2021-03-07 21:59:59", severity=4),
    ]
    matrix_df = run(breakdowns.weekday_hour_matrix, sunday_records)
    assert matrix_df.count() == 168
    assert sorted_rows(
        matrix_df.filter("(dayofweek, hour) IN ((1, 0), (1, 21), (1, 22), (2, 6))")
    ) == [
        (1, 0, "NIGHT", 3, 0, 0.75),
        (1, 21, "EVENING", 1, 1, 0.25),
        (1, 22, "NIGHT", 0, 0, 0.0),
        (2, 6, "MORNING", 0, 0, None),
    ]


def test_severity_by_weather(run):
    cases = [("snow", 3), ("Snow ", 4), ("snow", 1), ("snow", 99), ("", 2), (None, 4)]
    records = [
        report(weather_condition=weather, severity=severity)
        for weather, severity in cases
    ]
    assert sorted_rows(run(breakdowns.severity_by_weather, records)) == close(
        [("", 1, 0, 1, 0, 0, 0, 0.0, 0.0), ("SNOW", 4, 1, 0, 1, 1, 1, 0.5, 1.25)]
    )


def test_severity_by_daylight(run):
    cases = [
        ("day", "Night", "Night"),
        ("Night", " Day", "Night"),
        ("Night", "Night", "Day"),
        ("Day", "Day", None),
        *[("Night", "Night", "Night")] * 2,
    ]
    records = [
        report(sunrise_sunset=sun, civil_twilight=civil, nautical_twilight=nautical)
        for sun, civil, nautical in cases
    ]
    records[-1]["severity"] = 4
    assert sorted_rows(
        run(breakdowns.severity_by_daylight, records).drop("time_period")
    ) == [
        ("CIVIL", "MODERATE", 1, 1.0),
        ("DARK", "MODERATE", 1, 0.5),
        ("DARK", "SEVERE", 1, 0.5),
        ("DAY", "MODERATE", 1, 1.0),
        ("NAUTICAL", "MODERATE", 1, 1.0),
        ("UNKNOWN", "MODERATE", 1, 1.0),
    ]


def test_serious_condition_sets(run):
    records = [
        *[report(state="")] * 397,
        *[report(state="", junction=True, severity=3)] * 2,
        report(state="ZZ"),
    ]
    assert sorted_rows(run(breakdowns.serious_condition_sets, records)) == close(
        [
            ("junction=true", 1, 2, 2, 200.0),
            ("period=MORNING", 1, 400, 2, 1.0),
            ("period=MORNING|junction=true", 2, 2, 2, 200.0),
        ]
    )


def test_measure_histograms(run):
    records = [
        report(temperature_f=value) for value in (-0.1, 0.0, 9.99, 10.0, NAN, None)
    ]
    records.append(report(temperature_f=2e15, precipitation_in=0.25, severity=3))
    assert sorted_rows(run(breakdowns.measure_histograms, records)) == [
        ("precipitation_in", 2, 0.25, 1, 1),
        ("temperature_f", -1, -10.0, 1, 0),
        ("temperature_f", 0, 0.0, 2, 0),
        ("temperature_f", 1, 10.0, 1, 0),
    ]


def test_measure_correlations(run):
    cases = [
        (1, 1.0, 30.0),
        (2, 3.0, 30.0),
        (3, 2.0, None),
        (99, 50.0, None),
        (4, math.inf, None),
    ]
    records = [
        report(severity=severity, temperature_f=temp, pressure_in=pressure)
        for severity, temp, pressure in cases
    ]
    correlations_df = run(breakdowns.measure_correlations, records)
    assert (
        correlations_df.filter("pair_count = 0 AND correlation IS NULL").count() == 18
    )
    assert sorted_rows(correlations_df.filter("pair_count > 0")) == close(
        [
            ("pressure_in", "severity", 2, None),
            ("pressure_in", "temperature_f", 2, None),
            ("severity", "temperature_f", 3, 0.5),
        ]
    )


def test_state_rank_by_year(run):
    states = {2018: "ABCDEFGHIJK", 2019: "KKAZ", 2021: "K"}
    records = [
        report(start_time=f"{year}-06-01", state=state)
        for year in states
        for state in states[year]
    ]
    ranks = run(timelines.state_rank_by_year, records)
    assert [
        state
        for _, state in sorted_rows(ranks.filter("year = 2018"), "position", "state")
    ] == [*"ABCDEFGHIJ"]
    assert sorted_rows(ranks.filter("year > 2018")) == [
        (2019, "A", 2, 1, 0.25, 1, 1),
        (2019, "K", 1, 2, 0.5, 11, 1),
        (2019, "Z", 3, 1, 0.25, None, 0),
        (2021, "K", 1, 1, 1.0, None, 0),
    ]


def test_monthly_trend(run):
    months = ["2020-01", "2020-01", "2021-01", "2021-01", "2021-01"]
    records = [
        *(report(start_time=f"{month}-15") for month in months),
        report(state="BB", start_time="2021-02-28"),
    ]
    trend = run(timelines.monthly_trend, records)
    assert trend.count() == 2 * 14
    assert sorted_rows(
        trend.filter("state = 'AA' AND month_start >= '2020-11-01'").drop("state")
    ) == [
        (date(2020, 11, 1), 0, None, None, None),
        (date(2020, 12, 1), 0, None, None, 2),
        (date(2021, 1, 1), 3, 2, 0.5, 3),
        (date(2021, 2, 1), 0, 0, None, 3),
    ]


def test_duration_percentiles(run):
    end_times = [
        *(f"2021-03-04 08:30:0{second}.9" for second in range(10)),
        "2021-03-04 08:29:59.9",
        "later",
    ]
    records = [
        *(report(end_time=end_time) for end_time in end_times),
        report(severity=1),
    ]
    assert sorted_rows(run(timelines.duration_percentiles, records)) == [
        ("AA", "LOW", 1, 0, None, None, None, None),
        ("AA", "MODERATE", 12, 10, 4, 8, 9, 4.5),
    ]


def test_imputation_impact(run):
    readings = {2019: [10.0, NAN], 2020: [30.0, None], 2021: [None]}
    records = [
        report(start_time=f"{year}-06-01", temperature_f=value)
        for year in readings
        for value in readings[year]
    ]
    result_df = run(medians.imputation_impact, records)
    assert sorted_rows(
        result_df.filter("measure = 'temperature_f'").drop("measure")
    ) == close(
        [
            (2019, 2, 0, 10.0, 10.0, 0.0, 10.0, 0.0),
            (2020, 2, 1, 10.0, 30.0, 0.0, 20.0, 10.0),
            (2021, 1, 1, 10.0, None, None, 10.0, 0.0),
        ]
    )
    all_null_measure_df = result_df.filter(
        "measure = 'humidity_pct' AND year = 2021"
    ).drop("measure")
    assert sorted_rows(all_null_measure_df) == [
        (2021, 1, 1, None, None, None, None, None)
    ]
