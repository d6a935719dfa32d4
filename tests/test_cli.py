"""End-to-end tests for the CLI commands, from input files to output files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from roadledger.cli import main
from roadledger.schema import MEASURES
from roadledger.session import session_settings
from roadledger.sources.monthly_table import MonthlyTable
from roadledger.sources.report_table import ReportTable
from roadledger.streaming.reports import read_enriched_reports
from tests.builders import (
    SHORT_HEADER,
    make_message,
    report,
    rows,
    sorted_rows,
    write_lines,
    write_rows,
)

VALID_LINE = "R-1,2,2021-03-04 08:30:00,2021-03-04 09:00:00,aa,Aton,Rain"


def read(path) -> list[tuple]:
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command with ``tmp_path/in`` as input and ``tmp_path/out`` as output."""
    return lambda *args: main(
        [
            *args,
            "--input-dir",
            str(tmp_path / "in"),
            "--output-dir",
            str(tmp_path / "out"),
        ]
    )


@pytest.fixture
def snapshot(tmp_path) -> str:
    return write_rows(
        tmp_path / "snapshot.parquet",
        "accidents",
        [report(temperature_f=50.0), report(id="R-2")],
    )


@pytest.fixture
def messages(tmp_path) -> str:
    records = [
        make_message(1, "2023-07-01", "withdraw"),
        make_message(2, "2023-07-01", id="R-3", state="BB"),
    ]
    write_rows(tmp_path / "messages" / "part-1.parquet", "accident_feed", records)
    return str(tmp_path / "messages")


@pytest.mark.parametrize(
    "options", [[], ["--infer-types"], ["--strict", "--multi-line"]], ids=str
)
def test_metrics_from_csv_file(run, spark, tmp_path, caplog, options):
    lines = (
        f"{SHORT_HEADER},Extra",
        f"{VALID_LINE},x",
        "R-2,high,2021-03-04,,BB,Beton,,x",
    )
    write_lines(tmp_path / "in" / "reports.csv", *lines)
    write_lines(tmp_path / "in" / "other.csv", *lines)
    assert run("metrics", *options) == 0
    assert read(tmp_path / "out" / "top_states.parquet") == [("AA", 1)]
    assert "1 input files, 8 input columns, 2 input rows, 1 clean rows" in caplog.text
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_metrics_and_charts_from_fallback_dir(run, tmp_path):
    write_lines(tmp_path / "in" / "reports.csv")
    for name in ("a.csv", "b.csv"):
        write_lines(tmp_path / "mirror" / name, SHORT_HEADER, VALID_LINE)
    assert run("metrics", "--fallback-dir", str(tmp_path / "mirror")) == 0
    assert read(tmp_path / "out" / "accidents_by_year.parquet") == [(2021, 2)]
    assert main(["charts", str(tmp_path / "out")]) == 0
    assert len(list((tmp_path / "out" / "charts").glob("*.svg"))) == 8


@pytest.mark.parametrize(
    "lines, error",
    [
        ([], "no CSV data"),
        (
            [SHORT_HEADER.replace("State", "Region"), VALID_LINE],
            "lacks required columns: State",
        ),
        (
            [SHORT_HEADER, VALID_LINE, "R-2,2,2021-03-04,later,AA,Aton,Rain"],
            "malformed end_time: 'later'",
        ),
    ],
)
def test_failed_run_returns_1_and_writes_no_output(run, tmp_path, caplog, lines, error):
    write_lines(tmp_path / "in" / "reports.csv", *lines)
    assert run("metrics", "--strict") == 1
    assert error in caplog.text
    assert not (tmp_path / "out").exists()


def test_metrics_skips_unrelated_files_and_handles_reordered_columns(
    run, tmp_path, caplog
):
    write_lines(tmp_path / "in" / "README.txt", "Deliveries by year.")
    write_lines(tmp_path / "in" / "stations.csv", "Name,Height", "Hilltop,300")
    write_lines(tmp_path / "in" / "2021" / "a.csv", SHORT_HEADER, VALID_LINE)
    reordered_lines = SHORT_HEADER.replace(
        "State,City", "City,State"
    ), VALID_LINE.replace("aa,Aton", "Beton,bb")
    write_lines(tmp_path / "in" / "2021" / "b.csv", *reordered_lines)
    assert run("metrics") == 0
    assert read(tmp_path / "out" / "top_states.parquet") == [("AA", 1), ("BB", 1)]
    assert "README.txt" in caplog.text and "stations.csv" in caplog.text


@pytest.mark.parametrize("types", ["--infer-types", "--no-infer-types"])
def test_rejects_partial_timestamps_with_or_without_type_inference(
    run, tmp_path, caplog, types
):
    write_lines(
        tmp_path / "in" / "reports.csv",
        SHORT_HEADER,
        VALID_LINE,
        "R-2,2,08:30:00,,A,B,",
        "R-3,2,2019-07,,A,B,",
    )
    assert run("metrics", types, "--strict") == 1
    assert "malformed start_time: '08:30:00'" in caplog.text
    assert run("metrics", types) == run("enrich", types) == 0
    assert read(tmp_path / "out" / "accidents_by_year.parquet") == [(2021, 1)]
    assert len(read(tmp_path / "out" / "enriched_reports.parquet")) == 1


def test_enrich_infers_types_and_imputes_extra_columns_by_default(
    run, tmp_path, caplog
):
    lines = f"{VALID_LINE},0.5", f"{VALID_LINE},", "R-2,,,,,,,9"
    write_lines(tmp_path / "in" / "reports.csv", f"{SHORT_HEADER},Distance(mi)", *lines)
    assert run("enrich") == 0
    assert pq.read_table(tmp_path / "out" / "enriched_reports.parquet")[
        "Distance(mi)"
    ].to_pylist() == [0.5, 0.5]
    assert "8 input columns, 3 input rows, 2 clean rows" in caplog.text


def test_check_distinguishes_file_header_from_repeated_header(spark, tmp_path, caplog):
    # These malformed lines are synthetic test data.
    malformed_lines = (SHORT_HEADER, "", "R-2,2", "R-3,high,2021-03-04,,AA,Aton,")
    write_lines(
        tmp_path / "in" / "long.csv",
        SHORT_HEADER,
        *[VALID_LINE] * 100,
        *malformed_lines,
    )
    write_lines(tmp_path / "in" / "more" / "bare.csv", "ID,State")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert main(["check", str(tmp_path / "in"), str(tmp_path / "report")]) == 0
    assert sorted(row[2:] for row in read(tmp_path / "report" / "files.parquet")) == [
        (2, 0, 0, 0, 0, "Severity,Start_Time,End_Time,City,Weather_Condition"),
        (7, 103, 1, 1, 0, ""),
    ]
    reasons = pq.read_table(tmp_path / "report" / "lines")["reason"].to_pylist()
    assert Counter(reasons) == {
        None: 100,
        "stray_header": 1,
        "field_count": 1,
        "bad_severity": 1,
    }
    assert "'stray_header': 1" in caplog.text


def test_enrich_does_not_require_weather_column(run, tmp_path):
    lines = (
        "Severity,Start_Time,End_Time,State,City,Humidity(%)",
        "2,2021-03-04,,a,b,40",
        "2,2021-03-05,,a,b,",
    )
    write_lines(tmp_path / "in" / "any name.csv", *lines)
    assert run("enrich", "--exact-medians") == 0
    assert pq.read_table(tmp_path / "out" / "enriched_reports.parquet")[
        "humidity_pct"
    ].to_pylist() == [40.0, 40.0]


def test_merge(spark, tmp_path, snapshot, messages):
    table_path = str(tmp_path / "table")
    for _ in range(2):
        assert main(["merge", table_path, messages, "--create-from", snapshot]) == 0
    assert sorted_rows(ReportTable.open(spark, table_path).read(), "id", "feed_id") == [
        ("R-2", None),
        ("R-3", 2),
    ]


def test_backfill(spark, tmp_path, snapshot, messages):
    table_path = str(tmp_path / "table")
    assert main(["backfill", table_path, messages, "--create-from", snapshot]) == 0
    assert sorted_rows(MonthlyTable(spark, table_path).read(), "id") == [
        ("R-1",),
        ("R-2",),
        ("R-3",),
    ]


@pytest.mark.parametrize("command", ["merge", "backfill"])
def test_partially_created_table_is_not_loaded_or_deleted(
    spark, tmp_path, snapshot, messages, caplog, command
):
    orphan_file = tmp_path / "table" / "snapshot" / "part-0.parquet"
    write_rows(orphan_file, "accidents", [report()])
    assert (
        main([command, str(tmp_path / "table"), messages, "--create-from", snapshot])
        == 1
    )
    assert "creation did not finish" in caplog.text
    assert orphan_file.exists()


def test_refresh(spark, tmp_path, snapshot, messages):
    assert (
        main(
            [
                "refresh",
                snapshot,
                messages,
                str(tmp_path / "state"),
                "--output-dir",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert read(tmp_path / "out" / "top_states.parquet") == [("AA", 1), ("BB", 1)]


def test_stream(spark, tmp_path, snapshot, messages):
    command = ["stream", "enrich", messages, str(tmp_path / "job")]
    assert main(command) == 1
    assert main([*command, "--history", snapshot]) == 0
    assert rows(
        read_enriched_reports(spark, str(tmp_path / "job")), "id", "temperature_f"
    ) == [("R-3", 50.0)]


@pytest.mark.parametrize(
    "model, column",
    [
        ("severity", "probability"),
        ("duration", "predicted_minutes"),
        ("regimes", "regime"),
    ],
)
def test_trained_model_scores_report_with_unseen_labels(
    spark, sample_dir, tmp_path, model, column
):
    record = report(weather_condition="Unheard Of", **dict.fromkeys(MEASURES, 1.0))
    reports_path = write_rows(tmp_path / "new.parquet", "accidents", [record])
    model_dir = str(tmp_path / "model")
    assert main(["train", model, f"{sample_dir}/accidents.parquet", model_dir]) == 0
    assert main(["score", model, reports_path, model_dir, str(tmp_path)]) == 0
    [prediction] = pq.read_table(tmp_path / f"{model}.parquet")[column].to_pylist()
    assert prediction >= 0


def test_train_fails_without_reports_before_holdout_year(
    spark, tmp_path, snapshot, caplog
):
    assert (
        main(
            [
                "train",
                "severity",
                snapshot,
                str(tmp_path / "model"),
                "--held-out-from",
                "2000",
            ]
        )
        == 1
    )
    assert "no reports before 2000" in caplog.text


def test_query(spark, tmp_path, capsys):
    write_rows(tmp_path / "accidents.parquet", "accidents", [report()])
    assert main(["query", "top_cities", str(tmp_path)]) == 0
    assert "ATON" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "top_cities",
                str(tmp_path),
                "--output-dir",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert read(tmp_path / "out" / "top_cities.parquet") == [("ATON", 1)]


def test_diff_lists_changes_between_releases(spark, snapshot, tmp_path):
    new_snapshot = write_rows(
        tmp_path / "later.parquet",
        "accidents",
        [report(temperature_f=51.0), report(id="R-3")],
    )
    assert main(["diff", snapshot, new_snapshot, str(tmp_path / "out")]) == 0
    assert sorted(read(tmp_path / "out" / "differences.parquet")) == [
        ("R-1", "changed", 1, 1, "temperature_f"),
        ("R-2", "removed", 1, 0, None),
        ("R-3", "added", 0, 1, None),
    ]
