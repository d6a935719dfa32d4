"""Tests for reading and writing CSV deliveries. The malformed lines are synthetic."""

import gzip
import math
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roadledger.jobs.tree_load import load_csv_directory
from roadledger.operators.csv_checks import validate_lines
from roadledger.plans.ingestion import csv_directory_scan, csv_ingest
from roadledger.schema import REPORT_COLUMNS
from roadledger.sources.csv_archive import read_archive, restore_archive
from roadledger.sources.csv_reports import (
    Delivery,
    HeaderMismatchError,
    classify_files_by_header,
    choose_source,
    list_files,
    read_with_inferred_schema,
    read_reports,
    infer_extra_column_types,
    write_reports,
)
from roadledger.sources.quarantine import write_validated_lines
from tests.builders import (
    SHORT_HEADER,
    raw,
    report,
    rows,
    sorted_rows,
    values,
    write_lines,
    write_tables,
)


def read_folder(spark, folder, **options):
    return read_reports(spark, list_files(spark, str(folder)), **options)


def test_columns_are_matched_by_name_across_layouts(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "ID,State,City", "R-1,AA,Aton")
    write_lines(
        tmp_path / "b [2].csv",
        "\N{BYTE ORDER MARK}City,Zipcode,ID,City,state",
        "Beton,00123,R-2,Other,xx",
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"ID,State\r\nR-3,CC\r\n"))
    write_lines(tmp_path / "_SUCCESS", "ID", "hidden")
    write_lines(tmp_path / "zero.csv")
    assert sorted_rows(
        read_folder(spark, tmp_path), "id", "state", "city", "Zipcode"
    ) == [
        ("R-1", "AA", "Aton", None),
        ("R-2", None, "Beton", "00123"),
        ("R-3", "CC", None, None),
    ]


def test_distributed_header_read_matches_driver_read(spark, tmp_path, monkeypatch):
    write_lines(tmp_path / "long.csv", "ID,City", *["R-1,Aton"] * 200_000)
    write_lines(tmp_path / "é [1] 100%20+.csv", "\N{BYTE ORDER MARK}City,ID")
    write_lines(tmp_path / "blank header.csv", "", "R-2")
    write_lines(tmp_path / "zero.csv")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"ID,State\r\nR-3,CC\r\n"))
    driver_listing = list_files(spark, str(tmp_path))
    monkeypatch.setattr("roadledger.sources.csv_reports.HEADERS_WITHOUT_A_JOB", 2)
    monkeypatch.delattr("roadledger.sources.files.Files.first_line")
    assert list_files(spark, str(tmp_path)) == driver_listing


def test_malformed_lines_are_kept_with_nulls(spark, tmp_path):
    expected_by_line = {
        "R-1,2, padded ": ("R-1", 2, " padded "),
        '"R-2","+3","a ""b"", c"': ("R-2", 3, 'a "b", c'),
        'R-3,high,""': ("R-3", None, None),
        "R-4,2147483648": ("R-4", None, None),
        "R-5,1,Aton,surplus": ("R-5", 1, "Aton"),
        "ID,Severity,City": ("ID", None, "City"),
    }
    write_lines(tmp_path / "a.csv", "ID,Severity,City", "", *expected_by_line, "   ")
    assert rows(read_folder(spark, tmp_path), "id", "severity", "city") == list(
        expected_by_line.values()
    )


def test_measures_accept_only_decimal_numbers_and_nan(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "Temperature(F)",
        "NaN",
        "-1.5e2",
        " 7 ",
        ".5",
        "1d",
        "0x10",
        "Infinity",
        "warm",
    )
    first, *others = values(read_folder(spark, tmp_path), "temperature_f")
    assert math.isnan(first)
    assert others == [-150.0, 7.0, 0.5, None, None, None, None]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    cities = [
        " padded ",
        "  ",
        'a "b", c',
        '"',
        "back\\",
        "two\nlines",
        "cr\rlf\r\nend",
        "\t",
        "#1",
        "null",
        "é🚗",
    ]
    write_reports(
        raw(spark, [report(id=city, city=city) for city in cities]),
        str(tmp_path / "reports.csv"),
    )
    reloaded_df = read_folder(spark, tmp_path, multiLine="true")
    assert sorted_rows(reloaded_df, "id", "city", "severity") == [
        (city, city, 2) for city in sorted(cities)
    ]


def test_large_partition_is_split_into_files_preserving_line_breaks(spark, tmp_path):
    row_count = 500_000
    path = str(tmp_path / "reports.csv")
    write_reports(
        spark.range(row_count, numPartitions=1).withColumn("city", F.lit("two\nlines")),
        path,
    )
    df = read_with_inferred_schema(spark, [path], multiLine="true")
    assert df.dtypes == [("id", "int"), ("city", "string")]
    assert rows(df.groupBy("city").agg(F.count("*"), F.count_distinct("id"))) == [
        ("two\nlines", row_count, row_count)
    ]
    assert (
        max(values(df.groupBy("_metadata.file_path").count(), "count")) < row_count / 2
    )


def test_inferred_types(spark, tmp_path):
    header = "Severity,Start_Time,Zipcode,Remarks"
    path = write_lines(
        tmp_path / "a.csv",
        header,
        "2,2021-03-04 08:30:00,01234,",
        "high,2021-03-05 00:00:00,5,",
    )
    df = read_with_inferred_schema(spark, [path])
    assert df.dtypes == [
        ("severity", "int"),
        ("start_time", "timestamp"),
        ("Zipcode", "int"),
        ("Remarks", "string"),
    ]
    assert rows(df) == [
        (2, datetime(2021, 3, 4, 8, 30), 1234, None),
        (None, datetime(2021, 3, 5), 5, None),
    ]


def test_schema_inference_fails_on_mismatched_column_order(spark, tmp_path):
    paths = [
        write_lines(tmp_path / f"{header}.csv", header, "x,y")
        for header in ("State,City", "City,State")
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_with_inferred_schema(spark, paths).collect()


@pytest.mark.parametrize(
    "primary_lines, fallback_lines, kind",
    [
        ([SHORT_HEADER], [SHORT_HEADER], "primary"),
        ([], [SHORT_HEADER], "fallback"),
        (None, [SHORT_HEADER], "fallback"),
        ([], [], "none"),
        (None, None, "none"),
    ],
)
def test_uses_fallback_when_primary_is_missing_or_empty(
    spark, tmp_path, primary_lines, fallback_lines, kind
):
    for path, lines in {
        "primary.csv": primary_lines,
        "mirror/fallback.csv": fallback_lines,
    }.items():
        if lines is not None:
            write_lines(tmp_path / path, *lines)
    source = choose_source(
        spark, Delivery("d", [str(tmp_path / "primary.csv")], str(tmp_path / "mirror"))
    )
    assert source.kind == kind
    assert [file.path.rpartition("/")[2] for file in source.files] == (
        [] if kind == "none" else [f"{kind}.csv"]
    )


def test_accepts_only_files_matching_first_header(spark, tmp_path):
    for name, lines in {
        "a": [],
        "b": ["ID,City"],
        "c": ["City,ID"],
        "d": ["id,city"],
        "e": ["ID,City"],
    }.items():
        write_lines(tmp_path / f"{name}.csv", *lines)
    statuses = classify_files_by_header(list_files(spark, str(tmp_path)))
    assert list(statuses.values()) == ["empty", "read", "refused", "refused", "read"]


def test_subdirectory_headers_are_checked_per_file(spark, tmp_path):
    write_lines(tmp_path / "2021" / "a.csv", "State,City", "AA,Aton")
    write_lines(tmp_path / "2021" / "b.csv", "City,State", "Beton,BB")
    assert sorted_rows(read_folder(spark, tmp_path), "state", "city") == [
        ("AA", "Aton"),
        ("BB", "Beton"),
    ]
    with pytest.raises(HeaderMismatchError, match="b.csv"):
        classify_files_by_header(list_files(spark, str(tmp_path)), strict=True)


def test_recursive_load_skips_unrelated_files_and_reports_file_statuses(
    spark, tmp_path
):
    line = "R-1,2,2021-03-04,,{},Aton,"
    write_lines(
        tmp_path / "a" / "b" / "é 100%+.csv",
        SHORT_HEADER,
        line.format("aa"),
        line.format("AA "),
        "R-2",
        " ",
    )
    for index, state in enumerate(["BB", "CC"]):
        write_lines(
            tmp_path / "large.csv" / f"part-0000{index}.csv",
            SHORT_HEADER,
            line.format(state),
        )
    write_lines(tmp_path / "zero.csv")
    write_lines(tmp_path / "notes.txt", SHORT_HEADER, line.format("DD"))
    write_lines(tmp_path / "bare.csv", "ID,State", "R-3,EE")
    reports, audit_df = load_csv_directory(spark, str(tmp_path))
    assert reports.count() == 5
    assert sorted_rows(audit_df) == [
        ("bare.csv", "lacks_columns", 0, 0, 0),
        ("large.csv", "loaded", 2, 2, 2),
        ("notes.txt", "not_csv", 0, 0, 0),
        ("zero.csv", "empty", 0, 0, 0),
        ("é 100%+.csv", "loaded", 3, 2, 1),
    ]


def test_infers_narrowest_type_for_extra_columns(spark, tmp_path):
    header = "Start_Time,Zip.Code,Case,Distance(mi),Day,Seen,Clock,Junction,Remarks"
    first_line = (
        "2021-03-04,0123,2147483648,-Infinity,2021-03-04,2021-03-04,08:30:00,TRUE,"
    )
    write_lines(
        tmp_path / "a.csv", header, first_line, ",,1, 2 ,,2021-03-04 08:30,,false,"
    )
    typed_df = infer_extra_column_types(read_folder(spark, tmp_path)).drop(
        *set(REPORT_COLUMNS) - {"start_time"}
    )
    assert (
        " ".join(dtype for _, dtype in typed_df.dtypes)
        == "string int bigint double date timestamp string boolean string"
    )
    assert [row[1:4] for row in rows(typed_df)] == [
        (123, 2147483648, -math.inf),
        (None, 1, 2.0),
    ]


def test_strict_directory_scan_fails_on_header_mismatch(spark, odd_dir):
    with pytest.raises(HeaderMismatchError):
        csv_directory_scan(spark, odd_dir, strict=True)


def test_ingestion_logs_shape_from_single_scan(spark, odd_dir, caplog):
    with caplog.at_level("INFO", "roadledger"):
        reports = csv_ingest(spark, odd_dir, partitions=5)
    assert f"{reports.count()} rows, 18 columns, 5 partitions" in caplog.text
    assert reports.inputFiles() == [] and reports.rdd.getNumPartitions() == 5


def test_restore_splits_large_file_into_parts_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadledger.sources.csv_archive.MAX_LINES_PER_PART", 25)
    file = {"file_id": 1, "delivery": "d", "is_primary": True, "header_line": "ID"}
    lines = [
        {"line_id": line_id, "file_id": 1, "line_text": str(line_id)}
        for line_id in range(50, -50, -1)
    ]
    archive = read_archive(
        spark, write_tables(tmp_path, csv_files=[file], csv_lines=lines)
    )
    restore_archive(archive, str(tmp_path / "files"))
    parts = [path.read_text().split() for path in (tmp_path / "files").rglob("*.txt")]
    assert [part[0] for part in parts] == ["ID"] * 4
    assert all(part[1:] == sorted(part[1:], key=int) for part in parts)
    assert sorted(int(line) for part in parts for line in part[1:]) == list(
        range(-49, 51)
    )


def test_every_line_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    archive = read_archive(spark, odd_dir)
    validated_lines = validate_lines(*archive)
    accepted, quarantined = write_validated_lines(
        validated_lines, str(tmp_path / "run")
    )
    nonblank_ids = [
        line_id for line_id, _, text in rows(archive.lines) if text.strip(" ")
    ]
    readable_ids = values(
        archive.lines.join(archive.files.dropna(), "file_id"), "line_id"
    )
    assert sorted(
        values(accepted, "line_id") + values(quarantined, "line_id")
    ) == sorted({*nonblank_ids} & {*readable_ids})
    assert dict(accepted.dtypes)["severity"] == "int"
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_validated_lines(validated_lines, str(tmp_path / "run"))
