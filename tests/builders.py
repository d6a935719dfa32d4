"""Builders for small test inputs. All reports, locations and messages are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadledger import clean_reports
from roadledger.schema import COLUMN_TO_HEADER, REPORT_COLUMNS, REPORT_FIELDS

_REPORT_ARROW_FIELDS = [
    (field.name, {"int": "int32"}.get(field.type, field.type))
    for field in REPORT_FIELDS
]
_EXTRA_COLUMN_TYPES = {
    "start_lat": "double",
    "start_lng": "double",
    "distance_mi": "float",
    "lanes_blocked": "int32",
    "traffic_volume": "int64",
    "junction": "bool",
    "street": "string",
    "zipcode": "string",
    "description": "string",
}
_ENVELOPE_ARROW_FIELDS = [
    ("feed_id", "int64"),
    ("reported_at", pa.timestamp("us", "UTC")),
    ("change_type", "string"),
]
_FILE_COLUMN_TYPES = {
    "file_id": "int64",
    "delivery": "string",
    "is_primary": "bool",
    "file_name": "string",
    "header_line": "string",
}
SCHEMAS = {
    "accidents": pa.schema([*_REPORT_ARROW_FIELDS, *_EXTRA_COLUMN_TYPES.items()]),
    "accident_feed": pa.schema([*_ENVELOPE_ARROW_FIELDS, *_REPORT_ARROW_FIELDS]),
    "csv_files": pa.schema(_FILE_COLUMN_TYPES),
    "csv_lines": pa.schema(
        {"line_id": "int64", "file_id": "int64", "line_text": "string"}
    ),
    "allowed_values": pa.schema({"column_name": "string", "allowed_value": "string"}),
}

FULL_HEADER = ",".join(COLUMN_TO_HEADER[name] for name in REPORT_COLUMNS)
SHORT_HEADER = "ID,Severity,Start_Time,End_Time,State,City,Weather_Condition"


def report(**values) -> dict:
    """Build a report from valid defaults, overridden by ``values``. All other columns are null."""
    return {
        "id": "R-1",
        "severity": 2,
        "start_time": "2021-03-04 08:30:00",
        "state": "AA",
        "city": "Aton",
    } | values


def make_message(
    feed_id: int, reported_at: str, change_type: str = "new", **values
) -> dict:
    """Build a feed message. Except for withdrawals, ``start_time`` defaults to ``reported_at``."""
    envelope = {
        "feed_id": feed_id,
        "reported_at": datetime.fromisoformat(reported_at),
        "change_type": change_type,
    }
    payload = (
        {"id": "R-1"} if change_type == "withdraw" else report(start_time=reported_at)
    )
    return envelope | payload | values


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows))


def raw(spark: SparkSession, reports: list[dict]) -> DataFrame:
    return table(spark, "accidents", reports)


def clean(spark: SparkSession, reports: list[dict]) -> DataFrame:
    return clean_reports(raw(spark, reports))


def feed(spark: SparkSession, messages: list[dict]) -> DataFrame:
    return table(spark, "accident_feed", messages)


def write_rows(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file using the schema of the table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir``; unspecified tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file, or create a zero-byte file if there are none."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like ``rows``, but sorted in ascending order with nulls first."""
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(df: DataFrame, column: str) -> list:
    return [row[0] for row in rows(df, column)]
