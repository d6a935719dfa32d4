"""Read and write accident reports as CSV.

Spark's CSV reader matches columns by position, which silently misaligns files with different headers. To
avoid this, headers are read first, files with the same header are scanned together, and the results are
unioned by column name.

Directories are read recursively, which also covers large files that Spark wrote as multiple part files.
"""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadledger.functions.csv_fields import (
    CSV_DIALECT,
    first_fitting_type,
    compatible_types_mask,
)
from roadledger.functions.numbers import parse_field
from roadledger.functions.quoting import quoted
from roadledger.functions.times import parse_timestamp
from roadledger.schema import (
    COLUMN_TO_HEADER,
    METRIC_INPUTS,
    REPORT_COLUMNS,
    REPORT_FIELDS,
)
from roadledger.session import run_concurrently
from roadledger.sources.files import (
    FileEntry,
    Files,
    read_first_lines_distributed,
    escape_glob,
)

logger = logging.getLogger(__name__)

# Up to this many headers are read on the driver, which is faster than launching a Spark job.
HEADERS_WITHOUT_A_JOB = 500
# Maximum rows per output part file, equivalent to a few tens of megabytes.
ROWS_PER_PART = 200_000

_HEADER_TO_COLUMN = {field.header: field.name for field in REPORT_FIELDS}
# Matches CSV files and Spark text part files, with an optional compression suffix.
_CSV_NAME_PATTERN = re.compile(
    r"(.*\.csv|part-\d.*\.txt)(\.(gz|bz2|deflate|lz4|snappy|zst))?",
    re.IGNORECASE | re.DOTALL,
)


class HeaderMismatchError(ValueError):
    """Raised when files to be read as one table have different headers."""


def parse_header(header: str | None) -> list[str]:
    """Parse a header line into field names."""
    return [] if header is None else next(csv.reader([header])) or [""]


def find_missing_headers(
    header: str | None, required_cols: Sequence[str] = METRIC_INPUTS
) -> list[str]:
    """Return the CSV header names of the required columns that are missing from ``header``."""
    header_names = parse_header(header)
    return [
        COLUMN_TO_HEADER[column]
        for column in required_cols
        if COLUMN_TO_HEADER[column] not in header_names
    ]


@dataclass(frozen=True)
class CsvFile:
    """A CSV file's path and header line. ``header`` is None for a zero-byte file."""

    path: str
    header: str | None


class Delivery(NamedTuple):
    """A delivery's primary file paths and the fallback directory to read if they are unavailable."""

    name: str
    primary_files: Sequence[str]
    fallback_folder: str


class Source(NamedTuple):
    """The files selected for a delivery. ``kind`` is 'primary', 'fallback', or 'none' if there are no files."""

    kind: str
    files: list[CsvFile]


def is_csv(entry: FileEntry) -> bool:
    return bool(_CSV_NAME_PATTERN.fullmatch(entry.name))


def filter_csv_files(entries: Iterable[FileEntry]) -> list[FileEntry]:
    """Return the entries with CSV file names and log a warning for the rest."""
    csv_entries = []
    for entry in entries:
        if is_csv(entry):
            csv_entries.append(entry)
        else:
            logger.warning("skipped %s: it is not named like a CSV file", entry.path)
    return csv_entries


def read_file_headers(
    spark: SparkSession, entries: Sequence[FileEntry]
) -> list[CsvFile]:
    """Read each file's header, using a Spark job for large listings."""
    non_empty_paths = [entry.path for entry in entries if entry.size]
    if len(non_empty_paths) > HEADERS_WITHOUT_A_JOB:
        headers = read_first_lines_distributed(spark, non_empty_paths)
    else:
        headers = dict(
            zip(
                non_empty_paths,
                run_concurrently(spark, Files(spark).first_line, non_empty_paths),
            )
        )
    return [CsvFile(entry.path, headers.get(entry.path)) for entry in entries]


def describe_files(spark: SparkSession, paths: Iterable[str]) -> list[CsvFile]:
    """Recursively list files with their headers, treating all as CSV regardless of name. Missing paths are skipped."""
    fs = Files(spark)
    listings = run_concurrently(spark, lambda path: list(fs.walk(path)), paths)
    return read_file_headers(
        spark, [entry for listing in listings for entry in listing]
    )


def list_files(spark: SparkSession, directory: str) -> list[CsvFile]:
    """Recursively list CSV files, sorted by name. Return an empty list if the directory does not exist."""
    return read_file_headers(spark, filter_csv_files(Files(spark).walk(directory)))


def choose_source(spark: SparkSession, delivery: Delivery) -> Source:
    """Select the non-empty primary files or, if there are none, the non-empty fallback files."""
    if primary_files := [
        file
        for file in describe_files(spark, delivery.primary_files)
        if file.header is not None
    ]:
        return Source("primary", primary_files)
    fallback_files = [
        file
        for file in list_files(spark, delivery.fallback_folder)
        if file.header is not None
    ]
    return Source("fallback" if fallback_files else "none", fallback_files)


def classify_files_by_header(
    files: Sequence[CsvFile], strict: bool = False
) -> dict[CsvFile, str]:
    """Classify files by whether their header exactly matches that of the first non-empty file.

    Each file maps to 'read', 'refused' or 'empty'. With ``strict``, a mismatch raises ``HeaderMismatchError``.
    """
    expected_header = next(
        (file.header for file in files if file.header is not None), None
    )
    mismatched_paths = [
        file.path for file in files if file.header not in (None, expected_header)
    ]
    if mismatched_paths and strict:
        raise HeaderMismatchError(
            f"the header differs from the folder's in {', '.join(mismatched_paths)}"
        )
    for path in mismatched_paths:
        logger.warning("refused %s: its header differs from the folder's", path)
    return {
        file: (
            "empty"
            if file.header is None
            else "read" if file.header == expected_header else "refused"
        )
        for file in files
    }


def _resolve_column_names(header: str) -> list[str]:
    """Map header fields to column names. Empty, repeated or conflicting names become ``_c<position>``."""
    columns: list[str] = []
    for position, name in enumerate(parse_header(header)):
        column = _HEADER_TO_COLUMN.get(name, name)
        reserved_names = {col.lower() for col in columns} | (
            {*REPORT_COLUMNS} if name not in _HEADER_TO_COLUMN else set()
        )
        columns.append(
            column
            if column and column.lower() not in reserved_names
            else f"_c{position}"
        )
    return columns


def _read_csv_with_header(
    spark: SparkSession, header: str, paths: list[str], options: dict[str, str]
) -> DataFrame:
    schema = StructType(
        [StructField(name, StringType()) for name in _resolve_column_names(header)]
    )
    # Spark skips a blank first line, so enabling the header option would consume the first record instead.
    reader = spark.read.options(
        **{**CSV_DIALECT, "header": bool(header.strip()), **options}
    )
    return reader.csv([escape_glob(path) for path in paths], schema=schema)


def _parse_numeric_columns(df: DataFrame) -> DataFrame:
    """Parse the string columns that the report schema declares as numeric."""
    dtypes = dict(df.dtypes)
    fields_to_parse = [
        field
        for field in REPORT_FIELDS
        if field.type != "string" and dtypes.get(field.name) == "string"
    ]
    return df.withColumns(
        {field.name: parse_field(field.name, field.type) for field in fields_to_parse}
    )


def read_reports(
    spark: SparkSession, files: Iterable[CsvFile], **options: str
) -> DataFrame:
    """Read files with any mix of headers into one DataFrame: typed report columns, then extra columns as strings.

    There is no schema inference, so files are scanned once. Malformed records are kept: empty, missing and
    unparseable fields become null, and surplus fields are ignored. ``options`` are passed to Spark's CSV reader.
    """
    paths_by_header = defaultdict(list)
    for file in files:
        if file.header is not None:
            paths_by_header[file.header].append(file.path)
    dfs = [
        _read_csv_with_header(spark, header, paths, options)
        for header, paths in paths_by_header.items()
    ]
    empty_df = spark.sql(
        "SELECT " + ", ".join(f"string(NULL) AS {name}" for name in REPORT_COLUMNS)
    ).limit(0)
    raw_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs, empty_df
    )
    return _parse_numeric_columns(raw_df)


def infer_extra_column_types(reports_df: DataFrame) -> DataFrame:
    """Cast each string column outside the report schema to the narrowest type compatible with all its values.

    This requires one scan of those columns. Report column types are never inferred, so this does not affect
    which reports pass cleaning.
    """
    extra_cols = [
        name
        for name, dtype in reports_df.dtypes
        if name not in REPORT_COLUMNS and dtype == "string"
    ]
    if not extra_cols:
        return reports_df
    masks = [
        F.bit_and(
            F.when(
                F.isnotnull(quoted(name)), compatible_types_mask(name, infinite=True)
            )
        )
        for name in extra_cols
    ]
    masks_df = reports_df.agg(
        *(mask.alias(f"types_{position}") for position, mask in enumerate(masks))
    )
    inferred_types = masks_df.select(*map(first_fitting_type, masks_df.columns)).first()
    return reports_df.withColumns(
        {
            name: (
                parse_timestamp(name)
                if dtype == "timestamp"
                else F.col(quoted(name)).cast(dtype)
            )
            for name, dtype in zip(extra_cols, inferred_types)
        }
    )


def read_with_inferred_schema(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read files with a common header using Spark's schema inference, which requires a second scan.

    Intended for exploration. The jobs avoid it because Spark infers time-only values as timestamps.
    Report headers are mapped to column names. Columns declared as numeric stay numeric even if inference
    falls back to string because of invalid or missing values. A header mismatch fails the job.
    """
    reader_options = {
        **CSV_DIALECT,
        "header": "true",
        "inferSchema": "true",
        "enforceSchema": "false",
        **options,
    }
    df = spark.read.options(**reader_options).csv([escape_glob(path) for path in paths])
    return _parse_numeric_columns(
        df.toDF(*[_HEADER_TO_COLUMN.get(name, name) for name in df.columns])
    )


def write_reports(
    reports_df: DataFrame, path: str, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Write reports as CSV part files using their CSV header names. Fails if the path exists.

    Files are not splittable when read in multiline mode, so each part is capped at ``rows_per_part``
    rows. Pass 0 to write one file per partition with no size limit.
    """
    renamed_df = reports_df.toDF(
        *[COLUMN_TO_HEADER.get(name, name) for name in reports_df.columns]
    )
    renamed_df.write.options(**CSV_DIALECT, maxRecordsPerFile=rows_per_part).csv(
        path, header=True
    )
