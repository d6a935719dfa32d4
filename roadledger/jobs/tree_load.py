"""Recursively load accident reports from a directory and summarize the load status of every file."""

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.labels import normalize_label
from roadledger.operators.cleaning import is_clean
from roadledger.schema import CLEANING_INPUTS
from roadledger.session import create_small_dataframe
from roadledger.sources.csv_reports import (
    CsvFile,
    read_file_headers,
    is_csv,
    find_missing_headers,
    read_reports,
)
from roadledger.sources.files import Files

logger = logging.getLogger(__name__)

# Part files under a directory named *.csv are summarized as a single file.
_PART_FILE_PATTERN = re.compile(r"(?<=\.csv)/(?:[^/]*=[^/]*/)*part-[^/]*\Z")


class DirectoryLoadResult(NamedTuple):
    """The loaded reports and a per-file summary of ``file_name, status, row_count, clean_rows, state_count``."""

    reports: DataFrame
    account: DataFrame


def _get_file_status(file: CsvFile | None) -> str:
    if file is None:
        return "not_csv"
    if file.header is None:
        return "empty"
    return (
        "lacks_columns"
        if find_missing_headers(file.header, CLEANING_INPUTS)
        else "loaded"
    )


def load_csv_directory(spark: SparkSession, directory: str) -> DirectoryLoadResult:
    """Recursively read CSV files, each with its own header. Log and skip non-CSV, empty and invalid files."""
    entries = list(Files(spark).walk(directory))
    csv_files = {
        file.path: file
        for file in read_file_headers(spark, list(filter(is_csv, entries)))
    }
    statuses = {
        entry.path: _get_file_status(csv_files.get(entry.path)) for entry in entries
    }
    for path, status in statuses.items():
        if status != "loaded":
            logger.warning("skipped %s: %s", path, status)
    valid_files = [
        file for path, file in csv_files.items() if statuses[path] == "loaded"
    ]
    reports = read_reports(spark, valid_files, recursiveFileLookup="true")
    return DirectoryLoadResult(reports, _summarize_files(reports, statuses))


def _summarize_files(reports: DataFrame, statuses: dict[str, str]) -> DataFrame:
    file_rows = [
        (path, _PART_FILE_PATTERN.sub("", path), status)
        for path, status in statuses.items()
    ]
    files_df = create_small_dataframe(
        reports.sparkSession, file_rows, "path string, file string, status string"
    )
    # input_file_name() returns an encoded URI, and the number of slashes after the scheme may differ from the listing.
    scanned_path = F.url_decode(
        F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B"))
    )
    clean_state = F.when(is_clean(reports), normalize_label("state"))
    counts_df = (
        reports.select(scanned_path.alias("path"), clean_state.alias("state"))
        .groupBy("path", "state")
        .count()
    )
    files_df, counts_df = (
        df.withColumn("path", F.regexp_replace("path", "/+", "/"))
        for df in (files_df, counts_df)
    )
    totals_df = (
        files_df.join(counts_df, "path", "left")
        .groupBy("file", "status")
        .agg(
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.expr(
                "coalesce(sum(count) FILTER (WHERE state IS NOT NULL), 0) AS clean_rows"
            ),
            F.expr("count(DISTINCT state) AS state_count"),
        )
    )
    return totals_df.select(
        F.substring_index("file", "/", -1).alias("file_name"), *totals_df.columns[1:]
    )
