"""CSV input configuration and file selection for batch jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.cleaning import MissingColumnsError
from roadledger.sources.csv_reports import (
    CsvFile,
    Delivery,
    choose_source,
    parse_header,
    find_missing_headers,
    read_reports,
)

logger = logging.getLogger(__name__)

DEFAULT_INPUT_FILE = "reports.csv"


@dataclass(frozen=True)
class CsvInput:
    """Location and read options for a CSV delivery.

    :param file_name: the file expected in ``folder``.
    :param fallback_folder: the folder to read if that file is missing or has zero bytes; by default,
        ``folder`` is searched recursively for other CSV files.
    :param infer_types: whether jobs that retain extra columns infer their types or leave them as strings.
    :param multi_line: allow line breaks inside quoted fields. Spark cannot split such files.
    """

    folder: str
    file_name: str = DEFAULT_INPUT_FILE
    fallback_folder: str | None = None
    infer_types: bool = True
    multi_line: bool = False

    def choose_files(
        self, spark: SparkSession, required_columns: Sequence[str]
    ) -> list[CsvFile]:
        """Return the files to read. Raise if there are none or if a file is missing a required column.

        Fallback files with none of the required columns are treated as unrelated, logged and skipped.
        """
        primary_path = f"{self.folder}/{self.file_name}"
        fallback_dir = self.fallback_folder or self.folder
        source_kind, candidate_files = choose_source(
            spark, Delivery(self.folder, [primary_path], fallback_dir)
        )
        files = []
        for file in candidate_files:
            if not (
                missing_columns := find_missing_headers(file.header, required_columns)
            ):
                files.append(file)
            elif source_kind == "fallback" and len(missing_columns) == len(
                required_columns
            ):
                logger.warning(
                    "skipped %s: it has none of the required columns", file.path
                )
            else:
                raise MissingColumnsError(
                    f"{file.path} lacks required columns: {', '.join(missing_columns)}"
                )
        if not files:
            raise FileNotFoundError(f"no CSV data in {primary_path} or {fallback_dir}")
        logger.info("reading the %s source", source_kind)
        return files

    def read(self, spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
        """Read raw reports from the selected files, with all extra columns as strings."""
        return read_reports(spark, files, multiLine=str(self.multi_line).lower())


class RunSummary(NamedTuple):
    """File, column and row counts for a job run."""

    input_files: int
    input_columns: int
    input_rows: int
    clean_rows: int


def log_run_summary(
    files: Sequence[CsvFile], input_rows: int, clean_rows: int
) -> RunSummary:
    """Log and return the summary of a run."""
    columns = {name for file in files for name in parse_header(file.header)}
    summary = RunSummary(len(files), len(columns), input_rows, clean_rows)
    logger.info(
        "%d input files, %d input columns, %d input rows, %d clean rows", *summary
    )
    return summary
