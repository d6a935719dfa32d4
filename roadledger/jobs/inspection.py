"""Pre-load validation and profiling of a CSV delivery."""

import logging

from pyspark.sql import SparkSession

from roadledger.operators.csv_checks import (
    infer_column_types,
    validate_lines,
    profile_files,
)
from roadledger.sources.csv_lines import read_lines
from roadledger.sources.quarantine import write_validated_lines
from roadledger.sources.tables import write_table

logger = logging.getLogger(__name__)


def validate_input_files(
    spark: SparkSession, input_dir: str, report_dir: str
) -> dict[str, int]:
    """Validate every line of every file under ``input_dir`` and return invalid line counts by reason.

    ``report_dir`` must be a new folder. The output consists of the tables ``files`` (shape and missing columns)
    and ``columns`` (inferred types), plus a typed table of valid lines and the quarantined lines under ``lines``.
    """
    files_df, lines_df = read_lines(spark, input_dir)
    quarantined_df = write_validated_lines(
        validate_lines(files_df, lines_df), f"{report_dir}/lines"
    ).quarantined
    file_names_df = files_df.select("file_id", "file_name")
    write_table(
        file_names_df.join(profile_files(files_df, lines_df), "file_id"),
        report_dir,
        "files",
    )
    write_table(
        file_names_df.join(infer_column_types(files_df, lines_df), "file_id"),
        report_dir,
        "columns",
    )
    counts_by_reason = dict(quarantined_df.groupBy("reason").count().collect())
    logger.info("quarantined lines: %s", counts_by_reason or "none")
    return counts_by_reason
