"""Quarantine output for rejected records, so that they can be corrected at the source.

Each run needs its own directory. Writes fail if the path exists, to avoid overwriting unreviewed records.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from roadledger.schema import REPORT_COLUMNS
from roadledger.sources.tables import read_parquet

_LINE_KEY = ("line_id", "file_id")


class QuarantineResult(NamedTuple):
    """Accepted lines as typed records, and quarantined lines with their rejection reason and raw text."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_reports(rejected_df: DataFrame, path: str) -> DataFrame:
    """Write rejected reports to the new directory ``path`` and read them back."""
    rejected_df.write.parquet(path)
    return read_parquet(rejected_df.sparkSession, path, rejected_df.schema)


def write_validated_lines(validated_df: DataFrame, output_dir: str) -> QuarantineResult:
    """Write validated CSV lines to ``outcome=accepted`` and ``outcome=quarantined`` under a new ``output_dir``.

    A single job writes both partitions, so each line is parsed once and goes to exactly one of them.
    """
    output_df = validated_df.selectExpr(
        *_LINE_KEY,
        "reason",
        "CASE WHEN reason IS NOT NULL THEN line_text END AS line_text",
        *REPORT_COLUMNS,
        "CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS outcome",
    )
    output_df.write.partitionBy("outcome").parquet(output_dir)
    written_df = read_parquet(validated_df.sparkSession, output_dir, output_df.schema)
    return QuarantineResult(
        written_df.filter("outcome = 'accepted'").select(*_LINE_KEY, *REPORT_COLUMNS),
        written_df.filter("outcome = 'quarantined'").select(
            *_LINE_KEY, "reason", "line_text"
        ),
    )
