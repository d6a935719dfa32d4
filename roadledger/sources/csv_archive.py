"""Read CSV deliveries archived as two tables and restore them to files.

``csv_files`` lists the files with their header lines, and ``csv_lines`` holds all other lines.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.schema import REPORT_COLUMNS
from roadledger.session import create_small_dataframe
from roadledger.sources.csv_reports import CsvFile, Delivery, read_reports
from roadledger.sources.files import Files
from roadledger.sources.tables import read_table

# Part files are sized to use all cores during a restore, within these bounds.
MIN_LINES_PER_PART = 20_000
MAX_LINES_PER_PART = 5_000_000

# Spark's CSV reader skips tab-only lines as blank. Quoting them preserves the record.
_RECORD_EXPR = r"""CASE WHEN line_text RLIKE r'^ *+[\x00-\x20]++\z' THEN '"' || line_text || '"' ELSE line_text END"""


class ArchivedFile(NamedTuple):
    """An entry in the archive manifest. ``header_line`` is None for a zero-byte file."""

    file_id: int
    delivery: str
    is_primary: bool
    header_line: str | None


class Archive(NamedTuple):
    """The manifest of ``ArchivedFile`` entries and the lines table (``line_id, file_id, line_text``)."""

    files: DataFrame
    lines: DataFrame


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read the archive tables from ``data_dir``."""
    return Archive(
        read_table(spark, data_dir, "csv_files"),
        read_table(spark, data_dir, "csv_lines"),
    )


@dataclass(frozen=True)
class RestoredArchive:
    """An archive restored to ``<root>/delivery_no=<n>/is_primary=<flag>/file_id=<id>``.

    Partition directories use numeric IDs because delivery and file names come from the data and may not be valid paths.
    """

    spark: SparkSession
    root: str
    files: list[ArchivedFile]
    delivery_numbers: dict[str, int]

    def folder(self, delivery: str, is_primary: bool) -> str:
        """Return a delivery's primary or fallback directory."""
        return f"{self.root}/delivery_no={self.delivery_numbers[delivery]}/is_primary={str(is_primary).lower()}"

    def path(self, file: ArchivedFile) -> str:
        """Return the restored path of an archived file."""
        return f"{self.folder(file.delivery, file.is_primary)}/file_id={file.file_id}"

    @staticmethod
    def file_id(file: CsvFile) -> int:
        """Extract the archived file ID from a part file's path."""
        return int(file.path.rpartition("/file_id=")[2].partition("/")[0])

    def deliveries(self) -> list[Delivery]:
        """Return the restored deliveries as inputs for the main job."""
        primary_paths = {name: [] for name in self.delivery_numbers}
        for file in self.files:
            if file.is_primary:
                primary_paths[file.delivery].append(self.path(file))
        return [
            Delivery(name, paths, self.folder(name, is_primary=False))
            for name, paths in primary_paths.items()
        ]

    def move_to_tree(self, target_dir: str) -> None:
        """Move files to ``<target_dir>/delivery-<n>/<file_id>.csv``. Multi-part files remain directories."""
        fs = Files(self.spark)
        for file in self.files:
            delivery_dir = (
                f"{target_dir}/delivery-{self.delivery_numbers[file.delivery]}"
            )
            fs.make_folder(delivery_dir)
            first_part, *other_parts = fs.walk(self.path(file))
            fs.move(
                self.path(file) if other_parts else first_part.path,
                f"{delivery_dir}/{file.file_id}.csv",
            )

    def read(self, files: list[CsvFile]) -> DataFrame:
        """Read ``file_id`` and the report columns from the given restored files."""
        reports_df = read_reports(self.spark, files, basePath=self.root)
        file_id_expr = "file_id" if "file_id" in reports_df.columns else "NULL"
        return reports_df.selectExpr(
            f"bigint({file_id_expr}) AS file_id", *REPORT_COLUMNS
        )


def restore_archive(archive: Archive, root: str) -> RestoredArchive:
    """Restore the archived files under ``root``, which must not already exist.

    Large files are split into part files and written in parallel. Each part contains the header followed
    by its lines in order. Only the file manifest is collected to the driver; the lines are processed
    entirely on the executors.
    """
    spark = archive.lines.sparkSession
    line_counts_df = archive.lines.groupBy("file_id").count()
    manifest_df = archive.files.select(*ArchivedFile._fields).join(
        line_counts_df, "file_id", "left"
    )
    line_counts = {
        ArchivedFile(*fields): count or 0 for *fields, count in manifest_df.collect()
    }
    delivery_numbers = {
        name: number
        for number, name in enumerate(sorted({file.delivery for file in line_counts}))
    }
    restored = RestoredArchive(spark, root, sorted(line_counts), delivery_numbers)
    _write_parts(restored, archive.lines, line_counts)
    for file in restored.files:
        if file.header_line is None:
            Files(spark).create(f"{restored.path(file)}/part_no=0/part-00000.txt")
    return restored


def _write_parts(
    restored: RestoredArchive, lines_df: DataFrame, line_counts: dict[ArchivedFile, int]
) -> None:
    parallelism = restored.spark.sparkContext.defaultParallelism
    total_lines = sum(line_counts.values())
    lines_per_part = min(
        max(total_lines / (4 * parallelism), MIN_LINES_PER_PART), MAX_LINES_PER_PART
    )
    manifest_df = create_small_dataframe(
        restored.spark,
        [
            (
                *file,
                restored.delivery_numbers[file.delivery],
                max(1, math.ceil(count / lines_per_part)),
            )
            for file, count in line_counts.items()
            if file.header_line is not None
        ],
        "file_id bigint, delivery string, is_primary boolean, header_line string, delivery_no int, parts int",
    )
    headers_df = manifest_df.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part_no", "header_line AS text"
    )
    joined_df = lines_df.join(manifest_df, "file_id")
    records_df = joined_df.selectExpr(
        "*", "pmod(hash(line_id), parts) AS part_no", f"{_RECORD_EXPR} AS text"
    )
    partition_cols = ["delivery_no", "is_primary", "file_id", "part_no"]
    (
        headers_df.unionByName(records_df, allowMissingColumns=True)
        .repartition(
            max(parallelism, total_lines // MAX_LINES_PER_PART), *partition_cols
        )
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_id"))
        .select(*partition_cols, "text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(restored.root)
    )
