"""Incremental ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadledger.operators.cleaning import clean_reports
from roadledger.operators.layout import cluster_by_day
from roadledger.schema import CLEAN_REPORT_SCHEMA
from roadledger.session import create_small_dataframe
from roadledger.sources.batch_tables import AppendOnlyTable
from roadledger.sources.csv_reports import (
    read_file_headers,
    filter_csv_files,
    read_reports,
)
from roadledger.sources.files import FileEntry
from roadledger.streaming.runner import read_file_stream, build_batch_writer

FILES_PER_BATCH = 10_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _get_report_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark,
        f"{folder}/reports",
        lambda reports: cluster_by_day(reports, "start_time"),
    )


def ingest_landed_reports(
    spark: SparkSession, landing: str, folder: str, schema: str = CLEAN_REPORT_SCHEMA
) -> DataStreamWriter:
    """Append the clean records of every CSV file that arrives under ``landing`` to a table, exactly once.

    Spark's streaming CSV source applies one schema to all files, so this stream only lists new files and
    each micro-batch parses them using their own headers. Files must be fully written when they appear.

    :param schema: the columns to store, including ``start_time``. May include ``key=value`` partition columns.
    """
    table = _get_report_table(spark, folder)
    target_schema = StructType.fromDDL(schema)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = read_file_headers(
            spark,
            filter_csv_files(
                FileEntry(path, False, size) for path, size in batch_df.collect()
            ),
        )
        table.write(
            clean_reports(read_reports(spark, files, basePath=landing)).to(
                target_schema
            ),
            batch_id,
        )

    file_stream = read_file_stream(
        spark,
        landing,
        "binaryFile",
        _FILE_LISTING_SCHEMA,
        maxFilesPerTrigger=FILES_PER_BATCH,
    )
    return build_batch_writer(
        file_stream.select("path", "length"), folder, "append", ingest_batch
    )


def read_landed_reports(
    spark: SparkSession, folder: str, schema: str = CLEAN_REPORT_SCHEMA
) -> DataFrame:
    """Return the records ingested so far, or an empty DataFrame if no file has arrived yet."""
    table = _get_report_table(spark, folder)
    return (
        table.read().drop("batch")
        if table.segments()
        else create_small_dataframe(spark, [], schema)
    )
