"""Read CSV files as raw lines, for checks on problems that a CSV parser would hide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.scratch import checkpoint_df, prepare_lookup_table, write_scratch_table
from roadledger.sources.files import escape_glob


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read all files under ``path`` as ``file_id, file_name, header_line`` and ``line_id, file_id, line_text``.

    The lines are materialized once to keep their generated IDs stable. Zero-byte files are excluded.
    """
    text_df = spark.read.text(escape_glob(path), recursiveFileLookup=True)
    lines_df, _ = write_scratch_table(
        text_df.selectExpr(
            "monotonically_increasing_id() AS line_id",
            "xxhash64(_metadata.file_path) AS file_id",
            "value AS line_text",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start = 0 AS in_first_split",
        )
    )
    first_lines_df = (
        lines_df.filter("in_first_split")
        .groupBy("file_id")
        .agg(F.min("line_id").alias("line_id"))
    )
    header_ids_df = prepare_lookup_table(first_lines_df.select("line_id"))
    files_df = lines_df.join(header_ids_df, "line_id", "left_semi").selectExpr(
        "file_id", "file_name", "line_text AS header_line"
    )
    return checkpoint_df(files_df), lines_df.join(
        header_ids_df, "line_id", "left_anti"
    ).select("line_id", "file_id", "line_text")
