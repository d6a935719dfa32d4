"""Read and write Parquet tables, by path or as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.sources.files import Files, escape_glob

# Writer options for tables that rely on Spark's ``_SUCCESS`` marker, which some clusters turn off.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet table at ``path``, treating glob characters literally.

    Passing ``schema`` skips the schema inference job and allows reading a table with no data files.
    """
    return spark.read.load(escape_glob(path), format="parquet", schema=schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table to ``data_dir``, overwriting any existing table with that name."""
    df.write.parquet(f"{data_dir}/{name}.parquet", mode="overwrite")


def require_success_marker(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless a write with ``SUCCESS_MARKER_OPTIONS`` has finished at ``path``."""
    if not Files(spark).exists(f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} is missing, or its creation did not finish")
