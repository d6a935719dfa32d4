"""Publish and read metrics, stored as one ``<metric>.parquet`` dataset each in the results directory."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.quoting import literal, quoted
from roadledger.operators.metrics import COUNT_HEADING, METRICS, Metric, metric_tables
from roadledger.session import run_concurrently, create_small_dataframe
from roadledger.sources.files import FileEntry, Files
from roadledger.sources.tables import read_parquet, write_table

logger = logging.getLogger(__name__)

_SUFFIX = ".parquet"
_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


class PublishError(RuntimeError):
    """Raised when one or more dataset writes fail. Rerun the publish to recover."""

    def __init__(self, failed_datasets: Sequence[str]):
        super().__init__(f"could not publish {', '.join(failed_datasets)}")
        self.failed = list(failed_datasets)


class Dataset(NamedTuple):
    """A dataset in a results directory. ``table`` and ``row_count`` are None if it is unreadable."""

    name: str
    table: DataFrame | None
    row_count: int | None

    @property
    def status(self) -> str:
        return (
            "unreadable" if self.table is None else "ok" if self.row_count else "empty"
        )


def publish_datasets(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> None:
    """Fully overwrite each named dataset, creating ``root`` if needed and leaving its other entries untouched."""

    def try_publish(name: str) -> Exception | None:
        try:
            write_table(tables[name], root, name)
        except _SPARK_EXCEPTIONS as error:
            return error
        return None

    errors = {
        name: error
        for name, error in zip(tables, run_concurrently(spark, try_publish, tables))
        if error
    }
    if errors:
        raise PublishError(list(errors)) from next(iter(errors.values()))


def publish_metrics(
    counts_df: DataFrame, root: str, metrics: Sequence[Metric] = METRICS
) -> None:
    """Publish the output of ``count_metrics``. Materialize ``counts_df`` first, as it is read once per metric."""
    publish_datasets(counts_df.sparkSession, metric_tables(counts_df, metrics), root)


def publish_metrics_staged(counts_df: DataFrame, root: str, staging_root: str) -> None:
    """Publish metrics through a staging directory, for use when ``root`` has concurrent readers.

    All datasets are first written under ``staging_root``, which must be on the same file system, so a failed write
    leaves ``root`` unchanged. Each is then renamed into place, and its previous version is kept under ``staging_root``.
    """
    fs = Files(counts_df.sparkSession)
    staging_dir = f"{staging_root}/{uuid.uuid4().hex}"
    publish_metrics(counts_df, staging_dir)
    fs.make_folder(root)
    for metric in METRICS:
        target_path = f"{root}/{metric.name}{_SUFFIX}"
        if fs.exists(target_path):
            fs.move(target_path, f"{staging_dir}/replaced-{metric.name}{_SUFFIX}")
        fs.move(f"{staging_dir}/{metric.name}{_SUFFIX}", target_path)


def read_metric(spark: SparkSession, root: str, metric: Metric) -> DataFrame:
    """Read the published dataset for a metric."""
    schema = f"{quoted(metric.heading)} {metric.key_type}, {COUNT_HEADING} bigint"
    return read_parquet(spark, f"{root}/{metric.name}{_SUFFIX}", schema)


def read_metrics(
    spark: SparkSession, root: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Union the published datasets into one DataFrame with columns ``metric, metric_key, total_accidents``."""
    metric_dfs = [
        read_metric(spark, root, metric).selectExpr(
            f"{literal(metric.name)} AS metric",
            f"string({quoted(metric.heading)}) AS metric_key",
            f"{COUNT_HEADING} AS total_accidents",
        )
        for metric in metrics
    ]
    return reduce(DataFrame.union, metric_dfs)


def discover_datasets(spark: SparkSession, root: str) -> list[Dataset]:
    """Find and validate all ``*.parquet`` subdirectories, regardless of writer. Errors are logged, not raised."""
    fs = Files(spark)
    if not fs.exists(root):
        logger.error("the result folder %s does not exist", root)
        return []

    def inspect_dataset(dataset_dir: FileEntry) -> Dataset:
        name = dataset_dir.name.removesuffix(_SUFFIX)
        try:
            df = read_parquet(spark, dataset_dir.path)
            observation = Observation()
            # count() would rely on the Parquet footers; a noop write also decodes the data.
            df.observe(observation, F.expr("count(*) AS rows")).write.save(
                format="noop", mode="append"
            )
            return Dataset(name, df, observation.get["rows"])
        except _SPARK_EXCEPTIONS as error:
            logger.warning(
                "dataset %s is unreadable: %s", name, str(error).partition("\n")[0]
            )
            return Dataset(name, None, None)

    dataset_dirs = [
        entry
        for entry in fs.entries(root)
        if entry.is_folder and entry.name.endswith(_SUFFIX)
    ]
    return run_concurrently(spark, inspect_dataset, dataset_dirs)


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Return a ``metric, status, row_count`` row for each dataset in a results directory."""
    rows = [
        (dataset.name, dataset.status, dataset.row_count)
        for dataset in discover_datasets(spark, root)
    ]
    return create_small_dataframe(
        spark, rows, "metric string, status string, row_count bigint"
    )
