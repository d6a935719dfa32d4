"""Partitioning and caching helpers. These change the physical layout without changing the data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.scratch import checkpoint_with_metrics

MIN_PARTITIONS = 16


def get_default_num_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of ``MIN_PARTITIONS``."""
    return max(MIN_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def maybe_repartition(
    df: DataFrame, num_partitions: int | None, keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition into ``num_partitions``, hashing by ``keys`` if given and using round-robin otherwise.

    ``None`` returns the DataFrame unchanged: no job here requires this shuffle, so it is opt-in.
    """
    return df if num_partitions is None else df.repartition(num_partitions, *keys)


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster and sort rows by key for writing. AQE splits skewed partitions and coalesces small ones."""
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys, *then_by)


def cluster_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Cluster rows by day and sort them by ``time_column`` within each partition."""
    return cluster_by_keys(
        df.withColumn("_day", F.to_date(time_column)), ["_day"], then_by=[time_column]
    ).drop("_day")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block and unpersist it on exit, even if the block raises."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class TableStats(NamedTuple):
    """Row, column and non-empty partition counts of a table."""

    rows: int
    columns: int
    partitions: int


def materialize_with_stats(df: DataFrame) -> tuple[DataFrame, TableStats]:
    """Materialize a DataFrame, preserving its partitioning, and collect its stats in the same pass."""
    # The lower 33 bits of this ID hold the row number within the partition.
    flagged_df = df.withColumn(
        "_opens_partition", F.expr(f"monotonically_increasing_id() % {1 << 33} = 0")
    )
    materialized_df, metrics = checkpoint_with_metrics(
        flagged_df, partitions=F.count_if("_opens_partition")
    )
    return materialized_df.drop("_opens_partition"), TableStats(
        metrics["rows"], len(df.columns), metrics["partitions"]
    )
