"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.quoting import quoted
from roadledger.sources.files import Files

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="roadledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    Files(spark).make_temporary_folder(path)
    return path


def _attach_observation(
    df: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, F.expr("count(*) AS rows"), *agg_exprs), observation


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so downstream steps can reuse it without recomputation."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, computing its row count (``rows``) and the given aggregates in the same pass."""
    observed_df, observation = _attach_observation(df, aggregates)
    return checkpoint_df(observed_df), observation.get


def write_scratch_table(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a DataFrame to a scratch table and return the table and its row count.

    Use this instead of a checkpoint for iterative joins. A checkpoint inherits its plan's size estimate,
    which compounds with each iteration, whereas a table reports its actual size.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'step')}/rows"
    observed_df, observation = _attach_observation(df, {})
    observed_df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get["rows"]


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a lookup table for a join with a large DataFrame whose join key may be skewed.

    The table is checkpointed and broadcast only if its measured size is within the limit. Otherwise it is
    a direct input to a sort-merge join, the plan shape that adaptive query execution needs to handle skew.
    """
    var_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    size_exprs = [
        f"coalesce(octet_length(string({quoted(name)})), 0)" for name in var_width_cols
    ]
    row_size_expr = " + ".join([str(16 * len(df.columns)), *size_exprs])
    df, metrics = checkpoint_with_metrics(
        df, size=F.expr(f"coalesce(sum({row_size_expr}), 0)")
    )
    return (
        F.broadcast(df)
        if metrics["size"] <= BROADCAST_LIMIT_BYTES
        else df.hint("merge")
    )
