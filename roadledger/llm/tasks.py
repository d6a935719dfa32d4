"""Helpers for running vectorized code in Spark tasks: mapping over small Arrow batches and tree aggregation."""

import io
import math
import pickle
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.llm.frames import carried, unpack_passthrough_columns
from roadledger.scratch import create_scratch_dir
from roadledger.sources.files import Files

Summary = TypeVar("Summary")
Columns = dict[str, pa.Array | np.ndarray | list]

# Sized so that a batch and the arrays derived from it fit in the CPU cache.
BATCH_BYTES = 512 * 1024
BATCH_ROWS = 1024
SUMMARIES_PER_MERGE = 16

_ship_lock = threading.Lock()
_applications_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _applications_with_package:
            package = __name__.partition(".")[0]
            path = f"{create_scratch_dir(spark, 'code')}/{package}-for-tasks.zip"
            Files(spark).create(path, _build_archive(package))
            spark.sparkContext.addPyFile(path)
            _applications_with_package.add(spark.sparkContext)


def _build_archive(package: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``BATCH_BYTES`` of ``text`` each. A single text is never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < batch.num_rows:
            byte_offset = cumulative_bytes[start - 1] if start else 0
            end = min(
                np.searchsorted(cumulative_bytes, byte_offset + BATCH_BYTES) + 1,
                start + BATCH_ROWS,
            )
            yield batch.slice(start, end - start)
            start = end


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert arrays or lists to a record batch with exactly the given schema."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of small batches.

    ``func`` may yield any number of column dicts. ``df`` must have a ``text`` column.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(split_batches(batches)):
            yield to_record_batch(columns, arrow_schema)
        # The worker is reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each small batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def annotate_rows(
    df: DataFrame, annotate: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Return the ``carried`` passthrough struct plus the ``ddl`` columns that ``annotate`` computes per batch."""
    schema = StructType([df.schema["carried"], *StructType.fromDDL(ddl)])
    return map_batches(
        df, lambda batch: {"carried": batch["carried"]} | annotate(batch), schema
    )


def annotate_texts(
    df: DataFrame,
    annotate: Callable[[pa.Array], Columns],
    ddl: str,
    carry: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Return the ``carry`` columns followed by the ``ddl`` columns that ``annotate`` computes from each text.

    A computed column replaces a passthrough column of the same name. Null texts are passed as empty strings.
    """
    input_df = df.select(carried(carry), F.coalesce(text, F.lit("")).alias("text"))
    return unpack_passthrough_columns(
        annotate_rows(input_df, lambda batch: annotate(batch["text"]), ddl)
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, unchanged. Null texts are passed as empty strings."""
    input_df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )

    def filter_batch(batch):
        filtered = batch.filter(predicate(batch["text"].fill_null("")))
        return {"row": filtered["row"], "text": filtered["text"]}

    filtered_df = map_batches(input_df, filter_batch, input_df.schema)
    return filtered_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def tree_aggregate(
    df: DataFrame,
    summarize_partition: Callable[[Iterator[pa.RecordBatch]], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Aggregate a DataFrame with a ``text`` column into a single summary of bounded size.

    Each partition produces one summary. Summaries are merged in partition order, ``SUMMARIES_PER_MERGE`` at a
    time, so neither a task nor the driver holds more than that many, regardless of the partition count.
    """
    ddl = "position long, summary binary"

    def aggregate_partition(batches):
        summary = pickle.dumps(summarize_partition(batches))
        yield {"position": [TaskContext.get().partitionId()], "summary": [summary]}

    def merge_summaries(table: pa.Table) -> Summary:
        return reduce(
            merge,
            (
                pickle.loads(value.as_py())
                for value in table.sort_by("position")["summary"]
            ),
        )

    def merge_group(key, table):
        return pa.table(
            {
                "position": [key[0].as_py()],
                "summary": [pickle.dumps(merge_summaries(table))],
            }
        )

    summaries = map_partitions(df, aggregate_partition, ddl)
    num_summaries = df.rdd.getNumPartitions()
    if num_summaries == 0:
        return summarize_partition(iter(()))
    while num_summaries > SUMMARIES_PER_MERGE:
        with_parent = summaries.withColumn(
            "parent", F.expr(f"position div {SUMMARIES_PER_MERGE}")
        )
        summaries = with_parent.groupBy("parent").applyInArrow(merge_group, ddl)
        num_summaries = math.ceil(num_summaries / SUMMARIES_PER_MERGE)
    return merge_summaries(summaries.toArrow())
