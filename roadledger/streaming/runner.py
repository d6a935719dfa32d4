"""Shared utilities for streaming jobs.

A job is a function that takes a stream and a folder and returns a ``DataStreamWriter``. The folder holds the
job's checkpoint and output, so a job restarted with the same folder resumes where it stopped.
Start the writer with any trigger, or pass it to ``run_job``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadledger.operators.layout import cached, cluster_by_keys
from roadledger.schema import MESSAGE_SCHEMA
from roadledger.sources.batch_tables import AppendOnlyTable
from roadledger.sources.files import escape_glob

FeedJob = Callable[[DataFrame, str], DataStreamWriter]
BatchWriter = Callable[[DataFrame, int], None]

STREAM_SETTINGS = {
    # Stateful aggregation jobs keep every feed_id in the state store, so use RocksDB to hold state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A message backlog larger than this is split across multiple micro-batches.
MAX_BYTES_PER_BATCH = 256 * 1024**3
# By default Spark skips files a week older than the newest, but moved and extracted files keep their original mtime.
_MAX_FILE_AGE = "365000d"


def read_file_stream(
    spark: SparkSession,
    landing: str,
    file_format: str,
    schema: StructType | str,
    **options: int,
) -> DataFrame:
    """Stream all files that appear under ``landing``, recursively and regardless of file age."""
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE, **options
    )
    return reader.load(escape_glob(landing), format=file_format, schema=schema)


def read_message_stream(
    spark: SparkSession, landing: str, schema: StructType | str = MESSAGE_SCHEMA
) -> DataFrame:
    """Stream messages from the Parquet files that appear under ``landing``."""
    return read_file_stream(
        spark, landing, "parquet", schema, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``feed_id``, no matter how late a redelivery arrives."""
    return messages.dropDuplicates(["feed_id"])


def build_batch_writer(
    stream: DataFrame, folder: str, output_mode: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch(df, batch_id)``. An interrupted batch is retried with the same rows."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{folder}/progress")


def build_deduplicating_writer(
    messages: DataFrame, folder: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Like ``build_batch_writer``, but deduplicate messages in any arrival order without using Spark's state store.

    Previously seen feed ids are stored in a table clustered by send date. Duplicates have the same send
    time, so each micro-batch reads only the dates it contains.
    """
    seen_ids = AppendOnlyTable(
        messages.sparkSession,
        f"{folder}/seen",
        lambda df: cluster_by_keys(df, ["sent_on"]),
    )

    def write_deduplicated_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("sent_on", F.to_date("reported_at"))
        new_df = dated_df.dropDuplicates(["feed_id"])
        if batch_id > 0:
            days = [day for (day,) in dated_df.select("sent_on").distinct().collect()]
            new_df = new_df.join(
                seen_ids.read(until=batch_id - 1).filter(F.col("sent_on").isin(days)),
                "feed_id",
                "left_anti",
            )
        with cached(new_df):
            write_batch(new_df.drop("sent_on"), batch_id)
            seen_ids.write(new_df.select("sent_on", "feed_id"), batch_id)

    return build_batch_writer(messages, folder, "append", write_deduplicated_batch)


def run_job(writer: DataStreamWriter, interval_seconds: int | None = None) -> None:
    """Process all available input and stop, or keep polling for more if ``interval_seconds`` is set."""
    if interval_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
