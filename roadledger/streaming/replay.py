"""Replay stored input through a streaming job, to backfill its output or test a change on historical data.

The input is split into groups of files (waves). The job starts and stops once per wave, simulating scheduled runs.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadledger.session import session_settings
from roadledger.sources.files import FileEntry, Files
from roadledger.streaming.runner import (
    STREAM_SETTINGS,
    FeedJob,
    read_message_stream,
    run_job,
)

MIN_WAVES = 3
MAX_MESSAGES_PER_WAVE = 2_000_000_000


def land_in_waves(
    spark: SparkSession,
    waves: Iterable[list[FileEntry]],
    landing: str,
    writer: DataStreamWriter,
) -> None:
    """Move staged files or directories into ``landing`` by wave, running the job after each non-empty wave."""
    fs = Files(spark)
    for wave in filter(None, waves):
        for entry in wave:
            fs.move(entry.path, f"{landing}/{entry.name}")
        run_job(writer)


def replay_feed(
    feed: DataFrame, folder: str, job: FeedJob, in_order: bool = False
) -> None:
    """Replay a stored feed through a streaming job, using ``folder`` as its working directory.

    With ``in_order``, waves are ordered by send time. Otherwise messages are assigned to waves at random, so
    duplicates and corrections can arrive in an earlier or later batch than the original message.
    """
    spark = feed.sparkSession
    fs = Files(feed.sparkSession)
    staging = f"{folder}/staging"
    landing = f"{folder}/landing"
    message_count = feed.count()
    wave_count = max(MIN_WAVES, math.ceil(message_count / MAX_MESSAGES_PER_WAVE))
    if message_count == 0:
        feed.write.parquet(f"{staging}/wave=0")
    else:
        wave_id = (
            _assign_wave_by_send_time(feed, wave_count)
            if in_order
            else F.floor(F.rand(seed=0) * wave_count)
        )
        feed.withColumn("wave", wave_id).write.partitionBy("wave").parquet(staging)

    fs.make_folder(landing)
    with session_settings(spark, STREAM_SETTINGS):
        writer = job(read_message_stream(spark, landing, feed.schema), folder)
        land_in_waves(
            spark,
            (fs.matching(staging, f"wave={n}") for n in range(wave_count)),
            landing,
            writer,
        )


def _assign_wave_by_send_time(feed: DataFrame, wave_count: int) -> Column:
    send_time_sql = "unix_micros(reported_at)"
    percentiles = [wave_id / wave_count for wave_id in range(1, wave_count)]
    bounds = feed.agg(
        F.percentile_approx(F.expr(send_time_sql), percentiles, 30 * wave_count)
    ).first()[0]
    when_clauses = " ".join(
        f"WHEN {send_time_sql} <= {bound} THEN {wave_id}"
        for wave_id, bound in enumerate(bounds)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(bounds)} END")
