"""Parquet tables written by batch or streaming jobs in sequential batches numbered from 0.

A batch is committed only once Spark writes its ``_SUCCESS`` marker, and rewriting the latest batch ID replaces
that batch. A failed write therefore leaves the table readable, and retries are idempotent. Concurrent writers
are not supported.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.feed import get_latest_per_key
from roadledger.sources.files import Files, escape_glob
from roadledger.sources.tables import SUCCESS_MARKER_OPTIONS

# Maximum number of segment directories scanned per read, regardless of table size.
MAX_SEGMENTS = 8
# An older segment is compacted only when the newer segments total at least this fraction of its size.
REWRITE_RATIO = 0.5

_FIRST_BATCH = "_FIRST_BATCH"


class BatchLog:
    """A log of consecutive batches stored at ``<path>/batch=<batch_id>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def next_number(self) -> int:
        """Return the ID after the last committed batch, using binary search to avoid an unbounded listing."""
        fs, upper_bound = Files(self.spark), 1

        def is_missing(batch_id: int) -> bool:
            return not fs.exists(f"{self.folder(batch_id)}/_SUCCESS")

        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, overwriting any previous attempt."""
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self.folder(batch_id), mode="overwrite"
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), with their ID in the ``batch`` column."""
        batch_ids = range(self.next_number()) if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"no complete batch in {self.path}")
        batch_dirs = [escape_glob(self.folder(batch_id)) for batch_id in batch_ids]
        return self.spark.read.option("basePath", self.path).parquet(*batch_dirs)


class Segment(NamedTuple):
    """A directory containing the rows of batches ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class AppendOnlyTable:
    """An append-only table of batches, compacted so that reads scan at most ``MAX_SEGMENTS`` directories.

    When the limit is exceeded, the newest segments are compacted into ``<path>/merged/<last batch>``. A large older
    segment is skipped until newer ones reach ``REWRITE_RATIO`` of its size, so small batches never force a full rewrite.

    :param compact: transformation applied during compaction, such as an aggregation or sort. Its input
        includes the ``batch`` column, which it may keep or drop.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact: Callable[[DataFrame], DataFrame]
    ):
        self.log = BatchLog(spark, path)
        self.compact = compact
        self._files = Files(spark)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, then compact if there are more than ``MAX_SEGMENTS`` segments."""
        self.log.write(df, batch_id)
        if (
            batch_id >= MAX_SEGMENTS
            and len(segments := self.segments(batch_id)) > MAX_SEGMENTS
        ):
            segments_to_compact = self._newest_worth_merging(segments)
            output_dir = self._merged_folder(batch_id)
            self.compact(self._read(segments_to_compact)).write.parquet(
                output_dir, mode="overwrite"
            )
            self._files.create(
                f"{output_dir}/{_FIRST_BATCH}", str(segments_to_compact[0].first)
            )

    def segments(self, until: int | None = None) -> list[Segment]:
        """Return the table's segments as of batch ``until``, oldest first."""
        segments, last_id = [], self.log.next_number() - 1
        last_id = last_id if until is None else min(last_id, until)
        while last_id >= 0:
            marker_path = f"{self._merged_folder(last_id)}/{_FIRST_BATCH}"
            if self._files.exists(marker_path) and (
                first_id := self._files.first_line(marker_path)
            ):
                segments.append(
                    Segment(int(first_id), last_id, self._merged_folder(last_id))
                )
            else:
                segments.append(Segment(last_id, last_id, self.log.folder(last_id)))
            last_id = segments[-1].first - 1
        return segments[::-1]

    def read(self, until: int | None = None) -> DataFrame:
        """Read all rows as of batch ``until``, including the ``batch`` column where compaction preserved it."""
        if not (segments := self.segments(until)):
            raise FileNotFoundError(f"no complete batch in {self.log.path}")
        return self._read(segments)

    def _merged_folder(self, last_id: int) -> str:
        return f"{self.log.path}/merged/{last_id}"

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        dfs = []
        if uncompacted_ids := [
            segment.last for segment in segments if segment.first == segment.last
        ]:
            dfs.append(self.log.read(uncompacted_ids))
        if compacted_dirs := [
            escape_glob(segment.folder)
            for segment in segments
            if segment.first < segment.last
        ]:
            dfs.append(self.log.spark.read.parquet(*compacted_dirs))
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _newest_worth_merging(self, segments: list[Segment]) -> list[Segment]:
        sizes = [
            sum(entry.size for entry in self._files.entries(segment.folder))
            for segment in segments
        ]
        start_index = MAX_SEGMENTS - 1
        while (
            start_index > 0
            and sum(sizes[start_index:]) >= REWRITE_RATIO * sizes[start_index - 1]
        ):
            start_index -= 1
        return segments[start_index:]


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` per key (default: the latest batch).

    Each batch contains only changed rows, so its write cost does not grow with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str] = ("batch",),
    ):
        self.keys = keys
        self.batches = AppendOnlyTable(
            spark, path, lambda df: get_latest_per_key(df, keys, version)
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df`` as batch ``batch_id`` (default: the next batch). It must have at most one row per key."""
        self.batches.write(
            df, self.batches.log.next_number() if batch_id is None else batch_id
        )

    def is_written(self, until: int | None = None) -> bool:
        """Return whether the table has a committed batch as of batch ``until``."""
        return bool(self.batches.segments(until))

    def versions(
        self, until: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read current and some superseded rows as of batch ``until``, optionally only for keys in ``keys_df``."""
        df = self.batches.read(until)
        return df if keys_df is None else df.join(keys_df, list(self.keys), "left_semi")

    def read(
        self, until: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Like ``versions``, but keep only the latest row per key. A single segment needs no deduplication shuffle."""
        segments = self.batches.segments(until)
        df = self.versions(segments[-1].last if segments else until, keys_df)
        return (self.batches.compact(df) if len(segments) > 1 else df).drop("batch")
