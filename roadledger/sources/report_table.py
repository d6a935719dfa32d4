"""The accident table, maintained from a change feed of new reports, corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.feed import MESSAGE_ORDER, get_latest_per_key
from roadledger.schema import REPORT_COLUMNS
from roadledger.sources.batch_tables import UpsertTable
from roadledger.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    read_parquet,
    require_success_marker,
)


class ReportTable:
    """A merge-on-read table: an immutable snapshot plus the latest message for each changed id.

    Changed ids are spread across all snapshot files, so merging a batch into the snapshot would rewrite the
    whole table each time. Storing changes separately keeps the cost proportional to the batch size. Withdrawals
    are retained as tombstones, so an older message that arrives late cannot restore a withdrawn report.
    """

    def __init__(self, snapshot: DataFrame, changes_path: str):
        """Initialize a table with the columns of ``snapshot``: ``id`` and any other columns present in messages."""
        self.snapshot = snapshot
        self.changes = UpsertTable(
            snapshot.sparkSession, changes_path, ["id"], version=MESSAGE_ORDER
        )

    @classmethod
    def create(cls, snapshot: DataFrame, path: str) -> "ReportTable":
        """Create a table from the report columns of a snapshot. Fails if one already exists at ``path``."""
        snapshot.select(*REPORT_COLUMNS).write.options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(f"{path}/snapshot")
        return cls.open(snapshot.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ReportTable":
        """Open the table that ``create`` wrote to ``path``."""
        require_success_marker(spark, f"{path}/snapshot")
        return cls(read_parquet(spark, f"{path}/snapshot"), f"{path}/changes")

    def apply(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of messages. Batches may overlap and arrive in any order."""
        latest_df = get_latest_per_key(
            messages.select(*MESSAGE_ORDER, "change_type", *self.snapshot.columns),
            ["id"],
        )
        self.changes.upsert(latest_df, batch_id)

    def read(
        self, as_of_batch: int | None = None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the report columns and the ``feed_id`` of the latest message, which is null for snapshot rows.

        :param as_of_batch: read the table as it was after this batch.
        :param ids: read only the reports whose ``id`` is in this DataFrame.
        """
        snapshot = (
            self.snapshot if ids is None else self.snapshot.join(ids, "id", "left_semi")
        )
        snapshot = snapshot.selectExpr("*", "bigint(NULL) AS feed_id")
        if not self.changes.is_written(as_of_batch):
            return snapshot
        unchanged_df = snapshot.join(
            self.changes.versions(as_of_batch, ids), "id", "left_anti"
        )
        return unchanged_df.unionByName(self.read_changed(as_of_batch, ids))

    def read_changed(
        self, as_of_batch: int | None = None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but return only reports inserted or updated by the feed. The snapshot is not scanned."""
        latest_df = self.changes.read(as_of_batch, ids)
        return latest_df.filter("change_type <> 'withdraw'").select(
            *self.snapshot.columns, "feed_id"
        )
