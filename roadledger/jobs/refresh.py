"""Incremental refresh of published metrics from corrections and withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns
from roadledger.operators.cleaning import clean_reports
from roadledger.operators.metrics import count_metrics
from roadledger.schema import METRIC_INPUTS
from roadledger.scratch import prepare_lookup_table
from roadledger.sources.batch_tables import BatchLog
from roadledger.sources.metric_store import publish_metrics
from roadledger.sources.report_table import ReportTable


class MetricRefresher:
    """Incrementally maintain a snapshot's metrics as change messages are applied.

    ``state_dir`` stores the winning message for each changed report and the counts for all keys, so a key
    outside the top N can enter it later. A batch is committed once its counts are written; if it fails before
    that, the next batch reuses its number and overwrites its partial output.
    """

    def __init__(self, snapshot: DataFrame, state_dir: str, output_dir: str):
        self.reports = ReportTable(
            snapshot.select("id", *METRIC_INPUTS), f"{state_dir}/changes"
        )
        self.counts = BatchLog(snapshot.sparkSession, f"{state_dir}/counts")
        self.output_dir = output_dir

    def publish(self) -> None:
        """Publish the current counts."""
        publish_metrics(self._current_counts(), self.output_dir)

    def apply(self, messages_df: DataFrame) -> None:
        """Update and publish the counts, subtracting each affected report's old version and adding its new one.

        This is idempotent: replayed messages and messages older than one already applied have no effect.
        """
        counts_df = self._current_counts()
        batch_number = self.counts.next_number() - 1
        self.reports.apply(messages_df, batch_number)
        ids_df = prepare_lookup_table(messages_df.select("id").distinct())
        before_df = self.reports.read(batch_number - 1, ids_df).withColumn(
            "sign", F.lit(-1)
        )
        after_df = self.reports.read_changed(batch_number, ids_df).withColumn(
            "sign", F.lit(1)
        )
        deltas_df = count_metrics(
            clean_reports(before_df.unionByName(after_df)), weight="sign"
        )
        merged_df = (
            counts_df.unionByName(deltas_df)
            .groupBy("metric", "metric_key")
            .agg(*sum_columns("total_accidents"))
        )
        self.counts.write(merged_df.filter("total_accidents <> 0"), batch_number + 1)
        self.publish()

    def _current_counts(self) -> DataFrame:
        """Return the counts from the last committed batch, initializing batch 0 from the snapshot if needed."""
        if self.counts.next_number() == 0:
            self.counts.write(count_metrics(clean_reports(self.reports.snapshot)), 0)
        return self.counts.read([self.counts.next_number() - 1]).drop("batch")
