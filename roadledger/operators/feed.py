"""Change feed processing: new reports, corrections and withdrawals.

Messages with the same ``feed_id`` are duplicates. A report's messages are ordered by ``reported_at``, then
``feed_id``. Only the exact change types 'new' and 'withdraw' get special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.times import MICROS_PER_HOUR, micros_between
from roadledger.operators.cleaning import clean_reports
from roadledger.operators.running import running_sum, split_hot_groups

MESSAGE_ORDER = ("reported_at", "feed_id")
LATE_AFTER_HOURS = 24


def is_late() -> Column:
    """Return whether a report was sent more than a day after its ``start_time``, which must already be parsed."""
    return (
        micros_between("start_time", "reported_at") > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )


def new_reports(messages: DataFrame) -> DataFrame:
    """Return the clean reports from 'new' messages, including duplicates."""
    return clean_reports(messages.filter("change_type = 'new'"))


def get_distinct_new_reports(messages: DataFrame) -> DataFrame:
    """Return the clean reports from deduplicated 'new' messages."""
    return new_reports(messages.distinct())


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Return the latest row per key. Partial aggregation means each task shuffles only one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def build_report_history(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per report version, with its raw ``columns`` and validity interval.

    Every message except a withdrawal opens a version, which is valid until the report's next message. Reports
    with too many messages for one task are sorted across multiple tasks.
    """
    events = messages.selectExpr(
        *MESSAGE_ORDER, "id", *columns, "int(change_type <> 'withdraw') AS opens"
    )
    regular_df, hot_df = split_hot_groups(events, ["id"])
    report_window = Window.partitionBy("id").orderBy(*MESSAGE_ORDER)
    versions = regular_df.distinct().withColumns(
        {
            "version": F.sum("opens").over(report_window),
            "valid_to": F.lead("reported_at").over(report_window),
        }
    )
    if hot_df is not None:
        versions = versions.unionByName(_add_versions_for_hot_keys(hot_df.distinct()))
    return versions.filter("opens = 1").selectExpr(
        "feed_id",
        "id",
        "int(version) AS version",
        *columns,
        "reported_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _add_versions_for_hot_keys(events: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to`` without putting all of a report's messages in one window partition."""
    versions = running_sum(events, ["id"], MESSAGE_ORDER, "opens").withColumnRenamed(
        "running_sum", "version"
    )
    # Each message closes the previous version, unless a withdrawal has already closed it.
    end_times = versions.groupBy("id", F.expr("version - opens AS version")).agg(
        F.min("reported_at").alias("valid_to")
    )
    return (
        versions.filter("opens = 1")
        .join(end_times, ["id", "version"], "left")
        .drop("group_sum")
    )


def get_versions_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the version of each report that was valid at ``as_of``."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.col("is_current") | (F.col("valid_to") > as_of))
    )
