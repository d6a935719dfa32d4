"""Cleaning of raw reports.

A report is *clean* if it has a severity, a state, a city and a valid start time. Duplicates are kept,
and empty strings are not treated as null. All transformations are row-level and support batch and streaming.
Column names are matched case-insensitively and keep the casing of the input.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.labels import normalize_label
from roadledger.functions.quoting import quoted
from roadledger.functions.reuse import prevent_filter_pushdown
from roadledger.functions.times import parse_timestamp
from roadledger.operators.features import add_features
from roadledger.schema import (
    CLEANING_INPUTS,
    LABEL_COLUMNS,
    NON_NULL_COLUMNS,
    TIME_COLUMNS,
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in ``df``, matched case-insensitively, in the DataFrame's casing."""
    actual_names = {name.lower(): name for name in df.columns}
    return [
        actual_names[name.lower()] for name in names if name.lower() in actual_names
    ]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any of the named columns is missing."""
    missing = [name for name in names if not get_existing_columns(df, [name])]
    if missing:
        raise MissingColumnsError(
            f"the input lacks required columns: {', '.join(missing)}"
        )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def as_timestamp(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column to a timestamp; malformed strings become null."""
    [name] = get_existing_columns(df, [column])
    is_string = dict(df.dtypes)[name] == "string"
    return parse_timestamp(name) if is_string else F.to_timestamp(quoted(name))


def parse_times(df: DataFrame, columns: Iterable[str] = TIME_COLUMNS) -> DataFrame:
    """Replace time columns with parsed timestamps; malformed strings become null."""
    return df.withColumns(
        {name: as_timestamp(df, name) for name in get_existing_columns(df, columns)}
    )


def drop_incomplete(
    df: DataFrame, columns: Iterable[str] = NON_NULL_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(columns))


def normalize_labels(
    df: DataFrame, columns: Iterable[str] = LABEL_COLUMNS
) -> DataFrame:
    """Upper-case and trim label columns, skipping any that are missing."""
    return df.withColumns(
        {name: normalize_label(name) for name in get_existing_columns(df, columns)}
    )


def is_clean(raw_df: DataFrame) -> Column:
    """Return whether a raw report passes the cleaning filters."""
    return all_not_null(NON_NULL_COLUMNS) & F.isnotnull(
        as_timestamp(raw_df, "start_time")
    )


def is_malformed_timestamp(raw_df: DataFrame, column: str) -> Column:
    """Return whether a value is non-null but cannot be parsed as a timestamp."""
    return F.isnotnull(column) & F.isnull(as_timestamp(raw_df, column))


def get_strict_failure_conditions(raw_df: DataFrame) -> dict[str, Column]:
    """Return the strict-mode failure condition per time column. End times are checked only in clean reports."""
    return {
        "start_time": is_malformed_timestamp(raw_df, "start_time"),
        "end_time": is_malformed_timestamp(raw_df, "end_time") & is_clean(raw_df),
    }


def fail_on_malformed_timestamps(raw_df: DataFrame) -> DataFrame:
    """Add a lazy strict-mode check that fails any action on a malformed timestamp and reports the value.

    The check is a generator over the required columns, so Spark neither prunes it when the timestamps are
    unused downstream, nor pushes filters on those columns below it.
    """
    errors = [
        F.when(
            condition,
            F.raise_error(F.format_string(f"malformed {column}: '%s'", column)),
        )
        for column, condition in get_strict_failure_conditions(raw_df).items()
    ]
    required = get_existing_columns(raw_df, NON_NULL_COLUMNS)
    checked_df = raw_df.withColumn(
        "_checked", prevent_filter_pushdown(F.coalesce(*errors, F.struct(*required)))
    )
    return checked_df.withColumns(
        {name: F.expr(f"_checked.{name}") for name in required}
    ).drop("_checked")


def standardize_reports(raw_df: DataFrame) -> DataFrame:
    """Parse timestamps, normalize labels and add derived features, keeping incomplete reports."""
    require_columns(raw_df, CLEANING_INPUTS)
    return add_features(normalize_labels(parse_times(raw_df)))


def clean_reports(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the clean reports with parsed timestamps, normalized labels and derived features.

    Reports with a malformed start time are dropped, and a malformed end time becomes null. With ``strict``,
    either one fails the job instead. Other columns pass through unchanged.
    """
    require_columns(raw_df, CLEANING_INPUTS)
    start_col, end_col = get_existing_columns(raw_df, TIME_COLUMNS)
    timestamps = {
        start_col: prevent_filter_pushdown(as_timestamp(raw_df, start_col)),
        end_col: as_timestamp(raw_df, end_col),
    }
    labels = {
        name: normalize_label(name)
        for name in get_existing_columns(raw_df, LABEL_COLUMNS)
    }
    normalized_df = drop_incomplete(
        fail_on_malformed_timestamps(raw_df) if strict else raw_df
    ).withColumns(timestamps | labels)
    return add_features(drop_incomplete(normalized_df, [start_col]))
