"""Expressions for parsing numeric strings and handling non-finite values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.quoting import quoted

# Stricter than Spark's casts, which also accept "1d", "0x1p3", "Infinity" and padded integers.
INTEGER_PATTERN = r"^[+-]?+\d++\z"
DECIMAL_PATTERN = r"^ *+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN) *+\z"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    text = quoted(column)
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {data_type}) END"
    )


def parse_field(column: str, data_type: str) -> Column:
    """Parse a string column as ``int``, ``bigint``, ``double`` or ``string``. Invalid values become null."""
    if data_type == "string":
        return F.expr(quoted(column))
    return _cast_if_matches(
        column, DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN, data_type
    )


def finite_or_null(column: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(column)})"
    return F.expr(f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END")


def clamp(column: str, low: float, high: float) -> Column:
    """Clamp finite values to ``[low, high]``. All other values become null."""
    value = f"double({quoted(column)})"
    return F.expr(
        f"CASE WHEN abs({value}) < double('Infinity') THEN least(greatest({value}, {low}), {high}) END"
    )


def bucket_index(column: str, edges: Sequence[float]) -> Column:
    """Return the 1-based bucket index of a value. Lower edges are inclusive, and NaN maps to null."""
    value = f"nanvl({quoted(column)}, NULL)"
    return F.expr(" + ".join(["1", *(f"int({value} >= {edge}d)" for edge in edges)]))
