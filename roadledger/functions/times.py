"""Expressions for parsing timestamps and computing durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.quoting import quoted

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Requires a full date, with an optional time and offset. Spark's cast would also accept a bare year, or a
# bare time, which it resolves against the current date.
_ISO_TIMESTAMP_PATTERN = (
    r"^ *+\d{4}-\d\d?+-\d\d?+(?:[ T]\d[\d:.]*+(?:Z| ?[+-]\d[\d:]*+)?+)?+ *+\z"
)
# Spark requires seconds before an offset; ISO 8601 does not.
_MINUTES_BEFORE_OFFSET = r"([ T]\d\d?:\d\d?)(?=Z| ?[+-])"


def parse_timestamp(column: str) -> Column:
    """Parse ISO dates or date-times as timestamps, truncated to microseconds. Other values become null.

    Nearly all values use ``yyyy-MM-dd HH:mm:ss``. A fast path detects these by length and separator positions
    and casts them directly, since the regex check would double the cost.
    """
    text = quoted(column)
    is_plain = f"octet_length({text}) = 19 AND instr({text}, '-') = 5 AND instr({text}, ':') = 14"
    with_seconds = f"regexp_replace({text}, r'{_MINUTES_BEFORE_OFFSET}', '$1:00')"
    return F.expr(
        f"""coalesce(CASE WHEN {is_plain} THEN try_cast({text} AS timestamp) END,
                     CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast({with_seconds} AS timestamp) END)"""
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
