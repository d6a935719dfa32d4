"""Expressions that normalize labels and derive them from hours and codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.quoting import literal, quoted

# Inclusive hour range for each period of the day. Every other hour is NIGHT.
TIME_PERIODS = {"MORNING": (6, 11), "AFTERNOON": (12, 17), "EVENING": (18, 21)}
# Severity codes and their labels. Every other code is UNKNOWN.
SEVERITY_CATEGORIES = {1: "LOW", 2: "MODERATE", 3: "HIGH", 4: "SEVERE"}

_EDGE_WHITESPACE_PATTERN = r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"


def normalize_label(column: str) -> Column:
    """Uppercase a label and trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return F.expr(f"upper(trim({quoted(column)}))")


def is_normalized(label: Column) -> Column:
    """Check that a label is uppercase and has no leading or trailing Unicode whitespace."""
    return (label == F.upper(label)) & ~label.rlike(_EDGE_WHITESPACE_PATTERN)


def bucket_label(
    column: str, buckets: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Return the label of the first bucket whose inclusive range contains the value, or ``default``."""
    cases = " ".join(
        f"WHEN {quoted(column)} BETWEEN {low} AND {high} THEN {literal(label)}"
        for label, (low, high) in buckets.items()
    )
    return F.expr(f"CASE {cases} ELSE {literal(default)} END")


def code_label(column: str, labels: Mapping[int, str], default: str) -> Column:
    """Map a numeric code to its label, using ``default`` for unmapped codes and nulls."""
    cases = " ".join(
        f"WHEN {code} THEN {literal(label)}" for code, label in labels.items()
    )
    return F.expr(f"CASE {quoted(column)} {cases} ELSE {literal(default)} END")


def time_period(hour: str = "hour") -> Column:
    """Map an hour to its period of the day."""
    return bucket_label(hour, TIME_PERIODS, "NIGHT")


def severity_category(severity: str = "severity") -> Column:
    """Map a severity code to its category."""
    return code_label(severity, SEVERITY_CATEGORIES, "UNKNOWN")


def is_serious() -> Column:
    """Check whether a report has one of the two highest severity levels."""
    return F.expr("severity IN (3, 4)")


def light_level() -> Column:
    """Derive the light level from the three normalized daylight columns."""
    return F.expr("""
        CASE WHEN (sunrise_sunset IN ('DAY', 'NIGHT') AND civil_twilight IN ('DAY', 'NIGHT')
                   AND nautical_twilight IN ('DAY', 'NIGHT')) IS NOT TRUE THEN 'UNKNOWN'
             WHEN sunrise_sunset = 'DAY' THEN 'DAY'
             WHEN civil_twilight = 'DAY' THEN 'CIVIL'
             WHEN nautical_twilight = 'DAY' THEN 'NAUTICAL'
             ELSE 'DARK' END
        """)
