"""Daily accident surge detection, shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SURGE_ACCIDENTS = 5
SURGE_FACTOR = 3


def is_surge(day_count: str, baseline_count: str, baseline_days: int) -> Column:
    """Check whether a day's count reaches ``MIN_SURGE_ACCIDENTS`` and exceeds three times the baseline daily mean.

    The comparison uses integer arithmetic, so a count of exactly three times the mean is never a surge.
    """
    return F.expr(
        f"{day_count} >= {MIN_SURGE_ACCIDENTS}"
        f" AND {day_count} * {baseline_days} > {SURGE_FACTOR} * {baseline_count}"
    )
