"""Helper for evaluating an expensive expression only once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a value in a generator to block filter pushdown on a column that is both filtered on and selected.

    Spark pushes a filter below a plain projection by inlining the expression, which evaluates it twice.
    Filters on a generator's output are not pushed down. The value itself is unchanged.
    """
    return F.explode(F.array(value))
