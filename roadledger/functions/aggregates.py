"""Aggregate expressions shared by most report tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.labels import is_serious


def total_accidents() -> Column:
    """Count the reports in a group."""
    return F.expr("count(*) AS total_accidents")


def serious_count() -> Column:
    """Count the serious reports in a group."""
    return F.count_if(is_serious()).alias("serious_count")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll counts up to coarser groups."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]
