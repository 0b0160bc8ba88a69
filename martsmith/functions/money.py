"""Monetary amounts as integer cents, so sums are exact regardless of row order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint


def cents(amount: str) -> Column:
    """Convert an amount with at most two decimal places to integer cents, treating null as 0."""
    return coalesce(rint(col(amount) * 100).cast("long"), lit(0))
