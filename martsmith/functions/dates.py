"""Date and time arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``unix_timestamp`` and ``to_date`` with a pattern convert naive timestamps
through the session time zone, which can shift the hour or date. These helpers avoid that.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    sequence,
    to_date,
    trunc,
    year,
)

# The two datetime string formats used in the source data.
DATE_PATTERN = "yyyy-MM-dd"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def to_date_strict(df: DataFrame, column: str, pattern: str) -> Column:
    """Convert a column of ``df`` to a date. Strings must match ``pattern``, or the query fails."""
    is_string = dict(df.dtypes)[column] == "string"
    return to_date(column, pattern if is_string else None)


def midnight(date: datetime.date) -> Column:
    """Return the start of ``date`` as a ``timestamp_ntz`` literal, allowing predicate pushdown."""
    return lit(date.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def month_index(date: Column | str) -> Column:
    """Return an index that increments by one per calendar month."""
    return year(date) * 12 + month(date)


def hour_start(timestamp: Column | str) -> Column:
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return calendar days from ``start`` to ``end``, e.g. 1 for 23:50 to 00:10 the next day."""
    return datediff(to_date(end), to_date(start))


def seconds_between(start: str, end: str) -> Column:
    """Return wall-clock seconds from ``start`` to ``end`` as an exact decimal."""
    return (col(end) - col(start)).cast("decimal(18,6)")


def hours_between(start: str, end: str) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end, expr("INTERVAL 1 DAY")))
