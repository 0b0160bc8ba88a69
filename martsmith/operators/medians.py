"""Distributed exact medians. Spark's ``median`` holds all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from martsmith.operators.running import group_sum, sum_before, with_running_aggregates


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, split: bool = True
) -> DataFrame:
    """Return the ``value_count`` and ``median`` of the non-null ``column`` values per key.

    Keys with only nulls are omitted, and an even count averages the two middle values. A
    cumulative count over a histogram of the values locates the one or two middle values.
    ``split`` is passed to ``with_running_aggregates``.
    """
    histogram = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    count = col("count")
    count_below = col("below")
    total = col("total")
    cumulative_df = with_running_aggregates(
        histogram,
        keys,
        [column],
        split=split,
        below=sum_before(count),
        total=group_sum(count),
    )
    middle_values = cumulative_df.filter(
        total.between(2 * count_below, 2 * (count_below + count))
    )
    return middle_values.groupBy(*keys).agg(
        F.max(total).alias("value_count"), avg(column).alias("median")
    )
