"""Running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which is a bottleneck for a hot key or a global
ranking. Here the rows are range-partitioned evenly by ``(keys, order)``, so a large group spans
many partitions. The window is evaluated within each partition, and a small carry-over table
propagates each group's totals across partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from martsmith.operators.frames import union_by_name
from martsmith.workspace import materialize

_RANGE = "_range"


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be merged from partial results; see the factory functions below."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, values: Column, window: WindowSpec) -> Column:
        end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(values).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def sum_before(value: Column) -> Measure:
    """Return a measure for the sum of the group's preceding rows, 0 if there are none."""
    return Measure(value, F.sum, _add)


def max_before(value: Column) -> Measure:
    """Return a measure for the maximum of the group's preceding rows, null if there are none."""
    return Measure(value, F.max, greatest)


def min_before(value: Column) -> Measure:
    """Return a measure for the minimum of the group's preceding rows, null if there are none."""
    return Measure(value, F.min, least)


def group_sum(value: Column) -> Measure:
    """Return a measure for the sum of all rows in the group."""
    return Measure(value, F.sum, coalesce, whole_group=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    split: bool = True,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure. If ``keys`` is empty, the whole table is one group.

    Rows that tie in ``order`` share a partition and are ordered nondeterministically, so end
    ``order`` with tiebreaker columns. Spark resamples range boundaries on every execution, so
    the partitioned rows are materialized eagerly to keep both downstream reads consistent.

    If there is no hot key, pass ``split=False`` to use a plain window.
    """
    if not split:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: m.combine(lit(None), m.over(m.value, window))
                for name, m in measures.items()
            }
        )

    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(_RANGE, spark_partition_id())
    )
    join_key = struct(_RANGE, *keys)
    local_window = Window.partitionBy(_RANGE, *keys).orderBy(*order)
    local_df = partitioned_df.withColumns(
        {
            name: measure.over(measure.value, local_window)
            for name, measure in measures.items()
        }
    )
    # Safe to broadcast: only a partition's first and last groups can span other partitions,
    # so there are at most two rows per partition.
    carry_df = broadcast(_carry_between_ranges(partitioned_df, keys, measures))
    return local_df.join(carry_df, join_key == col("_piece"), "left").select(
        *rows.columns,
        *(
            measure.combine(col("_carried")[name], col(name)).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_asof_aggregates(
    rows: DataFrame, events: DataFrame, key: str, time_col: str, **measures: Measure
) -> DataFrame:
    """Add as-of measures over the key's ``events`` strictly before each row's ``time_col``.

    The inputs are unioned and sorted by time, with rows before events on ties, which avoids
    joining rows to events. The measures must ignore the null values contributed by ``rows``.
    """
    timeline = union_by_name(rows, events.withColumn("_is_event", lit(True)))
    # The hash tiebreaker lets rows with the same timestamp span several partitions.
    order = [time_col, asc_nulls_first("_is_event"), xxhash64(*timeline.columns)]
    aggregated_df = with_running_aggregates(timeline, [key], order, **measures)
    return aggregated_df.filter(isnull("_is_event")).select(*rows.columns, *measures)


def _carry_between_ranges(
    partitioned_df: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Compute per-partition carry-over values for groups that span several range partitions."""
    partial_aggs = partitioned_df.groupBy(_RANGE, *keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_window = Window.partitionBy(*keys).orderBy(_RANGE)
    carry_cols = (
        measure.over(col(name), carry_window).alias(name)
        for name, measure in measures.items()
    )
    full_window = carry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partial_aggs.select(
            struct(_RANGE, *keys).alias("_piece"),
            struct(*carry_cols).alias("_carried"),
            count("*").over(full_window).alias("_piece_count"),
        )
        .filter(col("_piece_count") > 1)
        .drop("_piece_count")
    )


def _add(carried: Column, local: Column) -> Column:
    return coalesce(carried, lit(0)) + coalesce(local, lit(0))
