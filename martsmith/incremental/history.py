"""Order status history (SCD Type 2) built from the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, isnull, lit, struct

from martsmith.functions.dates import hours_between
from martsmith.functions.orders import update_status
from martsmith.incremental.feed import CHANGE_ORDER
from martsmith.operators.running import (
    group_sum,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from martsmith.operators.skew import has_hot_key
from martsmith.sinks.folders import store
from martsmith.sources.schemas import ORDER_UPDATES
from martsmith.sources.tables import read_table
from martsmith.workspace import resolve_output_dir


def build_status_history(updates: DataFrame) -> DataFrame:
    """Collapse each order's consecutive changes with the same status into one validity period.

    An order's periods have no gaps or overlaps, and the last one is open-ended.
    """
    one = lit(1)
    is_skewed = has_hot_key(updates, "order_id")
    changes = with_running_aggregates(
        updates.select("order_id", *CHANGE_ORDER, update_status()).distinct(),
        ["order_id"],
        CHANGE_ORDER,
        split=is_skewed,
        previous=max_before(struct(*CHANGE_ORDER, "status")),
        position=sum_before(one),
        change_count=group_sum(one),
    )
    is_period_start = isnull("previous") | ~col("previous.status").eqNullSafe(
        col("status")
    )
    periods = with_running_aggregates(
        changes.filter(is_period_start).drop("previous"),
        ["order_id"],
        [desc("position")],
        split=is_skewed,
        following=min_before(struct("position", "changed_at")),
        later_periods=sum_before(one),
        period_count=group_sum(one),
    )
    end_position = coalesce("following.position", "change_count")
    return periods.select(
        "order_id",
        (col("period_count") - col("later_periods")).cast("int").alias("version"),
        "status",
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        isnull("following").alias("is_current"),
        (end_position - col("position")).alias("update_count"),
    )


def compute_status_transitions(periods: DataFrame) -> DataFrame:
    """Compute the count and mean elapsed hours for each status transition.

    ``share`` is the fraction of all transitions with the same ``from_status``. Invalid transitions,
    such as from delivered back to approved, indicate a faulty feed producer.
    """
    next_periods = periods.select(
        "order_id",
        (col("version") - 1).alias("version"),
        col("status").alias("to_status"),
    )
    total_transitions = F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return (
        periods.join(next_periods, ["order_id", "version"])
        .groupBy(col("status").alias("from_status"), "to_status")
        .agg(
            count("*").alias("transition_count"),
            avg(hours_between("valid_from", "valid_to")).alias("mean_hours"),
        )
        .withColumn("share", col("transition_count") / total_transitions)
    )


def order_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each order's status periods with their valid-from and valid-to timestamps."""
    periods = build_status_history(read_table(spark, data_dir, ORDER_UPDATES))
    return store(periods, f"{resolve_output_dir(spark, out_dir)}/order_status_history")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean elapsed time of status transitions in the change feed."""
    return compute_status_transitions(
        build_status_history(read_table(spark, data_dir, ORDER_UPDATES))
    )
