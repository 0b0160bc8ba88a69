"""Streaming jobs on the order change feed: hourly change counts and unshipped order alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hour,
    isnull,
    lit,
    make_dt_interval,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.dates import hour_start
from martsmith.functions.orders import ABANDONED_STATUSES, is_delete, update_status
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sources.schemas import LONG, TEXT, TIMESTAMP_NTZ, build_schema
from martsmith.streaming.feeds import deduplicate_stream, start_job
from martsmith.workspace import materialize

# Orders in these statuses are no longer awaiting shipment.
RESOLVED_STATUSES = ("shipped", "delivered", *ABANDONED_STATUSES)

_WATERMARK_SCHEMA = build_schema(name=TEXT, last_change=TIMESTAMP_NTZ)
# Timers for orders that are not yet overdue, keyed by deadline hour.
_TIMERS_SCHEMA = build_schema(hour=LONG, order_id=TEXT)


def hourly_changes_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = build_schema(
        hour_start=TIMESTAMP_NTZ,
        status=TEXT,
        update_count=LONG,
        late_count=LONG,
        last_received_at=TIMESTAMP_NTZ,
    )
    return KeyedTable(
        spark, f"{out_dir}/hourly_changes", schema, ["hour_start", "status"]
    )


def follow_hourly_changes(
    updates: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count changes by status and event-time hour, including arbitrarily late arrivals."""
    table = hourly_changes_table(updates.sparkSession, out_dir)
    is_late = col("received_at") > col("changed_at") + expr("INTERVAL 1 HOUR")
    hourly_counts_df = (
        deduplicate_stream(updates, "update_id")
        .groupBy(hour_start("changed_at").alias("hour_start"), update_status())
        .agg(
            count("*").alias("update_count"),
            count_if(is_late).alias("late_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, version=batch_id)

    return start_job(hourly_counts_df, "update", write_batch, out_dir, interval)


def alerts_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = build_schema(
        order_id=TEXT,
        approved_at=TIMESTAMP_NTZ,
        deadline=TIMESTAMP_NTZ,
        resolved_at=TIMESTAMP_NTZ,
    )
    return KeyedTable(spark, f"{out_dir}/alerts", schema, ["order_id"])


def follow_unshipped_orders(
    updates: DataFrame,
    out_dir: str,
    interval: str | None = None,
    allowed_hours: int = 72,
) -> StreamingQuery:
    """Maintain an alert for each order not resolved within ``allowed_hours`` of approval.

    The watermark is the latest event time across the feed, so orders with no further updates also
    trigger alerts. A late resolution is recorded on the alert; an on-time resolution retracts it.
    """
    spark = updates.sparkSession
    status = col("order_status")
    changed_at = col("changed_at")
    approved_at = F.min(when(~is_delete() & (status == "approved"), changed_at))
    resolved_at = F.min(when(is_delete() | status.isin(*RESOLVED_STATUSES), changed_at))
    order_state_df = updates.groupBy("order_id").agg(
        approved_at.alias("approved_at"),
        (approved_at + make_dt_interval(hours=lit(allowed_hours))).alias("deadline"),
        resolved_at.alias("resolved_at"),
        F.max(changed_at).alias("last_change"),
    )
    state_table = KeyedTable(
        spark, f"{out_dir}/watched", order_state_df.schema, ["order_id"]
    )
    watermark_table = KeyedTable(spark, f"{out_dir}/clock", _WATERMARK_SCHEMA, ["name"])
    timers = KeyedTable(
        spark, f"{out_dir}/timers", _TIMERS_SCHEMA, ["hour", "order_id"]
    )
    alerts = alerts_table(spark, out_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df, spark)
        approved_df = filter_not_null(changes_df, "deadline")
        state_table.merge(approved_df, version=batch_id)
        elapsed_hours_df = _advance_watermark(watermark_table, changes_df, batch_id)
        is_past_deadline = (
            col("deadline") < watermark_table.log().agg(F.max("last_change")).scalar()
        )
        pending_df = approved_df.filter(~is_past_deadline & isnull("resolved_at"))
        timers.merge(
            pending_df.withColumn("hour", _to_epoch_hour("deadline")), version=batch_id
        )

        # Deadlines only move earlier and the watermark only advances, so no other alert can change.
        fired_timers_df = materialize(timers.log(keys_of=elapsed_hours_df))
        due_df = materialize(
            state_table.read(
                keys_of=union_by_name(approved_df, fired_timers_df)
            ).filter(is_past_deadline)
        )
        is_on_time = (col("resolved_at") <= col("deadline")).eqNullSafe(True)
        retracted_df = alerts.read(before=batch_id, keys_of=due_df.filter(is_on_time))
        alert_updates_df = union_by_name(
            due_df.filter(~is_on_time), retracted_df.select("order_id")
        )
        alerts.merge(alert_updates_df, remove_when=isnull("deadline"), version=batch_id)

    return start_job(order_state_df, "update", write_batch, out_dir, interval)


def _advance_watermark(
    watermark_table: KeyedTable, changes_df: DataFrame, batch_id: int
) -> DataFrame:
    """Advance the single-row watermark to the latest event time and return each ``hour`` spanned."""
    event_times_df = union_by_name(
        watermark_table.log(before=batch_id), changes_df.select("last_change")
    )
    latest_df = event_times_df.agg(
        lit("feed").alias("name"), F.max("last_change").alias("last_change")
    )
    watermark_table.merge(latest_df, version=batch_id)
    previous_hour, current_hour = (
        watermark_table.log(before).agg(F.max(_to_epoch_hour("last_change"))).first()[0]
        for before in (batch_id, None)
    )
    return watermark_table.spark.range(
        *((0, 0) if previous_hour is None else (previous_hour, current_hour + 1))
    ).toDF("hour")


def _to_epoch_hour(timestamp_col: str) -> Column:
    return unix_date(to_date(timestamp_col)).cast("long") * 24 + hour(timestamp_col)
