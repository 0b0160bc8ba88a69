"""Sessionize each customer's orders into checkout sessions based on an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.orders import PURCHASED
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sources.schemas import LONG, TEXT, TIMESTAMP_NTZ, build_schema
from martsmith.streaming.feeds import deduplicate_stream, start_job
from martsmith.workspace import materialize

_SCHEMA = build_schema(
    customer_id=TEXT,
    first_order_at=TIMESTAMP_NTZ,
    last_order_at=TIMESTAMP_NTZ,
    order_count=LONG,
)


def sessions_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/sessions", _SCHEMA, ["customer_id"])


def merge_sessions(sessions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a customer's sessions that are at most ``gap_minutes`` apart.

    Sessions starting in the same time bucket of that length always merge, so they are
    pre-aggregated. The window then processes one row per bucket, even for high-volume customers.
    """

    def aggregate_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.withColumn("group", group_key)
            .groupBy("customer_id", "group")
            .agg(
                F.min("first_order_at").alias("first_order_at"),
                F.max("last_order_at").alias("last_order_at"),
                F.sum("order_count").alias("order_count"),
            )
            .drop("group")
        )

    session_start = col("first_order_at")
    time_bucket = floor(
        (hour(session_start) * 60 + minute(session_start)) / gap_minutes
    )
    bucketed_df = aggregate_sessions(
        sessions_df, struct(to_date(session_start), time_bucket)
    )

    customer_window = Window.partitionBy("customer_id").orderBy(session_start)
    previous_end = F.max("last_order_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = session_start > previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    flagged_df = bucketed_df.withColumn("follows_pause", is_new_session)
    return aggregate_sessions(
        flagged_df, count_if("follows_pause").over(customer_window)
    )


def follow_sessions(
    orders: DataFrame, out_dir: str, interval: str | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Update the sessions table incrementally. A late order may extend a session or merge two."""
    table = sessions_table(orders.sparkSession, out_dir)
    valid_orders_df = filter_not_null(
        orders.select("order_id", "customer_id", PURCHASED), "customer_id", PURCHASED
    )
    single_order_sessions_df = (
        deduplicate_stream(valid_orders_df, "order_id")
        .select("customer_id", PURCHASED, PURCHASED, lit(1).cast(LONG))
        .toDF(*_SCHEMA.names)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df, orders.sparkSession)
        existing_df = table.read(before=batch_id, keys_of=incoming_df)
        table.merge(
            merge_sessions(union_by_name(existing_df, incoming_df), gap_minutes),
            version=batch_id,
        )

    return start_job(single_order_sessions_df, "append", write_batch, out_dir, interval)
