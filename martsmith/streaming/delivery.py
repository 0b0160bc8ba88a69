"""A live delivery mart built from two streams: order changes and order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.orders import (
    delivery_delay_days,
    delivery_time_days,
    is_delete,
)
from martsmith.incremental.feed import (
    CHANGE_ORDER,
    get_unapplied_changes,
    get_latest_changes,
)
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.operators.joins import skew_join
from martsmith.operators.packing import with_packed_ids
from martsmith.operators.sieve import split_by_bloom_filter
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sources.schemas import INT, ITEMS, TEXT, build_schema
from martsmith.streaming.feeds import start_job
from martsmith.workspace import materialize

_MART_SCHEMA = build_schema(
    order_id=TEXT,
    order_item_id=INT,
    customer_id=TEXT,
    order_status=TEXT,
    product_id=TEXT,
    seller_id=TEXT,
    delivery_time_days=INT,
    delivery_delay_days=INT,
)


def live_delivery_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/delivery", _MART_SCHEMA, ITEMS.key)


def follow_deliveries(
    updates: DataFrame, items: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one mart row per order item, excluding orders whose latest change is a delete.

    Either side can arrive arbitrarily late, and changes must be able to retract rows, which a
    stream-stream join does not support. Each side is therefore persisted in its own table, and
    each micro-batch recomputes only the items that are new or whose order has changed.
    """
    spark = updates.sparkSession
    changes = updates.select(
        "order_id",
        *CHANGE_ORDER,
        "change_kind",
        "customer_id",
        "order_status",
        delivery_time_days(),
        delivery_delay_days(),
    )
    lines = items.select(*ITEMS.key, "product_id", "seller_id")
    orders_table = KeyedTable(spark, f"{out_dir}/orders", changes.schema, ["order_id"])
    lines_table = KeyedTable(spark, f"{out_dir}/items", lines.schema, ITEMS.key)
    mart = live_delivery_table(spark, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, spark, dense=True)
        new_changes = filter_not_null(batch, "update_id").select(*changes.columns)
        new_lines = filter_not_null(batch, "order_item_id").select(*lines.columns)
        unapplied = get_unapplied_changes(
            new_changes, orders_table.log(batch_id, keys_of=new_changes)
        )
        orders_table.merge(unapplied, version=batch_id)
        lines_table.merge(_deduplicate(new_lines), version=batch_id)

        affected_lines = lines_table.log(keys_of=new_changes)
        latest_orders = materialize(
            get_latest_changes(orders_table.candidates(keys_of=batch)), dense=True
        )
        # Items whose order has not arrived yet are already persisted and can skip the join.
        candidate_lines, _ = split_by_bloom_filter(new_lines, latest_orders, "order_id")
        mart_updates = _join_orders(
            union_by_name(affected_lines, candidate_lines), latest_orders
        )
        mart.merge(mart_updates, remove_when=is_delete(), version=batch_id)

    return start_job(
        union_by_name(changes, lines), "append", write_batch, out_dir, interval
    )


@with_packed_ids
def _deduplicate(lines: DataFrame) -> DataFrame:
    return lines.distinct()


@with_packed_ids
def _join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return skew_join(lines.distinct(), orders, "order_id")
