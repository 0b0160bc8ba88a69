"""Incremental updates to the delivery mart that recompute only the changed orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith.functions.orders import (
    delivery_delay_days,
    delivery_time_days,
    is_delete,
)
from martsmith.incremental.feed import (
    CHANGE_VERSION,
    monthly_batches,
    get_unapplied_changes,
    with_null_version,
)
from martsmith.marts.delivery import MILESTONES, delivery_mart, order_lines
from martsmith.operators.packing import with_packed_ids
from martsmith.operators.sieve import split_by_bloom_filter
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sources.schemas import (
    INT,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    TEXT,
    build_schema,
)
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize, resolve_output_dir, scratch_scope

_MART_SCHEMA = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    seller_id=TEXT,
    delivery_time_days=INT,
    delivery_delay_days=INT,
)
# Change feed columns required to update the mart.
_CHANGE_COLUMNS = (
    "order_id",
    "customer_id",
    "change_kind",
    *MILESTONES,
    *CHANGE_VERSION.names,
)


def get_delivery_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = StructType(_MART_SCHEMA.fields + CHANGE_VERSION.fields)
    return KeyedTable(spark, f"{out_dir}/delivery", schema, ORDERS.key)


def merge_delivery_changes(
    table: KeyedTable, updates: DataFrame, items: DataFrame
) -> None:
    """Upsert or delete the mart rows for the orders in one change feed batch."""
    with scratch_scope(table.spark):
        changes = get_unapplied_changes(updates, table.candidates(keys_of=updates))
        changes = materialize(changes.select(*_CHANGE_COLUMNS), dense=True)
        candidate_items, _ = split_by_bloom_filter(items, changes, "order_id")
        lines = with_packed_ids(order_lines)(changes, candidate_items)
        table.merge(
            lines.select("*", delivery_time_days(), delivery_delay_days()),
            remove_when=is_delete(),
        )


def update_delivery_mart(
    orders: DataFrame, items: DataFrame, updates: DataFrame, out_dir: str
) -> DataFrame:
    """Update and return the mart in ``out_dir``, building it from ``orders`` on the first run.

    Assumes ``items`` is static; ``martsmith.streaming.delivery`` handles changes to both inputs.
    """
    table = get_delivery_table(orders.sparkSession, out_dir)
    if not table.exists():
        table.merge(with_null_version(delivery_mart(orders, items)))
    with scratch_scope(table.spark):
        # Prefilter the items in a single shuffle-free scan and reuse the result for every batch.
        candidate_items, _ = split_by_bloom_filter(
            items.select("order_id", "product_id", "seller_id"), updates, "order_id"
        )
        affected_items = materialize(candidate_items, dense=True)
        for batch in monthly_batches(updates):
            merge_delivery_changes(table, batch, affected_items)
    return table.read().select(*_MART_SCHEMA.names)


def delivery_mart_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the order change feed to the stored delivery mart in monthly batches."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, ORDER_UPDATES)
    return update_delivery_mart(*tables, resolve_output_dir(spark, out_dir))
