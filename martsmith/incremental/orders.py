"""Incremental upserts into the orders table from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martsmith.functions.orders import is_delete
from martsmith.incremental.feed import (
    CHANGE_VERSION,
    monthly_batches,
    get_unapplied_changes,
    with_null_version,
)
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sources.schemas import ORDER_UPDATES, ORDERS
from martsmith.sources.tables import read_tables
from martsmith.workspace import resolve_output_dir


def get_orders_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = StructType(ORDERS.schema.fields + CHANGE_VERSION.fields)
    return KeyedTable(spark, f"{out_dir}/orders", schema, ORDERS.key)


def merge_order_changes(table: KeyedTable, updates: DataFrame) -> None:
    """Apply one batch of inserts, updates and deletes to the orders table."""
    table.merge(
        get_unapplied_changes(updates, table.log(keys_of=updates)),
        remove_when=is_delete(),
    )


def upsert_orders(orders: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Update and return the table in ``out_dir``, seeding it from ``orders`` on the first run."""
    table = get_orders_table(orders.sparkSession, out_dir)
    if not table.exists():
        table.merge(with_null_version(orders.distinct()))
    for batch in monthly_batches(updates):
        merge_order_changes(table, batch)
    return table.read().select(
        *ORDERS.columns, col("update_id").alias("last_update_id")
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the order change feed into the stored orders table in monthly batches."""
    orders, updates = read_tables(spark, data_dir, ORDERS, ORDER_UPDATES)
    return upsert_orders(orders, updates, resolve_output_dir(spark, out_dir))
