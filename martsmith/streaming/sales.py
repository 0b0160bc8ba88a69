"""Streaming job that appends to the sales mart as orders arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martsmith.marts.sales import SALES_INPUTS, SALES_SCHEMA, sales_mart
from martsmith.sinks.folders import append_batch, read_batches
from martsmith.sinks.keyed_table import create_lookup_table
from martsmith.streaming.feeds import deduplicate_stream, start_job
from martsmith.workspace import materialize


def read_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/sales", SALES_SCHEMA)


def follow_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each order's sales mart rows the first time the order arrives.

    The other inputs are static and are written once, bucketed by join key. Each micro-batch
    reads only the buckets for its keys and filters their rows before any shuffle.
    """
    items_lookup, products_lookup, payments_lookup, customers_lookup = (
        create_lookup_table(
            df.select(source.columns), f"{out_dir}/{source.name}", source.columns[0]
        )
        for df, source in zip((items, products, payments, customers), SALES_INPUTS[1:])
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_df = materialize(batch_df, orders.sparkSession, dense=True)
        items_df, payments_df, customers_df = (
            materialize(table.candidates(keys_of=orders_df), dense=True)
            for table in (items_lookup, payments_lookup, customers_lookup)
        )
        sales_df = sales_mart(
            orders_df,
            items_df,
            products_lookup.candidates(keys_of=items_df),
            payments_df,
            customers_df,
        )
        append_batch(sales_df, f"{out_dir}/sales", batch_id)

    new_orders_df = deduplicate_stream(
        orders.select(SALES_INPUTS[0].columns), "order_id"
    )
    return start_job(new_orders_df, "append", write_batch, out_dir, interval)
