"""Build the delivery mart directly from landed exports."""

from pyspark.sql import DataFrame, SparkSession

from martsmith.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    delivery_delay_days,
    delivery_time_days,
)
from martsmith.ingest.loads import screened
from martsmith.operators.joins import skew_join
from martsmith.operators.ranking import get_latest_per_key
from martsmith.sinks.targets import FolderTarget, Target
from martsmith.sources.landing import ARRIVAL_ORDER, read_landed_files
from martsmith.sources.schemas import ITEMS, ORDERS
from martsmith.workspace import resolve_output_dir

_ORDER_COLUMNS = ("order_id", "customer_id", PURCHASED, DELIVERED, ESTIMATED)
_ITEM_COLUMNS = (*ITEMS.key, "product_id", "seller_id")


def publish_delivery_from_files(files: DataFrame, target: Target, out_dir: str) -> None:
    """Overwrite the ``delivery`` table using the latest valid version of each order and item.

    Only the columns used by the mart are validated. Rejected records are written to ``out_dir``.
    """
    with (
        screened(files, ORDERS.only(*_ORDER_COLUMNS), out_dir) as orders,
        screened(files, ITEMS.only(*_ITEM_COLUMNS), out_dir, id_columns=2) as items,
    ):
        orders = get_latest_per_key(
            orders.select(*_ORDER_COLUMNS, *ARRIVAL_ORDER), ORDERS.key, ARRIVAL_ORDER
        )
        items = get_latest_per_key(
            items.select(*_ITEM_COLUMNS, *ARRIVAL_ORDER), ITEMS.key, ARRIVAL_ORDER
        )
        mart = skew_join(items.drop(*ARRIVAL_ORDER), orders, "order_id").select(
            *ITEMS.key,
            "customer_id",
            "product_id",
            "seller_id",
            delivery_time_days(),
            delivery_delay_days(),
        )
        target.replace("delivery", mart)


def delivery_job_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the delivery mart from raw landed exports."""
    target = FolderTarget(resolve_output_dir(spark, out_dir))
    publish_delivery_from_files(read_landed_files(spark, data_dir), target, target.path)
    return target.read(spark, "delivery")
