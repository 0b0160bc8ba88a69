"""Delivery mart: delivery time and delay against the estimate, in days, for each order item.

Orders without items and items without an order are dropped. Undelivered orders are kept with
null metrics. Each stage can be queried separately to trace a metric back to its source dates.
"""

from pyspark.sql import DataFrame, SparkSession

from martsmith.functions.dates import DATE_PATTERN, to_date_strict, days_between
from martsmith.functions.orders import DELIVERED, ESTIMATED, PURCHASED
from martsmith.operators.joins import skew_join
from martsmith.operators.packing import with_packed_ids
from martsmith.sources.schemas import ITEMS, ORDERS
from martsmith.sources.tables import read_tables

# Maps the three order timestamp columns used by the metrics to their names in the mart.
MILESTONES = {
    PURCHASED: "order_purchase_date",
    DELIVERED: "delivered_date",
    ESTIMATED: "expected_delivery_date",
}
# Each metric is the number of days from its start column to the delivery date.
METRIC_START_COLUMNS = {
    "delivery_time_days": PURCHASED,
    "delivery_delay_days": ESTIMATED,
}


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join orders to their items on ``order_id``."""
    return skew_join(orders, items, "order_id")


def select_milestones(line_items: DataFrame) -> DataFrame:
    """Select the ID columns and the three milestone columns, renamed for the mart."""
    selected = line_items.select(
        "order_id", "customer_id", *MILESTONES, "product_id", "seller_id"
    )
    return selected.withColumnsRenamed(MILESTONES)


def cast_milestones_to_dates(line_items: DataFrame) -> DataFrame:
    """Cast the milestone columns to dates, discarding the time of day."""
    return line_items.withColumns(
        {
            name: to_date_strict(line_items, name, DATE_PATTERN)
            for name in MILESTONES.values()
        }
    )


def with_delivery_days(line_items: DataFrame) -> DataFrame:
    """Add delivery time and delay in days. The delay is positive if late and negative if early."""
    end = MILESTONES[DELIVERED]
    return line_items.withColumns(
        {
            metric: days_between(MILESTONES[start], end)
            for metric, start in METRIC_START_COLUMNS.items()
        }
    )


@with_packed_ids
def delivery_mart(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the published table of IDs and delivery metrics, without the source dates."""
    items_with_dates = cast_milestones_to_dates(
        select_milestones(order_lines(orders, items))
    )
    return with_delivery_days(items_with_dates).drop(*MILESTONES.values())


def delivery_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their items, keeping all columns."""
    return order_lines(*read_tables(spark, data_dir, ORDERS, ITEMS))


def delivery_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase, delivery and estimated delivery timestamps for each order item."""
    return select_milestones(delivery_join(spark, data_dir))


def delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase, delivery and estimated delivery dates for each order item."""
    return cast_milestones_to_dates(delivery_select(spark, data_dir))


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery metrics along with their source dates."""
    return with_delivery_days(delivery_dates(spark, data_dir))


def delivery_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery mart."""
    return delivery_mart(*read_tables(spark, data_dir, ORDERS, ITEMS))
