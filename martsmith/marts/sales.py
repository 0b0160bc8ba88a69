"""Sales mart: one row per combination of order, order item and payment.

All orders are kept regardless of status, with nulls for unmatched items, payments, products or
customers. ``revenue`` is the full payment amount repeated for each item, so **it does not sum to
the amount paid**. For additive measures, use ``martsmith.marts.orders``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martsmith.functions.dates import TIME_PATTERN, to_date_strict
from martsmith.functions.orders import DELIVERED, ESTIMATED, PURCHASED
from martsmith.operators.joins import one_to_many_left_join, skew_join
from martsmith.operators.packing import with_packed_ids
from martsmith.sources.schemas import (
    CUSTOMERS,
    DATE,
    DOUBLE,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TEXT,
    build_schema,
)
from martsmith.sources.tables import read_tables

SALES_SOURCES = (ORDERS, ITEMS, PRODUCTS, PAYMENTS, CUSTOMERS)
# The same sources, pruned to the columns that ``sales_mart`` reads.
SALES_INPUTS = (
    ORDERS.only("order_id", "customer_id", PURCHASED),
    ITEMS.only("order_id", "product_id", "seller_id"),
    PRODUCTS.only("product_id", "product_category_name"),
    PAYMENTS.only("order_id", "payment_value"),
    CUSTOMERS.only("customer_id", "customer_city", "customer_state"),
)
SALES_SCHEMA = build_schema(
    customer_id=TEXT,
    sales_id=TEXT,
    seller_id=TEXT,
    product_category=TEXT,
    date=DATE,
    revenue=DOUBLE,
    city=TEXT,
    state=TEXT,
)
_ORDER_TIMESTAMP_COLUMNS = (PURCHASED, DELIVERED, ESTIMATED)


@with_packed_ids
def sales_mart(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build the published table, equivalent to running the four stages below in sequence.

    The joins are reordered for performance. Revenue, addresses and categories are joined while
    each side is still at its own grain, and items are joined last, so the fanned-out rows are
    written without a shuffle.
    """
    sales_orders = orders.select(
        col("order_id").alias("sales_id"), "customer_id", PURCHASED
    )
    order_payments = join_payments_and_customers(
        with_sale_date(sales_orders), payments, customers
    )
    line_items = items.select("order_id", "product_id", "seller_id")
    items_with_category = with_product_category(
        line_items, products.select("product_id", "product_category_name")
    )
    key_sources = sales_orders, line_items.withColumnRenamed("order_id", "sales_id")
    return one_to_many_left_join(
        order_payments, items_with_category, "sales_id", key_sources
    ).select(*SALES_SCHEMA.names)


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join each item's product, seller and price to its order, keeping orders without items."""
    return one_to_many_left_join(
        orders.select("order_id", "customer_id", *_ORDER_TIMESTAMP_COLUMNS),
        items.select("order_id", "product_id", "seller_id", "price"),
        "order_id",
    )


def with_product_category(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Replace ``product_id`` in ``join_order_items`` output with its category and ``unit_sold``."""
    # Despite its published name, unit_sold is the product's photo count.
    column_mapping = {
        "product_category_name": "product_category",
        "product_photos_qty": "unit_sold",
    }
    available_columns = (name for name in column_mapping if name in products.columns)
    product_lookup = products.select(
        "product_id", *available_columns
    ).withColumnsRenamed(column_mapping)
    joined = skew_join(line_items, product_lookup, "product_id", "left")
    return joined.drop("product_id").withColumnRenamed("order_id", "sales_id")


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Replace the order timestamp columns with the sale date."""
    other_columns = [
        name for name in sales.columns if name not in _ORDER_TIMESTAMP_COLUMNS
    ]
    return sales.select(*other_columns, _sale_date(sales))


def join_payments_and_customers(
    sales: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left join ``sales`` to payments on ``sales_id`` and to customers on ``customer_id``.

    Adds the payment's ``revenue`` and the customer's ``city`` and ``state``, and drops ``price``
    and ``unit_sold`` if present. Each row is repeated for every matching payment and customer
    row. Unmatched rows are kept with nulls.
    """
    addresses = customers.select(
        "customer_id",
        col("customer_city").alias("city"),
        col("customer_state").alias("state"),
    )
    amounts = payments.select("order_id", "payment_value").toDF("sales_id", "revenue")
    base_sales = sales.drop("price", "unit_sold", "revenue", "city", "state")
    joined = one_to_many_left_join(
        one_to_many_left_join(base_sales, addresses, "customer_id"),
        amounts,
        "sales_id",
        (base_sales, amounts),
    )
    other_columns = base_sales.drop("customer_id").columns
    return joined.select("customer_id", *other_columns, "revenue", "city", "state")


def _sale_date(orders: DataFrame) -> Column:
    return to_date_strict(orders, PURCHASED, TIME_PATTERN).alias("date")


def sales_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its priced items, orders without items included."""
    return join_order_items(*read_tables(spark, data_dir, ORDERS, ITEMS))


def sales_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-level sales with their product category."""
    orders, items, products = read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    return with_product_category(join_order_items(orders, items), products)


def sales_item_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-level sales with price, category and date, without the payment fan-out."""
    return with_sale_date(sales_category(spark, data_dir))


def sales_revenue_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart by adding revenue and addresses to item-level sales."""
    line_items = sales_item_detail(spark, data_dir)
    return join_payments_and_customers(
        line_items, *read_tables(spark, data_dir, PAYMENTS, CUSTOMERS)
    )


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart."""
    return sales_mart(*read_tables(spark, data_dir, *SALES_SOURCES))
