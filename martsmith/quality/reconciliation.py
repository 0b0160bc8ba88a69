"""Reconcile payments against order items and against sales mart revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, zeroifnull

from martsmith.functions.money import cents
from martsmith.functions.orders import purchase_month
from martsmith.operators.frames import union_by_name
from martsmith.operators.joins import skew_join
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from martsmith.sources.tables import read_tables


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare billed and paid cents for every order that has an item or a payment."""
    billed_amounts = ITEMS.once(items, "price", "freight_value").select(
        "order_id", (cents("price") + cents("freight_value")).alias("billed")
    )
    paid_amounts = PAYMENTS.once(payments, "payment_value").select(
        "order_id", cents("payment_value").alias("paid")
    )
    totals = (
        union_by_name(billed_amounts, paid_amounts)
        .groupBy("order_id")
        .agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    )
    difference = zeroifnull("paid") - zeroifnull("billed")
    status = (
        when(isnull("billed"), "no_items")
        .when(isnull("paid"), "no_payments")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return totals.select(
        "order_id",
        zeroifnull("billed").alias("billed_cents"),
        zeroifnull("paid").alias("paid_cents"),
        difference.alias("difference_cents"),
        status.alias("verdict"),
    )


def measure_sales_fanout(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare total sales mart revenue with actual payments for each purchase month.

    The fan-out is derived from per-order row counts in the four sources, without building the mart.
    """
    order_counts = orders.groupBy("order_id", "customer_id", purchase_month()).agg(
        count("*").alias("order_rows")
    )
    customer_counts = customers.groupBy("customer_id").agg(
        count("*").alias("customer_rows")
    )
    item_counts = items.groupBy("order_id").agg(count("*").alias("item_rows"))
    payment_totals = (
        payments.groupBy(*PAYMENTS.key, cents("payment_value").alias("cents"))
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("payment_rows"),
            F.sum(col("count") * col("cents")).alias("cents_with_repeats"),
            F.sum("cents").alias("cents"),
        )
    )
    item_rows, customer_rows, payment_rows = (
        coalesce(column, lit(1))
        for column in ("item_rows", "customer_rows", "payment_rows")
    )
    rows_per_payment = col("order_rows") * item_rows * customer_rows
    mart_revenue = rows_per_payment * zeroifnull("cents_with_repeats")
    return (
        skew_join(order_counts, customer_counts, "customer_id", "left")
        .join(item_counts, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .groupBy("purchase_month")
        .agg(
            count("*").alias("order_count"),
            F.sum(rows_per_payment * payment_rows).alias("mart_rows"),
            F.sum(mart_revenue).alias("mart_revenue_cents"),
            F.sum(zeroifnull("cents")).alias("paid_cents"),
        )
        .withColumn("overstated_cents", col("mart_revenue_cents") - col("paid_cents"))
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed and paid amounts of each order."""
    return reconcile_payments(*read_tables(spark, data_dir, ITEMS, PAYMENTS))


def sales_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much join fan-out overstates monthly revenue in the sales mart."""
    return measure_sales_fanout(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PAYMENTS, CUSTOMERS)
    )
