"""Marts that are safe to sum: source rows are deduplicated and joins never fan out a measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    sort_array,
    when,
    zeroifnull,
)

from martsmith.functions.money import cents
from martsmith.functions.orders import (
    DELIVERED,
    PURCHASED,
    delivery_time_days,
    has_low_score,
    has_valid_score,
    purchase_date,
)
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.operators.running import group_sum, sum_before, with_running_aggregates
from martsmith.operators.skew import has_hot_key
from martsmith.sinks.folders import store
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from martsmith.sources.tables import read_tables
from martsmith.workspace import resolve_output_dir


def sum_payments_per_order(payments: DataFrame) -> DataFrame:
    """Return total ``paid_cents`` for each order that has a payment."""
    total_paid = F.sum(cents("payment_value")).alias("paid_cents")
    return PAYMENTS.once(payments, "payment_value").groupBy("order_id").agg(total_paid)


def with_paid_cents(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid_cents`` to a DataFrame with one row per order, using 0 if it has no payments."""
    return orders.join(sum_payments_per_order(payments), "order_id", "left").fillna(
        {"paid_cents": 0}
    )


def aggregate_scores_per_order(reviews: DataFrame) -> DataFrame:
    """Aggregate valid review scores (1 to 5) into a count, sum and low-score count per order."""
    return (
        REVIEWS.once(reviews.filter(has_valid_score()), "order_id", "review_score")
        .groupBy("order_id")
        .agg(
            count("*").alias("review_count"),
            F.sum("review_score").alias("score_sum"),
            count_if(has_low_score()).alias("low_count"),
        )
    )


def with_customer_columns(
    df: DataFrame, customers: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join customer ``columns`` to ``df`` on ``customer_id`` without duplicating its rows."""
    return skew_join(df, CUSTOMERS.once(customers, *columns), "customer_id", how)


def get_buyer_orders(
    orders: DataFrame, customers: DataFrame, *order_columns: str
) -> DataFrame:
    """Return one row per order with its buyer and the customer account's state.

    Orders with no purchase timestamp or no known buyer are dropped.
    A buyer (``customer_unique_id``) is a person, who may have several accounts.
    """
    valid_orders = ORDERS.once(
        filter_not_null(orders, PURCHASED), "customer_id", PURCHASED, *order_columns
    )
    accounts = filter_not_null(customers, "customer_unique_id")
    return with_customer_columns(
        valid_orders, accounts, "customer_unique_id", "customer_state", how="inner"
    )


def summarise_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return one row per order, aggregating items, payments and reviews before joining them."""
    item_totals = (
        ITEMS.once(items, "seller_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum(cents("price")).alias("price_cents"),
            F.sum(cents("freight_value")).alias("freight_cents"),
        )
    )
    payment_totals = (
        PAYMENTS.once(payments, "payment_type", "payment_value")
        .groupBy("order_id")
        .agg(
            F.sum(cents("payment_value")).alias("paid_cents"),
            sort_array(collect_set("payment_type")).alias("payment_types"),
        )
    )
    total_columns = [
        "item_count",
        "seller_count",
        "price_cents",
        "freight_cents",
        "paid_cents",
    ]
    unique_orders = ORDERS.once(orders, "customer_id", PURCHASED, DELIVERED)
    return (
        with_customer_columns(unique_orders, customers, "customer_state")
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(aggregate_scores_per_order(reviews), "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            purchase_date(),
            *(zeroifnull(name).alias(name) for name in total_columns),
            coalesce("payment_types", array()).alias("payment_types"),
            (col("score_sum") / col("review_count")).alias("mean_score"),
            delivery_time_days(),
        )
    )


def allocate_revenue(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payments to its items, to the cent (largest remainder method).

    Items are weighted by price plus freight, or equally if all weights in the order are zero.
    Each share is rounded down to whole cents, and the remaining cents go to the items with the
    largest remainders, breaking ties by lowest ``order_item_id``.
    """
    weighted_items = ITEMS.once(
        items, "product_id", "seller_id", "price", "freight_value"
    ).select(
        *ITEMS.key,
        "product_id",
        "seller_id",
        greatest(cents("price") + cents("freight_value"), lit(0)).alias("weight"),
    )
    order_totals = weighted_items.groupBy("order_id").agg(
        F.sum("weight").alias("order_weight"), count("*").alias("item_count")
    )
    has_weight = col("order_weight") > 0
    divisor = when(has_weight, col("order_weight")).otherwise(col("item_count"))
    weight = when(has_weight, col("weight")).otherwise(1)
    # Use decimals because multiplying two cent amounts can overflow 64 bits for a bulk order.
    dividend = col("paid_cents").cast("decimal(19,0)") * weight.cast("decimal(18,0)")
    remainder = pmod(dividend, divisor).cast("long")
    shares = skew_join(
        weighted_items, with_paid_cents(order_totals, payments), "order_id"
    ).select(
        *ITEMS.key,
        "product_id",
        "seller_id",
        "paid_cents",
        remainder.alias("remainder"),
        call_function("div", dividend - remainder, divisor).alias("whole_cents"),
    )
    ranked = with_running_aggregates(
        shares,
        ["order_id"],
        [desc("remainder"), "order_item_id"],
        split=has_hot_key(items, "order_id"),
        items_ahead=sum_before(lit(1)),
        handed_out=group_sum(col("whole_cents")),
    )
    rounding_adjustment = (
        col("items_ahead") < col("paid_cents") - col("handed_out")
    ).cast("long")
    revenue = (col("whole_cents") + rounding_adjustment).alias("revenue_cents")
    return ranked.select(*ITEMS.key, "product_id", "seller_id", revenue)


def order_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per order that combines items, payments, reviews and delivery."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS)
    return store(
        summarise_orders(*tables), f"{resolve_output_dir(spark, out_dir)}/order_summary"
    )


def sales_allocated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate order payments to items so that revenue can be summed by product or seller."""
    return allocate_revenue(*read_tables(spark, data_dir, ITEMS, PAYMENTS))
