"""Business marts: customers per state, top payment type per state and reviews per category.

Source rows are counted as is: duplicates are not removed, strings are compared exactly, nulls
form their own group, and cancelled orders are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from martsmith.operators.joins import skew_join
from martsmith.operators.packing import with_packed_ids
from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from martsmith.sources.tables import read_table, read_tables


def customers_per_state(customers: DataFrame) -> DataFrame:
    """Count customer accounts per state, sorted by state."""
    customer_count = count("customer_id").alias("total_customers")
    return (
        customers.groupBy("customer_state")
        .agg(customer_count)
        .orderBy("customer_state")
    )


@with_packed_ids
def count_payment_uses(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count ``uses`` by state and payment type. An order with two payments counts twice."""
    weighted_orders = orders.groupBy("order_id", "customer_id").agg(
        count("*").alias("weight")
    )
    return count_weighted_payment_uses(customers, weighted_orders, payments)


def count_weighted_payment_uses(
    customers: DataFrame, weighted_orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute ``uses``, counting each order ``weight`` times. Negative weights subtract uses.

    Each input is pre-aggregated to counts, which are multiplied after the join. This avoids
    the row fan-out of joining the raw tables.
    """
    payment_counts = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payment_rows")
    )
    account_counts = customers.groupBy("customer_id", "customer_state").agg(
        count("*").alias("account_rows")
    )
    uses = col("weight") * col("payment_rows") * col("account_rows")
    return (
        skew_join(
            weighted_orders.join(payment_counts, "order_id"),
            account_counts,
            "customer_id",
        )
        .groupBy("customer_state", "payment_type")
        .agg(F.sum(uses).alias("uses"))
    )


def rank_payment_types(count_column: str = "uses") -> Column:
    """Rank payment types by usage per state, breaking ties by descending name for determinism."""
    sort_order = [desc(count_column), desc_nulls_last("payment_type")]
    return row_number().over(Window.partitionBy("customer_state").orderBy(*sort_order))


def get_top_payment_types(usage: DataFrame) -> DataFrame:
    """Return the top-ranked row of ``usage`` for each state."""
    return (
        usage.withColumn("type_rank", rank_payment_types())
        .filter("type_rank = 1")
        .drop("type_rank")
    )


def top_payment_types(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the most used payment type in each state, sorted by state."""
    usage = count_payment_uses(customers, orders, payments)
    return get_top_payment_types(usage).drop("uses").orderBy("customer_state")


def compute_payment_type_shares(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the usage count, share and rank of each payment type per state."""
    state_total = F.sum("uses").over(Window.partitionBy("customer_state"))
    return count_payment_uses(customers, orders, payments).withColumns(
        {"share": col("uses") / state_total, "type_rank": rank_payment_types()}
    )


def with_category(
    items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the product category to ``items``. An inner join drops items with no matching product."""
    categories = products.select("product_id", "product_category_name")
    return skew_join(items, categories, "product_id", how)


@with_packed_ids
def reviews_per_category(
    items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count scored reviews per product category, sorted by descending count.

    ``score`` is a count, not a mean, and a review counts once for every item in its order.
    For the mean, use ``martsmith.analytics.reviews.compute_category_score_distribution``.
    """
    review_counts = reviews.groupBy("order_id").agg(
        count("review_score").alias("scored_reviews")
    )
    items_with_category = with_category(
        items.select("order_id", "product_id"), products
    )
    return (
        skew_join(items_with_category, review_counts, "order_id", "left")
        .groupBy("product_category_name")
        .agg(coalesce(F.sum("scored_reviews"), lit(0)).alias("score"))
        .orderBy(desc("score"), "product_category_name")
    )


def statewise_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per state."""
    return customers_per_state(read_table(spark, data_dir, CUSTOMERS))


def statewise_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used payment type in each state."""
    return top_payment_types(*read_tables(spark, data_dir, CUSTOMERS, ORDERS, PAYMENTS))


def payment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage count, share and rank of each payment type per state."""
    return compute_payment_type_shares(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS, PAYMENTS)
    )


def category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored reviews per product category."""
    return reviews_per_category(*read_tables(spark, data_dir, ITEMS, PRODUCTS, REVIEWS))
