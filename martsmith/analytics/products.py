"""Product sales rankings. Source rows are deduplicated and all order statuses are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from martsmith.functions.money import cents
from martsmith.marts.business import with_category
from martsmith.marts.orders import with_customer_columns
from martsmith.operators.joins import skew_join
from martsmith.operators.ranking import get_top_n_per_key
from martsmith.operators.running import group_sum, sum_before, with_running_aggregates
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from martsmith.sources.tables import read_tables


def rank_regional_best_sellers(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` products by items sold in each state and category."""
    customer_orders = ORDERS.once(orders, "customer_id")
    customer_orders = with_customer_columns(
        customer_orders, customers, "customer_state", how="inner"
    )
    sales = (
        skew_join(ITEMS.once(items, "product_id", "price"), customer_orders, "order_id")
        .groupBy("customer_state", "product_id")
        .agg(count("*").alias("item_count"), F.sum(cents("price")).alias("price_cents"))
    )
    group_cols = ["customer_state", "product_category_name"]
    sort_order = [desc("item_count"), desc("price_cents"), "product_id"]
    top_products = get_top_n_per_key(
        with_category(sales, products), group_cols, sort_order, top_n, "product_rank"
    )
    return top_products.select(
        *group_cols, "product_rank", "product_id", "item_count", "price_cents"
    )


def assign_abc_classes(
    products: DataFrame, items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by sales and classify each by the sales share of higher-ranked products."""
    sales = (
        ITEMS.once(items.filter("price > 0"), "product_id", "price")
        .groupBy("product_id")
        .agg(F.sum(cents("price")).alias("price_cents"))
    )
    catalogue = (
        products.select("product_id").join(sales, "product_id", "left").fillna(0)
    )
    sales_cents = col("price_cents")
    ranked_products = with_running_aggregates(
        catalogue,
        [],
        [sales_cents.desc(), "product_id"],
        products_ahead=sum_before(lit(1)),
        cents_ahead=sum_before(sales_cents),
        total=group_sum(sales_cents),
    )
    preceding_cents, total_cents = (
        col(name).cast("decimal(19,0)") for name in ("cents_ahead", "total")
    )
    return ranked_products.select(
        "product_id",
        sales_cents,
        (col("products_ahead") + 1).alias("sales_rank"),
        (col("cents_ahead") + sales_cents).alias("running_cents"),
        when(100 * preceding_cents < a_percent * total_cents, "A")
        .when(100 * preceding_cents < b_percent * total_cents, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def top_products_per_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per state and category."""
    return rank_regional_best_sellers(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS, CUSTOMERS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales rank and ABC class, based on cumulative sales share."""
    return assign_abc_classes(*read_tables(spark, data_dir, PRODUCTS, ITEMS))
