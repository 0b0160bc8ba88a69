"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from martsmith.functions.dates import explode_date_range, hours_between
from martsmith.functions.orders import (
    DELIVERED,
    PURCHASED,
    purchase_date,
    purchase_month,
)
from martsmith.marts.business import with_category
from martsmith.marts.orders import get_buyer_orders, with_customer_columns
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.operators.joins import skew_join
from martsmith.sinks.folders import store
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from martsmith.sources.tables import read_table, read_tables
from martsmith.workspace import materialize, resolve_output_dir

# 2**13 HyperLogLog registers: at most 8 KB per sketch and a standard error of 1.15 percent.
HLL_PRECISION = 13
# Quantile sketches have a rank error of at most 1/500.
QUANTILE_ACCURACY = 500
# This many counters keeps the frequent-item sketch error below 0.05 percent of the row count.
MAX_TRACKED_IDS = 6000
# Number of intermediate groups in the two-stage merge of per-task sketches.
MERGE_GROUPS = 256


def _buyer_sketch() -> Column:
    # Hash the ID so that empty strings, which the sketch would skip, are counted too.
    return hll_sketch_agg(xxhash64("customer_unique_id"), HLL_PRECISION).alias(
        "summary"
    )


def _estimated_buyers() -> Column:
    return hll_sketch_estimate(hll_union_agg("summary")).alias("buyers")


def build_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per state and month, in the ``summary`` column."""
    active_months = (
        filter_not_null(orders, PURCHASED)
        .select("customer_id", purchase_month())
        .distinct()
    )
    accounts = filter_not_null(customers, "customer_unique_id")
    return (
        with_customer_columns(
            active_months, accounts, "customer_unique_id", "customer_state", how="inner"
        )
        .groupBy("customer_state", "purchase_month")
        .agg(_buyer_sketch())
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state and month, per state, per month and overall."""
    state_col = "customer_state"
    month_col = "purchase_month"
    level = get(lit(["state_month", "state", "month"]), grouping_id().cast("int"))
    grouped_sketches = sketches.groupingSets(
        [[state_col, month_col], [state_col], [month_col]], state_col, month_col
    )
    return union_by_name(
        grouped_sketches.agg(level.alias("level"), _estimated_buyers()),
        sketches.agg(lit("all").alias("level"), _estimated_buyers()),
    ).select("level", state_col, month_col, "buyers")


def estimate_rolling_category_buyers(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Estimate distinct buyers per category over the trailing ``window_days`` for each date.

    Only the daily sketches are replicated across windows, not individual purchases.
    """
    daily_sketches = materialize(
        skew_join(
            with_category(items, products),
            get_buyer_orders(orders, customers),
            "order_id",
        )
        .groupBy("product_category_name", purchase_date())
        .agg(_buyer_sketch())
    )
    as_of_date = daily_sketches.agg(F.max("purchase_date")).scalar()
    return (
        daily_sketches.withColumn(
            "last_end", least(date_add("purchase_date", window_days - 1), as_of_date)
        )
        .withColumn("window_end", explode_date_range("purchase_date", "last_end"))
        .groupBy("product_category_name", "window_end")
        .agg(_estimated_buyers())
    )


def estimate_delivery_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of item delivery hours per seller."""
    hours = hours_between(PURCHASED, DELIVERED).alias("hours")
    delivered_orders = ORDERS.once(
        orders.filter(col(DELIVERED) >= col(PURCHASED)), hours
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "hours", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        skew_join(
            ITEMS.once(filter_not_null(items, "seller_id"), "seller_id"),
            delivered_orders,
            "order_id",
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("item_count"),
            *(
                quantiles[i].alias(f"p{percent}_hours")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(items: DataFrame) -> DataFrame:
    """Find products and sellers that appear in at least 0.5 percent of item rows, in one pass.

    Raw IDs are not shuffled. The threshold is 0.45 percent to allow for sketch error, so there
    are no false negatives at 0.5 percent and no false positives below 0.4 percent.
    """
    min_frequency = 0.0045
    ids = items.select(
        col("product_id").alias("product"), col("seller_id").alias("seller")
    )
    sketches = (
        filter_not_null(
            ids.unpivot([], ["product", "seller"], "kind", "member"), "member"
        )
        .withColumn("merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .groupBy("kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(member, {MAX_TRACKED_IDS})").alias(
                "summary"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k_combine(summary, {MAX_TRACKED_IDS})").alias("summary"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(summary, {MAX_TRACKED_IDS})"))
    return sketches.select(
        "kind", frequent_items.alias("member", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= min_frequency * col("total_rows"))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per state and month, and estimate distinct buyers at each rollup level."""
    sketches = build_buyer_sketches(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))
    return roll_up_buyers(
        store(sketches, f"{resolve_output_dir(spark, out_dir)}/buyer_summaries")
    )


def approx_rolling_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day distinct buyers per category and day."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS, CUSTOMERS)
    return estimate_rolling_category_buyers(*tables)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery-time quantiles in hours for each seller."""
    return estimate_delivery_quantiles(*read_tables(spark, data_dir, ORDERS, ITEMS))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and sellers that each account for at least 0.5 percent of all items."""
    return find_heavy_hitters(read_table(spark, data_dir, ITEMS))
