"""Row-level validation rules for orders and order items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from martsmith.functions.dates import seconds_between
from martsmith.functions.money import cents
from martsmith.functions.orders import APPROVED, DELIVERED, PURCHASED, SHIPPED
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.operators.medians import exact_median
from martsmith.sinks.folders import store
from martsmith.sources.schemas import ITEMS, ORDERS, PRODUCTS, SELLERS
from martsmith.sources.tables import read_table, read_tables
from martsmith.workspace import cached, resolve_output_dir

# A rule is violated when the first timestamp is earlier than the second.
SEQUENCE_RULES = {
    "approved_before_purchase": (APPROVED, PURCHASED),
    "shipped_before_approved": (SHIPPED, APPROVED),
    "delivered_before_shipped": (DELIVERED, SHIPPED),
    "delivered_before_purchase": (DELIVERED, PURCHASED),
}


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated timestamp or status rule."""

    def check_rule(rule: str, is_violated: Column, gap: Column | None = None) -> Column:
        details = struct(
            lit(rule).alias("rule"), lit(gap).cast("long").alias("gap_seconds")
        )
        return when(is_violated, details)

    has_delivered_status = col("order_status").eqNullSafe("delivered")
    violations = array(
        *(
            check_rule(rule, col(first) < col(second), seconds_between(first, second))
            for rule, (first, second) in SEQUENCE_RULES.items()
        ),
        check_rule("no_purchase_time", isnull(PURCHASED)),
        check_rule("delivered_without_time", has_delivered_status & isnull(DELIVERED)),
        check_rule(
            "time_without_delivered", ~has_delivered_status & isnotnull(DELIVERED)
        ),
    )
    # Deduplicate last so that only the small set of violations is shuffled.
    return filter_not_null(
        orders.select("order_id", inline(violations)), "rule"
    ).distinct()


def validate_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each distinct item with its row count (``copies``) and all failure ``reasons``."""
    validated = items.groupBy(*ITEMS.columns).agg(count("*").alias("copies"))
    known_ids = {
        "order": ORDERS.once(orders),
        "product": products.select("product_id"),
        "seller": sellers.select("seller_id"),
    }
    for entity, ids in known_ids.items():
        lookup = ids.withColumn(f"{entity}_is_known", lit(True))
        validated = skew_join(validated, lookup, f"{entity}_id", "left")
    failures = {
        **{f"unknown_{entity}": isnull(f"{entity}_is_known") for entity in known_ids},
        "bad_price": isnull("price") | (col("price") <= 0),
        "bad_freight": isnull("freight_value") | (col("freight_value") < 0),
    }
    reasons = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    return validated.select(*ITEMS.columns, reasons.alias("reasons"), "copies")


def write_clean_and_quarantine(validated: DataFrame, out_dir: str) -> DataFrame:
    """Write valid items to the clean table and the rest to quarantine; return the latter."""
    is_valid = size("reasons") == 0
    with cached(validated):
        store(
            validated.filter(is_valid).select(*ITEMS.columns),
            f"{out_dir}/order_items_clean",
        )
        return store(validated.filter(~is_valid), f"{out_dir}/order_items_quarantine")


def find_price_outliers(
    items: DataFrame, factor: int = 5, min_items: int = 5
) -> DataFrame:
    """Find items priced more than ``factor`` times above or below their product's exact median.

    Only products with at least ``min_items`` priced items and a positive median are checked.
    """
    priced_items = ITEMS.once(
        filter_not_null(items, "product_id", "price"), "product_id", "price"
    ).select(*ITEMS.key, "product_id", cents("price").alias("price_cents"))
    median_prices = (
        exact_median(priced_items, ["product_id"], "price_cents")
        .filter((col("value_count") >= min_items) & (col("median") > 0))
        .select("product_id", col("median").alias("median_cents"))
    )
    price = col("price_cents")
    median = col("median_cents")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    classified = skew_join(priced_items, median_prices, "product_id").select(
        *priced_items.columns, median, direction.alias("direction")
    )
    return filter_not_null(classified, "direction")


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose inconsistent timestamps or status would distort delivery metrics."""
    return find_timeline_violations(read_table(spark, data_dir, ORDERS))


def order_items_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split order items into clean and quarantine tables, and return the quarantined items."""
    validated = validate_items(
        *read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS, SELLERS)
    )
    quarantine = write_clean_and_quarantine(
        validated, resolve_output_dir(spark, out_dir)
    )
    return quarantine.select(*ITEMS.key, "reasons", "copies")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items priced far from their product's median, e.g. by a misplaced decimal point."""
    return find_price_outliers(read_table(spark, data_dir, ITEMS))
