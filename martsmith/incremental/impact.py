"""Dry-run analysis of the change feed's impact on the row-level marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when, zeroifnull

from martsmith.incremental.feed import get_upserted_orders
from martsmith.marts.delivery import delivery_mart
from martsmith.marts.sales import SALES_SOURCES, sales_mart
from martsmith.operators.frames import union_by_name
from martsmith.operators.joins import semi_join
from martsmith.sources.schemas import ORDER_UPDATES
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count ``rows_added``, ``rows_removed`` and ``rows_kept`` between two table snapshots.

    No key is required: the comparison is null-safe, uses all columns and counts duplicate rows.
    """
    old, new = col("_old"), col("_new")
    metrics = {
        "rows_added": new - old,
        "rows_removed": old - new,
        "rows_kept": least(old, new),
    }
    totals = (
        zeroifnull(F.sum(when(n > 0, n))).alias(name) for name, n in metrics.items()
    )
    return (
        union_by_name(
            before.withColumn("_old", lit(True)), after.withColumn("_new", lit(True))
        )
        .groupBy(*before.columns)
        .agg(count(old).alias("_old"), count(new).alias("_new"))
        .agg(*totals)
    )


def measure_impact(
    updates: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Compare each mart's rows for the changed orders before and after applying the feed.

    An updated row counts as both removed and added. A high ``rows_kept`` means the feed mostly
    changes data that the mart does not expose, so a refresh can be deferred.
    """
    original_orders, items, payments = (
        materialize(semi_join(df, updates, "order_id"))
        for df in (orders, items, payments)
    )
    order_snapshots = original_orders, materialize(get_upserted_orders(updates))
    marts = {
        "delivery": [delivery_mart(df, items) for df in order_snapshots],
        "sales": [
            sales_mart(df, items, products, payments, customers)
            for df in order_snapshots
        ],
    }
    return union_by_name(
        *(
            compare_tables(*marts[name]).select(lit(name).alias("mart"), "*")
            for name in marts
        )
    )


def order_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many delivery and sales mart rows the order change feed would replace."""
    return measure_impact(*read_tables(spark, data_dir, ORDER_UPDATES, *SALES_SOURCES))
