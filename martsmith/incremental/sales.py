"""The sales mart, partitioned by month and refreshed by overwriting only affected partitions."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when
from pyspark.sql.types import StructType

from martsmith import storage
from martsmith.functions.dates import month_start
from martsmith.functions.money import cents
from martsmith.functions.orders import PURCHASED, is_delete
from martsmith.incremental.feed import get_upserted_orders
from martsmith.marts.sales import SALES_SCHEMA, SALES_SOURCES, sales_mart
from martsmith.operators.frames import create_empty_df, union_by_name
from martsmith.operators.joins import skew_join
from martsmith.operators.sieve import split_by_bloom_filter
from martsmith.sources.schemas import DATE, ORDER_UPDATES, ORDERS, build_schema
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize, resolve_output_dir, scratch_scope

log = logging.getLogger(__name__)

Month = datetime.date | None

_STORED_SCHEMA = StructType(SALES_SCHEMA.fields + build_schema(sales_month=DATE).fields)
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_sales_months(
    sales: DataFrame, path: str, keep_other_months: bool = False
) -> None:
    """Write sales mart rows partitioned by month, splitting large partitions across files."""
    (
        sales.withColumn("sales_month", month_start("date"))
        .hint("rebalance", "sales_month")
        .write.option(
            "partitionOverwriteMode", "dynamic" if keep_other_months else "static"
        )
        .parquet(path, mode="overwrite", partitionBy="sales_month")
    )


def read_sales_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(path)


def refresh_sales_months(
    path: str, updates: DataFrame, orders: DataFrame, *other_sources: DataFrame
) -> set[Month]:
    """Rebuild the previous and current partitions of each changed order and return their months.

    ``orders`` is the initial snapshot, ``updates`` is the full change feed since then, and
    ``other_sources`` are the remaining arguments of ``sales_mart``. Partitions are rebuilt from
    these inputs rather than the stored rows, so the next run repairs an interrupted refresh.
    """
    spark = orders.sparkSession
    month = month_start(PURCHASED).alias("sales_month")
    changed_ids = ORDERS.once(updates).withColumn("changed", lit(True))
    originals = skew_join(orders, changed_ids, "order_id", "left")
    versions = union_by_name(
        originals.withColumn("is_current", isnull("changed")),
        get_upserted_orders(updates).withColumns(
            {"changed": lit(True), "is_current": lit(True)}
        ),
        updates.filter(~is_delete()).select(PURCHASED, lit(True).alias("is_in_feed")),
    )
    affected_months, nonempty_months, feed_months = _collect_flagged_months(
        versions, month, "changed", "is_current", "is_in_feed"
    )
    if intermediate_months := feed_months - affected_months:
        # An earlier refresh may have written an order to a partition it no longer belongs to.
        stored = read_sales_months(spark, path).withColumnRenamed(
            "sales_id", "order_id"
        )
        stored = stored.filter(_is_in_months(col("sales_month"), intermediate_months))
        stale_rows = skew_join(stored, changed_ids, "order_id")
        affected_months.update(
            *_collect_flagged_months(stale_rows, col("sales_month"), "changed")
        )
    log.info("replacing %d months of %s", len(affected_months), path)

    current_orders = versions.filter(
        col("is_current") & _is_in_months(month, affected_months)
    )
    with scratch_scope(spark):
        write_sales_months(
            _build_sales_for_orders(current_orders, *other_sources),
            path,
            keep_other_months=True,
        )
    # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
    for empty_month in affected_months - nonempty_months:
        partition_path = f"{path}/sales_month={empty_month or _NULL_PARTITION}"
        if storage.exists(spark, partition_path):
            write_sales_months(create_empty_df(spark, SALES_SCHEMA), partition_path)
    return affected_months


def _build_sales_for_orders(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build mart rows for ``orders``, using Bloom filters to avoid shuffling unrelated rows."""
    orders = materialize(orders.select("order_id", "customer_id", PURCHASED))
    items, _ = split_by_bloom_filter(items, orders, "order_id")
    payments, _ = split_by_bloom_filter(payments, orders, "order_id")
    customers, _ = split_by_bloom_filter(customers, orders, "customer_id")
    return sales_mart(orders, items, products, payments, customers)


def _collect_flagged_months(
    df: DataFrame, month: Column, *flags: str
) -> list[set[Month]]:
    """For each flag column, collect the months in which it is true for at least one row."""
    rows = (
        df.groupBy(month).agg(*(bool_or(flag).alias(flag) for flag in flags)).collect()
    )
    return [{row[0] for row in rows if row[flag]} for flag in flags]


def compute_monthly_totals(sales: DataFrame, rewritten_months: set[Month]) -> DataFrame:
    """Compute control totals for each monthly partition."""
    return (
        sales.groupBy("sales_month")
        .agg(
            count("*").alias("row_count"),
            count("product_category").alias("categorised_rows"),
            F.sum(cents("revenue")).alias("revenue_cents"),
        )
        .withColumn("rewritten", _is_in_months(col("sales_month"), rewritten_months))
    )


def _is_in_months(month: Column, months: set[Month]) -> Column:
    return when(month.isNull(), None in months).otherwise(
        month.isin(sorted(months - {None}))
    )


def sales_mart_month_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the partitioned sales mart if needed, then overwrite only the affected months."""
    path = f"{resolve_output_dir(spark, out_dir)}/sales"
    updates, *sources = read_tables(spark, data_dir, ORDER_UPDATES, *SALES_SOURCES)
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        write_sales_months(sales_mart(*sources), path)
    rewritten_months = refresh_sales_months(path, updates, *sources)
    return compute_monthly_totals(read_sales_months(spark, path), rewritten_months)
