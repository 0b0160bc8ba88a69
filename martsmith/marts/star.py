"""Sales star schema: item-grain facts with customer, product, seller and date dimensions.

Source rows are deduplicated. Key 0 of every dimension is its unknown member, so each fact
matches exactly one row per dimension. Members and their surrogate keys are stored in append-only
versioned tables, so keys stay stable across later or failed loads.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    day,
    isnull,
    lit,
    month,
    quarter,
    struct,
    to_date,
    unix_date,
    weekday,
    year,
)
from pyspark.sql.types import StructField, StructType

from martsmith.functions.orders import PURCHASED
from martsmith.operators.frames import create_literal_df, create_empty_df, union_by_name
from martsmith.operators.joins import skew_join
from martsmith.operators.running import sum_before, with_running_aggregates
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sinks.targets import FolderTarget, Target
from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    LONG,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)
from martsmith.sources.tables import read_tables
from martsmith.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
    scratch_scope,
    side_by_side,
)

FACT_TABLE = "fact_sales"
DATE_TABLE = "dim_date"
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    table: str
    key: str
    source: Source

    @property
    def id(self) -> str:
        return self.source.key[0]

    def load(self, source_df: DataFrame, out_dir: str) -> DataFrame:
        """Upsert ``source_df`` into the stored dimension (SCD Type 1) and return all members.

        New ids get sequential surrogate keys after the current maximum, in code point order.
        Existing ids are updated, and ids missing from the source keep their last attributes.
        """
        spark = source_df.sparkSession
        schema = StructType([StructField(self.key, LONG), *self.source.schema])
        members = KeyedTable(
            spark, f"{out_dir}/members/{self.table}", schema, [self.id]
        )
        if not members.exists():
            members.merge(
                union_by_name(
                    create_empty_df(spark, schema),
                    _build_unknown_member(spark, self.key),
                )
            )

        attributes = struct(*self.source.columns)
        existing = members.read().select(self.id, self.key, attributes.alias("stored"))
        incoming = (
            source_df.select(*self.source.columns)
            .distinct()
            .join(existing, self.id, "left")
        )
        changes = materialize(
            incoming.filter(~attributes.eqNullSafe(col("stored"))).drop("stored")
        )
        if not changes.isEmpty():
            max_key = members.log().agg(F.max(self.key)).first()[0]
            is_new = isnull(self.key)
            ranked = with_running_aggregates(
                changes.filter(is_new), [], [self.id], rank=sum_before(lit(1))
            )
            inserts = ranked.withColumn(self.key, max_key + 1 + col("rank"))
            members.merge(union_by_name(inserts, changes.filter(~is_new)))
        return members.read()


DIMENSIONS = (
    Dimension("dim_customer", "customer_key", CUSTOMERS),
    Dimension("dim_product", "product_key", PRODUCTS),
    Dimension("dim_seller", "seller_key", SELLERS),
)


def publish_star_schema(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    out_dir: str,
    target: Target,
) -> None:
    """Overwrite the four dimensions in ``target``, then the facts. Keys persist in ``out_dir``."""
    spark = orders.sparkSession

    def publish_dimension(dimension: Dimension, source_df: DataFrame) -> DataFrame:
        members = dimension.load(source_df, out_dir)
        target.replace(dimension.table, members)
        return members.select(dimension.id, dimension.key)

    with scratch_scope(spark), side_by_side(spark) as submit:
        futures = [
            submit(publish_dimension, *pair)
            for pair in zip(DIMENSIONS, (customers, products, sellers))
        ]
        customer_keys, product_keys, seller_keys = (
            future.result() for future in futures
        )
        order_headers = ORDERS.once(
            orders, "customer_id", to_date(PURCHASED).alias("date")
        )
        order_headers = skew_join(order_headers, customer_keys, "customer_id", "left")
        line_items = ITEMS.once(
            items, "product_id", "seller_id", "price", "freight_value"
        )
        line_items = skew_join(line_items, product_keys, "product_id", "left")
        line_items = skew_join(line_items, seller_keys, "seller_id", "left")
        facts = skew_join(line_items, order_headers, "order_id").select(
            *ITEMS.key,
            _date_key(),
            *(coalesce(dim.key, lit(UNKNOWN_KEY)).alias(dim.key) for dim in DIMENSIONS),
            "price",
            "freight_value",
            unix_date("date").alias("day"),
        )
        facts, date_bounds = materialize_with_metrics(
            facts, first=F.min("day"), last=F.max("day")
        )
        target.replace(DATE_TABLE, _build_date_dimension(spark, **date_bounds))
        target.replace(FACT_TABLE, facts.drop("day"))


def _build_date_dimension(
    spark: SparkSession, first: int | None, last: int | None
) -> DataFrame:
    """Build the date dimension for epoch days ``first`` to ``last``, inclusive."""
    days = (
        spark.range(0)
        if first is None
        else spark.range(first, last + 1, numPartitions=1)
    )
    date_parts = {"year": year, "quarter": quarter, "month": month, "day": day}
    dates = days.select(
        date_from_unix_date(col("id").cast("int")).alias("date")
    ).select(
        _date_key(),
        "date",
        *(extract("date").alias(name) for name, extract in date_parts.items()),
        (weekday("date") + 1).alias("iso_weekday"),
    )
    return union_by_name(dates, _build_unknown_member(spark, "date_key"))


def _date_key() -> Column:
    yyyymmdd = year("date") * 10_000 + month("date") * 100 + day("date")
    return coalesce(yyyymmdd, lit(UNKNOWN_KEY)).alias("date_key")


def _build_unknown_member(spark: SparkSession, key_col: str) -> DataFrame:
    return create_literal_df(spark, [key_col], [[UNKNOWN_KEY]])


def sales_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build item-level sales facts and four dimensions with stable surrogate keys."""
    target = FolderTarget(resolve_output_dir(spark, out_dir))
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, PRODUCTS, SELLERS)
    publish_star_schema(*tables, target.path, target)
    return target.read(spark, FACT_TABLE)
