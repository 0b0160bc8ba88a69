"""Streaming jobs that update two business marts as payments and reviews arrive.

The other tables are static. Each job writes the data it needs from them once, to a lookup table
next to its checkpoint, and each micro-batch reads only the buckets that contain its orders.

Spark does not split hot keys in a stateful stream, so each micro-batch is pre-aggregated by order
before the join, and the counts are then added to the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from martsmith.marts.business import get_top_payment_types, with_category
from martsmith.marts.orders import with_customer_columns
from martsmith.operators.frames import filter_not_null
from martsmith.sinks.keyed_table import KeyedTable, create_lookup_table
from martsmith.sources.schemas import LONG, ORDERS, PAYMENTS, TEXT, build_schema
from martsmith.streaming.feeds import deduplicate_stream, start_job
from martsmith.workspace import materialize

_USAGE_SCHEMA = build_schema(customer_state=TEXT, payment_type=TEXT, uses=LONG)


def top_payments_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = build_schema(
        customer_state=TEXT, payment_type=TEXT, uses=LONG, total_uses=LONG
    )
    return KeyedTable(spark, f"{out_dir}/statewisepayment", schema, ["customer_state"])


def follow_payments(
    payments: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks each state's most used payment type. Payments are deduplicated."""
    spark = payments.sparkSession
    usage_table = KeyedTable(
        spark, f"{out_dir}/usage", _USAGE_SCHEMA, _USAGE_SCHEMA.names[:2]
    )
    mart = top_payments_table(spark, out_dir)
    unique_orders = ORDERS.once(orders, "customer_id")
    order_states = with_customer_columns(
        unique_orders, customers, "customer_state", how="inner"
    )
    state_lookup = create_lookup_table(
        order_states.drop("customer_id"), f"{out_dir}/order_states", "order_id"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        payment_counts = batch.groupBy("order_id", "payment_type").agg(
            count("*").alias("uses")
        )
        payment_counts = materialize(payment_counts, spark)
        usage_table.add(
            payment_counts.join(state_lookup.read(keys_of=payment_counts), "order_id"),
            batch_id,
        )
        total = F.sum("uses").over(Window.partitionBy("customer_state"))
        with_totals = usage_table.read().withColumn("total_uses", total)
        mart.merge(get_top_payment_types(with_totals), version=batch_id)

    new_payments = deduplicate_stream(
        payments.select(*PAYMENTS.key, "payment_type"), *PAYMENTS.key
    )
    return start_job(new_payments, "append", write_batch, out_dir, interval)


def category_reviews_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = build_schema(product_category_name=TEXT, score=LONG)
    return KeyedTable(
        spark, f"{out_dir}/categorywisereviewscore", schema, schema.names[:1]
    )


def follow_reviews(
    reviews: DataFrame,
    items: DataFrame,
    products: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates review counts per category, always matching the batch mart."""
    spark = reviews.sparkSession
    mart = category_reviews_table(spark, out_dir)
    item_counts = (
        with_category(items, products)
        .groupBy("order_id", "product_category_name")
        .count()
    )
    category_lookup = create_lookup_table(
        item_counts, f"{out_dir}/order_categories", "order_id"
    )
    if not mart.exists():
        mart.merge(
            category_lookup.read()
            .select("product_category_name", lit(0).alias("score"))
            .distinct()
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        review_counts = materialize(
            batch.groupBy("order_id").agg(count("*").alias("reviews")), spark
        )
        joined = category_lookup.read(keys_of=review_counts).join(
            review_counts, "order_id"
        )
        mart.add(
            joined.withColumn("score", col("count") * col("reviews")), batch_id + 1
        )

    scored_reviews = filter_not_null(reviews, "review_score").select("order_id")
    return start_job(scored_reviews, "append", write_batch, out_dir, interval)
