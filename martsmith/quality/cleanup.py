"""Deduplicate and standardise source tables so they can be joined and grouped safely."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from martsmith.functions.text import normalize_text
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.sources.schemas import CUSTOMERS, PRODUCTS, REVIEWS
from martsmith.sources.tables import read_table
from martsmith.workspace import materialize


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's most recently answered review and its distinct review count."""
    latest_review = F.max(
        struct("review_answer_timestamp", "review_id", "review_score")
    )
    order_reviews = filter_not_null(reviews, "order_id")
    return (
        REVIEWS.once(
            order_reviews, "order_id", "review_score", "review_answer_timestamp"
        )
        .groupBy("order_id")
        .agg(latest_review.alias("newest"), count("*").alias("review_count"))
        .select(
            "order_id",
            "newest.review_id",
            "newest.review_score",
            "newest.review_answer_timestamp",
            "review_count",
        )
    )


def with_standard_spelling(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the normalised ``spelling_key`` and the ``standard`` spelling of ``column``.

    Values share a key if they differ only in case, accents or whitespace. The standard spelling
    is the most frequent variant in each ``within`` group; ties go to the one that sorts first.
    """
    raw_keys = [*within, column]
    group_keys = [*within, "spelling_key"]
    spelling_counts = materialize(
        df.groupBy(*raw_keys).count().withColumn("spelling_key", normalize_text(column))
    )
    most_common = min_by(column, struct(-col("count"), column)).alias("standard")
    canonical = (
        filter_not_null(spelling_counts, "spelling_key")
        .groupBy(*group_keys)
        .agg(most_common)
    )
    lookup = skew_join(
        spelling_counts.drop("count"), canonical, group_keys, null_matches=True
    )
    return skew_join(df, lookup, raw_keys, "left", null_matches=True)


def standardise_cities(customers: DataFrame) -> DataFrame:
    """Map each customer's city to its most common spelling within the state."""
    deduped = CUSTOMERS.once(customers, "customer_state", "customer_city")
    return with_standard_spelling(
        deduped, "customer_city", within=["customer_state"]
    ).select(
        "customer_id",
        "customer_state",
        col("spelling_key").alias("city_key"),
        col("standard").alias("standard_city"),
    )


def standardise_categories(products: DataFrame) -> DataFrame:
    """Map each product's category to its most common spelling."""
    return with_standard_spelling(products, "product_category_name").select(
        "product_id",
        "product_category_name",
        col("standard").alias("standard_category"),
    )


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews to the latest per order to prevent join fan-out."""
    return get_latest_reviews(read_table(spark, data_dir, REVIEWS))


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the spelling of every customer's city."""
    return standardise_cities(read_table(spark, data_dir, CUSTOMERS))


def category_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise product category names so that marts group spelling variants together."""
    return standardise_categories(read_table(spark, data_dir, PRODUCTS))
