"""Customer review analytics. Source rows are deduplicated, and only scores from 1 to 5 are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    try_divide,
    when,
    zeroifnull,
)

from martsmith.functions.orders import (
    PURCHASED,
    delivery_delay_days,
    has_low_score,
    has_valid_score,
)
from martsmith.functions.text import tokenize_words
from martsmith.marts.business import with_category
from martsmith.marts.orders import aggregate_scores_per_order
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join, tiled_join
from martsmith.operators.ranking import get_top_n_per_key
from martsmith.operators.running import max_before, sum_before, with_asof_aggregates
from martsmith.sources.schemas import ITEMS, ORDERS, PRODUCTS, REVIEWS
from martsmith.sources.tables import read_tables

SCORES = range(1, 6)
_CATEGORY = "product_category_name"


def aggregate_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by delivery delay in days (negative for early deliveries)."""
    review_count = F.sum("review_count")
    return (
        ORDERS.once(orders, delivery_delay_days())
        .join(aggregate_scores_per_order(reviews), "order_id")
        .groupBy("delivery_delay_days")
        .agg(
            review_count.alias("review_count"),
            F.count("*").alias("order_count"),
            (F.sum("score_sum") / review_count).alias("mean_score"),
            (F.sum("low_count") / review_count).alias("low_share"),
        )
    )


def compute_category_score_distribution(
    items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each category's mean score and score counts, counting a review once per category."""
    per_order = (
        REVIEWS.once(reviews.filter(has_valid_score()), "order_id", "review_score")
        .groupBy("order_id")
        .agg(*(count_if(col("review_score") == s).alias(f"scored_{s}") for s in SCORES))
    )
    counts = {score: zeroifnull(F.sum(f"scored_{score}")) for score in SCORES}
    review_count = sum(counts.values())
    score_sum = sum(score * count for score, count in counts.items())
    return (
        _get_order_categories(items, products)
        .join(per_order, "order_id", "left")
        .groupBy(_CATEGORY)
        .agg(
            review_count.alias("review_count"),
            try_divide(score_sum, review_count).alias("mean_score"),
            array(*counts.values()).alias("score_counts"),
        )
    )


def compute_ratings_at_purchase(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each item's point-in-time product rating from reviews strictly before purchase."""
    valid_reviews = filter_not_null(
        reviews.filter(has_valid_score()), "review_answer_timestamp"
    )
    review_totals = (
        REVIEWS.once(
            valid_reviews, "order_id", "review_score", "review_answer_timestamp"
        )
        .groupBy("order_id", col("review_answer_timestamp").alias("at"))
        .agg(F.count("*").alias("reviews"), F.sum("review_score").alias("scores"))
    )
    deduped_items = ITEMS.once(filter_not_null(items, "product_id"), "product_id")
    events = tiled_join(
        deduped_items.select("order_id", "product_id").distinct(),
        review_totals,
        "order_id",
    )
    deduped_orders = ORDERS.once(
        filter_not_null(orders, PURCHASED), col(PURCHASED).alias("at")
    )
    items_with_ratings = with_asof_aggregates(
        skew_join(deduped_items, deduped_orders, "order_id"),
        events,
        "product_id",
        "at",
        prior_reviews=sum_before(col("reviews")),
        prior_scores=sum_before(col("scores")),
        last_review_at=max_before(when(isnotnull("reviews"), col("at"))),
    )
    mean_score = try_divide("prior_scores", "prior_reviews").alias("prior_mean_score")
    return items_with_ratings.select(
        *ITEMS.key, "product_id", "prior_reviews", mean_score, "last_review_at"
    )


def rank_complaint_terms(
    reviews: DataFrame,
    items: DataFrame,
    products: DataFrame,
    top_n: int = 10,
    min_low_count: int = 3,
) -> DataFrame:
    """Return the ``top_n`` terms per category, ranked by the share of their reviews scored 1 or 2.

    A term must have at least three letters and appear in at least ``min_low_count`` such reviews.
    """
    valid_reviews = filter_not_null(
        reviews.filter(has_valid_score()), "review_comment_message"
    )
    terms = array_distinct(
        tokenize_words("review_comment_message", min_length=3)
    ).alias("terms")
    comments = REVIEWS.once(
        valid_reviews, "order_id", has_low_score().alias("is_low"), terms
    )
    term_stats = (
        skew_join(comments, _get_order_categories(items, products), "order_id")
        .select(_CATEGORY, "is_low", explode_outer("terms").alias("term"))
        .groupBy(_CATEGORY, "term")
        .agg(F.count("*").alias("review_count"), count_if("is_low").alias("low_count"))
        .filter(isnotnull("term") & (col("low_count") >= min_low_count))
        .withColumn("low_share", col("low_count") / col("review_count"))
    )
    sort_order = [desc("low_share"), desc("low_count"), "term"]
    return get_top_n_per_key(
        term_stats, [_CATEGORY], sort_order, top_n, "term_rank"
    ).select(_CATEGORY, "term_rank", "term", "review_count", "low_count", "low_share")


def _get_order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    return with_category(items, products).select("order_id", _CATEGORY).distinct()


def delay_vs_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores by delivery delay in days."""
    return aggregate_scores_by_delay(*read_tables(spark, data_dir, ORDERS, REVIEWS))


def category_review_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and distribution of review scores per category."""
    return compute_category_score_distribution(
        *read_tables(spark, data_dir, ITEMS, PRODUCTS, REVIEWS)
    )


def product_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rating as of purchase time for each order item."""
    return compute_ratings_at_purchase(
        *read_tables(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    )


def complaint_terms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms most associated with low review scores in each product category."""
    return rank_complaint_terms(*read_tables(spark, data_dir, REVIEWS, ITEMS, PRODUCTS))
