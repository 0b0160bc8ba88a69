"""Seller performance metrics. Source rows are deduplicated, and all order statuses are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    lit,
    make_dt_interval,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from martsmith.functions.money import cents
from martsmith.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    SHIPPED,
    delivery_time_days,
    is_late,
)
from martsmith.marts.orders import aggregate_scores_per_order, with_customer_columns
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.operators.linear import solve
from martsmith.operators.running import sum_before, with_asof_aggregates
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, REVIEWS
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize


def score_sellers(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate sales, on-time performance and review scores per seller.

    An order's late flag and reviews are counted once per seller, regardless of item count.
    """
    deduped_items = ITEMS.once(
        filter_not_null(items, "seller_id"), "seller_id", "price", "shipping_limit_date"
    )
    order_outcomes = ORDERS.once(orders, SHIPPED, is_late()).join(
        aggregate_scores_per_order(reviews), "order_id", "left"
    )
    per_order = (
        skew_join(deduped_items, order_outcomes, "order_id")
        .groupBy("seller_id", "order_id", "is_late", "review_count", "score_sum")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(cents("price")).alias("price_cents"),
            count_if(col(SHIPPED) > col("shipping_limit_date")).alias(
                "missed_handovers"
            ),
        )
    )
    return per_order.groupBy("seller_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("item_count", "price_cents", "missed_handovers")
        ),
        F.count("*").alias("order_count"),
        avg(col("is_late").cast("int")).alias("late_share"),
        (F.sum("score_sum") / F.sum("review_count")).alias("mean_score"),
    )


def compute_trailing_late_rate(
    orders: DataFrame, items: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute the seller's late delivery rate over the ``window_days`` before each item's purchase.

    Each delivery emits a +1 event at delivery time and a -1 event ``window_days`` later. A running
    sum then gives the trailing counts, avoiding a range join between items and deliveries.
    """
    order_items = skew_join(
        ITEMS.once(filter_not_null(items, "seller_id"), "seller_id"),
        ORDERS.once(orders, PURCHASED, DELIVERED, ESTIMATED),
        "order_id",
    )
    deliveries = filter_not_null(order_items, DELIVERED, ESTIMATED).select(
        "seller_id", "order_id", DELIVERED, is_late()
    )
    delta = col("change")
    expires_at = col(DELIVERED) + make_dt_interval(lit(window_days))
    events = (
        deliveries.distinct()
        .withColumn("change", explode(lit([1, -1])))
        .select(
            "seller_id",
            when(delta > 0, col(DELIVERED)).otherwise(expires_at).alias("at"),
            delta,
            when(col("is_late"), delta).alias("late_change"),
        )
    )
    trailing_counts = with_asof_aggregates(
        filter_not_null(order_items, PURCHASED).select(
            *ITEMS.key, "seller_id", col(PURCHASED).alias("at")
        ),
        events,
        "seller_id",
        "at",
        recent_deliveries=sum_before(delta),
        recent_late=sum_before(col("late_change")),
    )
    late_rate = try_divide("recent_late", "recent_deliveries")
    return trailing_counts.drop("at").withColumn("late_rate", late_rate)


def compute_adjusted_delivery_days(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    penalty: float = 10.0,
    tolerance_days: float = 1e-4,
) -> DataFrame:
    """Estimate delivery days per seller and per state, each controlling for the other.

    Fits a ridge regression of delivery days on additive seller and state effects. The normal
    equations need only totals per (seller, state) pair. The matrix is diagonally dominant by a
    margin of ``penalty``, so each effect's error is at most the largest residual / ``penalty``.
    """
    delivered_orders = ORDERS.once(
        orders.filter(delivery_time_days() >= 0), "customer_id", delivery_time_days()
    )
    valid_customers = filter_not_null(customers, "customer_state")
    orders_with_state = with_customer_columns(
        delivered_orders, valid_customers, "customer_state", how="inner"
    )
    shipments = (
        filter_not_null(items, "seller_id").select("order_id", "seller_id").distinct()
    )
    lane_totals = materialize(
        skew_join(shipments, orders_with_state, "order_id")
        .groupBy(col("seller_id").alias("seller"), col("customer_state").alias("state"))
        .agg(
            F.count("*").alias("observations"),
            F.sum("delivery_time_days").alias("days"),
        )
    )
    seller, state = (
        struct(lit(factor).alias("kind"), col(factor).alias("member"))
        for factor in ("seller", "state")
    )
    edges = lane_totals.select(
        stack(lit(2), seller, state, state, seller).alias("id", "other"),
        "observations",
        "days",
    )
    count = F.sum("observations")
    mean_days = zeroifnull(lit(lane_totals.agg(F.sum("days") / count).first()[0]))
    equations = edges.groupBy("id").agg(
        count.alias("observations"),
        (count + penalty).alias("diagonal"),
        (F.sum("days") - count * mean_days).cast("double").alias("target"),
    )

    def multiply_off_diagonal(effects: DataFrame) -> DataFrame:
        weighted_sum = F.sum(col("observations") * col("value")).alias("value")
        neighbor_effects = effects.select(col("id").alias("other"), "value")
        return (
            skew_join(edges, neighbor_effects, "other").groupBy("id").agg(weighted_sum)
        )

    solution = solve(
        equations, multiply_off_diagonal, tolerance=penalty * tolerance_days
    )
    adjusted_days = (mean_days + col("solution")).alias("adjusted_days")
    return solution.select("id.kind", "id.member", "observations", adjusted_days)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard per seller that combines sales, on-time performance and review scores."""
    return score_sellers(*read_tables(spark, data_dir, ITEMS, ORDERS, REVIEWS))


def seller_trailing_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller's trailing 30-day late delivery rate as of purchase time for each order item."""
    return compute_trailing_late_rate(*read_tables(spark, data_dir, ORDERS, ITEMS))


def delivery_time_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted delivery days per seller and per state, separating seller and destination effects."""
    return compute_adjusted_delivery_days(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS)
    )
