"""Buyer behaviour metrics, aggregated across each buyer's accounts.

Source rows are deduplicated and all order statuses are included. Orders are pre-aggregated by day
or month before any window function, so window size is bounded by the date range even for
high-volume buyers such as resellers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    expr,
    unix_date,
    when,
    zeroifnull,
)

from martsmith.functions.dates import month_index
from martsmith.functions.orders import is_late, purchase_date, purchase_month
from martsmith.marts.orders import get_buyer_orders, with_paid_cents
from martsmith.operators.joins import skew_join
from martsmith.operators.running import group_sum, sum_before, with_running_aggregates
from martsmith.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize

BUYER_KEY = "customer_unique_id"


def compute_buyer_rfm(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``paid_cents`` for each buyer.

    Recency is measured from the latest purchase date across all buyers.
    """
    buyers = materialize(
        with_paid_cents(get_buyer_orders(orders, customers), payments)
        .groupBy(BUYER_KEY)
        .agg(
            F.max(purchase_date()).alias("last_date"),
            F.count("*").alias("order_count"),
            F.sum("paid_cents").alias("paid_cents"),
        )
    )
    recency = datediff(buyers.agg(F.max("last_date")).scalar(), "last_date")
    return buyers.select(
        BUYER_KEY, recency.alias("recency_days"), "order_count", "paid_cents"
    )


def score_buyers(buyer_rfm: DataFrame) -> DataFrame:
    """Add 1-5 scores to ``compute_buyer_rfm`` output, based on the share of lower-ranked buyers."""
    metrics = {
        "recency_score": -col("recency_days").cast("long"),
        "frequency_score": col("order_count"),
        "spend_score": col("paid_cents"),
    }
    metric_values = buyer_rfm.withColumns(metrics).unpivot(
        [], list(metrics), "scale", "merit"
    )
    count = col("count")
    cumulative_counts = with_running_aggregates(
        metric_values.groupBy("scale", "merit").count(),
        ["scale"],
        ["merit"],
        worse=sum_before(count),
        buyers=group_sum(count),
    )
    score = expr("cast(1 + 5 * worse div buyers AS int)")
    scored_buyers = buyer_rfm
    for score_name, metric in metrics.items():
        score_lookup = cumulative_counts.filter(col("scale") == score_name).select(
            "merit", score.alias(score_name)
        )
        scored_buyers = skew_join(
            scored_buyers.withColumn("merit", metric), score_lookup, "merit"
        )
    return scored_buyers.select(*buyer_rfm.columns, *metrics)


def compute_cohort_retention(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute active buyers, retention and spend by first-purchase month and months elapsed."""
    active_months = (
        with_paid_cents(get_buyer_orders(orders, customers), payments)
        .groupBy(BUYER_KEY, purchase_month())
        .agg(F.sum("paid_cents").alias("paid_cents"))
        .withColumn(
            "cohort_month", F.min("purchase_month").over(Window.partitionBy(BUYER_KEY))
        )
    )
    months_since = month_index("purchase_month") - month_index("cohort_month")
    cohorts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_buyers"), F.sum("paid_cents").alias("paid_cents"))
    # Every buyer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        (col("active_buyers") / cohort_size).alias("retention"),
        "paid_cents",
    )


def compute_repeat_purchase_rates(
    orders: DataFrame, customers: DataFrame, within_days: int = 90
) -> DataFrame:
    """Count orders followed by a repeat purchase ``within_days``, per state and delivery outcome.

    Only orders with a complete observation window are included.
    """
    outcome = when(is_late(), "late").when(~is_late(), "on_time").otherwise("unknown")
    buyer_orders = get_buyer_orders(orders, customers, outcome.alias("outcome"))
    cutoff_date = date_sub(
        buyer_orders.agg(F.max(purchase_date())).scalar(), within_days
    )
    # Sort descending so later dates form an expanding window frame, which is cheap to evaluate.
    later_dates_window = (
        Window.partitionBy(BUYER_KEY)
        .orderBy(unix_date("purchase_date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    repeat_count = when(col("gap") <= within_days, col("count"))
    return (
        buyer_orders.groupBy(BUYER_KEY, purchase_date(), "customer_state", "outcome")
        .count()
        .withColumn(
            "gap",
            datediff(F.min("purchase_date").over(later_dates_window), "purchase_date"),
        )
        .filter(col("purchase_date") <= cutoff_date)
        .groupBy("customer_state", "outcome")
        .agg(
            F.sum("count").alias("order_count"),
            zeroifnull(F.sum(repeat_count)).alias("repeat_count"),
            (F.sum(repeat_count * col("gap")) / F.sum(repeat_count)).alias(
                "mean_gap_days"
            ),
        )
    )


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return score_buyers(
        compute_buyer_rfm(*read_tables(spark, data_dir, ORDERS, PAYMENTS, CUSTOMERS))
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend for monthly cohorts of new buyers."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS, CUSTOMERS)
    )


def repeat_purchase_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often buyers order again after an on-time, late or missing delivery."""
    return compute_repeat_purchase_rates(
        *read_tables(spark, data_dir, ORDERS, CUSTOMERS)
    )
