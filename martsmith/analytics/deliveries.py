"""Delivery time and open-order backlog metrics. Source rows are deduplicated.

Window functions run over daily counts rather than individual orders, so high-volume states do
not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    product,
    struct,
    to_date,
    when,
)

from martsmith.functions.dates import hours_between
from martsmith.functions.orders import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    SHIPPED,
    delivery_time_days,
    is_abandoned,
    is_late,
    purchase_date,
    purchase_month,
)
from martsmith.marts.orders import with_customer_columns
from martsmith.operators.calendar import forward_fill_daily
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.operators.medians import exact_median
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, SELLERS
from martsmith.sources.tables import read_table, read_tables

STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, SHIPPED),
    "transit": (SHIPPED, DELIVERED),
}


def compute_lane_percentiles(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute exact percentiles of item delivery days per seller state and customer state."""
    delivered_orders = ORDERS.once(
        orders.filter(delivery_time_days() >= 0),
        "customer_id",
        delivery_time_days(),
        is_late(),
    )
    seller_items = skew_join(
        ITEMS.once(items, "seller_id"), sellers, "seller_id", "left"
    )
    lane_cols = ["seller_state", "customer_state"]
    days = col("delivery_time_days")
    item_count = col("items")
    histogram = (
        skew_join(
            seller_items,
            with_customer_columns(delivered_orders, customers, "customer_state"),
            "order_id",
        )
        .groupBy(*lane_cols, days)
        .agg(count("*").alias("items"), count_if("is_late").alias("late_items"))
    )
    lane_window = Window.partitionBy(*lane_cols)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum(item_count).over(lane_window.orderBy(days)),
            "total": F.sum(item_count).over(lane_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("up_to") >= percent * col("total")
        return F.min(when(reaches_percentile, days)).alias(f"p{percent}_days")

    return cumulative_counts.groupBy(*lane_cols).agg(
        F.sum(item_count).alias("item_count"),
        (F.sum(days * item_count) / F.sum(item_count)).alias("mean_days"),
        *map(percentile, (50, 90, 99)),
        F.sum("late_items").alias("late_items"),
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact median hours for each of the ``STAGES`` per purchase month.

    Negative durations are counted in ``backward_count`` and excluded from the other metrics.
    """
    stage_hours = (
        hours_between(*timestamp_cols).alias(stage)
        for stage, timestamp_cols in STAGES.items()
    )
    order_durations = ORDERS.once(
        filter_not_null(orders, PURCHASED), purchase_month(), *stage_hours
    )
    durations = filter_not_null(
        order_durations.unpivot("purchase_month", list(STAGES), "stage", "hours"),
        "hours",
    )
    group_cols = ["purchase_month", "stage"]
    is_non_negative = col("hours") >= 0
    medians = exact_median(durations.filter(is_non_negative), group_cols, "hours")
    return (
        durations.groupBy(*group_cols)
        .agg(
            count_if(is_non_negative).alias("order_count"),
            count_if(~is_non_negative).alias("backward_count"),
            avg(when(is_non_negative, col("hours"))).alias("mean_hours"),
        )
        .join(
            medians.select(*group_cols, col("median").alias("median_hours")),
            group_cols,
            "left",
        )
    )


def compute_daily_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open and overdue orders per state and day, up to the latest purchase date.

    Each order emits a +1 delta when it opens or becomes overdue and a -1 delta on delivery, so
    it produces three rows regardless of how long it stays open.
    """
    deliverable_orders = _filter_deliverable_orders(orders)
    as_of_date = deliverable_orders.agg(F.max(purchase_date())).scalar()
    open_date = to_date(PURCHASED)
    close_date = to_date(DELIVERED)
    overdue_date = greatest(open_date, date_add(to_date(ESTIMATED), 1))
    becomes_overdue = isnotnull(ESTIMATED) & (
        close_date.isNull() | (overdue_date < close_date)
    )
    overdue_flag = becomes_overdue.cast("int")

    def build_delta(
        day: Column, open_delta: int, overdue_delta: Column | int
    ) -> Column:
        delta_cols = lit(open_delta).alias("open"), lit(overdue_delta).alias("overdue")
        return struct(day.alias("day"), *delta_cols)

    deltas = array(
        build_delta(open_date, 1, 0),
        build_delta(overdue_date, 0, overdue_flag),
        build_delta(close_date, -1, -overdue_flag),
    )
    backlog_orders = deliverable_orders.filter(
        close_date.isNull() | (close_date > open_date)
    )
    deduped_orders = ORDERS.once(
        backlog_orders, "customer_id", PURCHASED, DELIVERED, ESTIMATED
    )
    running_window = Window.partitionBy("customer_state").orderBy("day")
    backlog_counts = (
        with_customer_columns(deduped_orders, customers, "customer_state")
        .select("customer_state", inline(deltas))
        .filter(col("day") <= as_of_date)
        .groupBy("customer_state", "day")
        .agg(
            F.sum(F.sum("open")).over(running_window).alias("open_orders"),
            F.sum(F.sum("overdue")).over(running_window).alias("overdue_orders"),
        )
    )
    return (
        forward_fill_daily(
            backlog_counts, ["customer_state"], "day", "backlog_date", until=as_of_date
        )
        .filter("open_orders > 0")
        .select("customer_state", "backlog_date", "open_orders", "overdue_orders")
    )


def compute_survival_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of undelivered orders by state and days since purchase.

    Open orders are right-censored at the latest purchase date in the data.
    """
    as_of_date = orders.agg(F.max(purchase_date())).scalar()
    duration_days = datediff(
        coalesce(to_date(DELIVERED), as_of_date), to_date(PURCHASED)
    )
    deduped_orders = ORDERS.once(
        _filter_deliverable_orders(orders), "customer_id", PURCHASED, DELIVERED
    )
    histogram = (
        with_customer_columns(deduped_orders, customers, "customer_state")
        .withColumn("days", duration_days)
        .filter("days >= 0")
        .groupBy("customer_state", "days")
        .agg(count("*").alias("ended"), count(DELIVERED).alias("delivered"))
    )
    state_window = Window.partitionBy("customer_state")
    at_risk = F.sum("ended").over(state_window.orderBy(desc("days")))
    conditional_survival = 1 - col("delivered") / col("at_risk")
    return (
        histogram.select(
            "customer_state", "days", at_risk.alias("at_risk"), "delivered"
        )
        .filter("delivered > 0")
        .withColumn(
            "undelivered_share",
            product(conditional_survival).over(state_window.orderBy("days")),
        )
    )


def _filter_deliverable_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have a purchase timestamp and were not abandoned."""
    return filter_not_null(orders, PURCHASED).filter(~is_abandoned())


def delivery_lane_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery-time percentiles and late items per lane (seller state to customer state)."""
    return compute_lane_percentiles(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS)
    )


def fulfilment_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly delivery time into approval, seller handling and transit."""
    return compute_stage_durations(read_table(spark, data_dir, ORDERS))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day and state."""
    return compute_daily_backlog(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))


def delivery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of orders still undelivered, by state and days since purchase."""
    return compute_survival_curve(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))
