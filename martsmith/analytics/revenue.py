"""Revenue over time, by state and by category.

Source rows are deduplicated, all order statuses are included, and amounts are in cents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    explode,
    greatest,
    grouping,
    lit,
    sequence,
    try_divide,
    when,
)

from martsmith.functions.dates import month_index
from martsmith.functions.money import cents
from martsmith.functions.orders import PURCHASED, purchase_date, purchase_month
from martsmith.marts.business import with_category
from martsmith.marts.orders import with_customer_columns, with_paid_cents
from martsmith.operators.calendar import forward_fill_daily
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from martsmith.sources.tables import read_tables


def build_sales_cube(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate sales by month, state and category, including all subtotals.

    ``rolled_up`` is a grouping ID bitmask (month = 4, state = 2, category = 1) that distinguishes
    subtotals from null dimension values. Each order has one month and one state, so order counts
    are additive across those dimensions. Only the category rollup runs on item-level data; the
    others run on pre-aggregated totals.
    """
    deduped_items = ITEMS.once(items, "product_id", "price", "freight_value")
    categorized_items = with_category(deduped_items, products, "left")
    group_cols = ("order_id", "product_category_name")
    per_order = categorized_items.groupingSets(
        [group_cols, ["order_id"]], *group_cols
    ).agg(
        grouping("product_category_name").alias("all_categories"),
        count("*").alias("item_count"),
        lit(1).alias("order_count"),
        F.sum(cents("price")).alias("price_cents"),
        F.sum(cents("freight_value")).alias("freight_cents"),
    )
    deduped_orders = ORDERS.once(orders, "customer_id", purchase_month())
    orders_with_state = with_customer_columns(
        deduped_orders, customers, "customer_state"
    )

    metrics = ("item_count", "order_count", "price_cents", "freight_cents")
    sums = [F.sum(metric).alias(metric) for metric in metrics]
    category_cols = ["all_categories", "product_category_name"]
    month, state = "purchase_month", "customer_state"
    totals = (
        per_order.join(orders_with_state, "order_id")
        .groupBy(*category_cols, month, state)
        .agg(*sums)
    )
    grouping_sets = [
        category_cols + dims for dims in ([month, state], [month], [state], [])
    ]
    grouping_id = 4 * grouping(month) + 2 * grouping(state) + col("all_categories")
    return (
        totals.groupingSets(grouping_sets, *category_cols, month, state)
        .agg(grouping_id.alias("rolled_up"), *sums)
        .select("rolled_up", month, state, "product_category_name", *metrics)
    )


def compute_daily_revenue(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute gap-filled daily paid revenue per state, with 7-day rolling and running totals."""
    deduped_orders = ORDERS.once(
        filter_not_null(orders, PURCHASED), "customer_id", PURCHASED
    )
    daily_totals = (
        with_customer_columns(
            with_paid_cents(deduped_orders, payments), customers, "customer_state"
        )
        .groupBy("customer_state", purchase_date().alias("busy_day"))
        .agg(count("*").alias("order_count"), F.sum("paid_cents").alias("paid_cents"))
    )
    has_orders = (col("purchase_date") == col("busy_day")).cast("long")
    gap_filled = forward_fill_daily(
        daily_totals, ["customer_state"], "busy_day", "purchase_date"
    ).select(
        "customer_state",
        "purchase_date",
        *(
            (col(metric) * has_orders).alias(metric)
            for metric in ("order_count", "paid_cents")
        ),
    )
    state_window = Window.partitionBy("customer_state").orderBy("purchase_date")
    return gap_filled.withColumns(
        {
            "week_cents": F.sum("paid_cents").over(state_window.rowsBetween(-6, 0)),
            "running_cents": F.sum("paid_cents").over(state_window),
        }
    )


def compute_monthly_growth(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each category's monthly sales, share of the monthly total, and MoM and YoY growth."""
    categorized_items = with_category(
        ITEMS.once(items, "product_id", "price"), products, "left"
    )
    monthly_sales = (
        skew_join(
            categorized_items,
            ORDERS.once(filter_not_null(orders, PURCHASED), PURCHASED),
            "order_id",
        )
        .groupBy("product_category_name", purchase_month())
        .agg(F.sum(cents("price")).alias("price_cents"))
    )
    category_window = Window.partitionBy("product_category_name").orderBy(
        month_index("purchase_month")
    )

    def compute_growth_rate(months: int) -> Column:
        prior_sales = F.sum("price_cents").over(
            category_window.rangeBetween(-months, -months)
        )
        return try_divide(col("price_cents") - prior_sales, prior_sales)

    month_total = F.sum("price_cents").over(Window.partitionBy("purchase_month"))
    return monthly_sales.withColumns(
        {
            "month_share": try_divide("price_cents", month_total),
            "month_growth": compute_growth_rate(1),
            "year_growth": compute_growth_rate(12),
        }
    )


def compute_installments_due(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the amount due per month and payment type, splitting payments into installments.

    The first installment is due in the purchase month and includes any remainder cents.
    Payments are pre-aggregated by installment plan before being exploded into monthly rows.
    """
    deduped_payments = PAYMENTS.once(
        filter_not_null(payments, "payment_value"),
        "payment_type",
        "payment_installments",
        "payment_value",
    )
    months = greatest("payment_installments", lit(1))
    amount = cents("payment_value")
    installment_plans = (
        skew_join(
            deduped_payments,
            ORDERS.once(filter_not_null(orders, PURCHASED), PURCHASED),
            "order_id",
        )
        .groupBy(purchase_month(), "payment_type", months.alias("months"))
        .agg(
            count("*").alias("payments"),
            F.sum(amount).alias("total"),
            F.sum(call_function("div", amount, months)).alias("monthly"),
        )
    )
    remainder = col("total") - col("monthly") * col("months")
    amount_due = col("monthly") + when(col("offset") == 0, remainder).otherwise(0)
    return (
        installment_plans.withColumn(
            "offset", explode(sequence(lit(0), col("months") - 1))
        )
        .groupBy(
            add_months("purchase_month", "offset").alias("due_month"), "payment_type"
        )
        .agg(
            F.sum("payments").alias("installment_count"),
            F.sum(amount_due).alias("due_cents"),
        )
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals by month, state and category with every subtotal, for dashboards."""
    return build_sales_cube(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS, CUSTOMERS)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paid revenue per state with 7-day rolling and running totals."""
    return compute_daily_revenue(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS, CUSTOMERS)
    )


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per category with market share and MoM and YoY growth."""
    return compute_monthly_growth(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installment amounts due per month and payment type."""
    return compute_installments_due(*read_tables(spark, data_dir, ORDERS, PAYMENTS))
