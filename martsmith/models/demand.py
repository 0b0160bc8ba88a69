"""Forecast daily demand per category over a multi-week horizon."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from martsmith.functions.orders import PURCHASED, purchase_date
from martsmith.marts.business import with_category
from martsmith.models.evaluation import report
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.sinks.folders import store
from martsmith.sources.schemas import ITEMS, ORDERS, PRODUCTS
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize, resolve_output_dir

DEFAULT_FIRST_DAY = datetime.date(2024, 10, 1)
_CATEGORY = "product_category_name"


def daily_demand(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``items`` sold per category and ``purchase_date``, omitting days with no sales."""
    line_items = with_category(ITEMS.once(items, "product_id"), products)
    dated_orders = ORDERS.once(filter_not_null(orders, PURCHASED), purchase_date())
    per_day = skew_join(line_items, dated_orders, "order_id").groupBy(
        _CATEGORY, "purchase_date"
    )
    return per_day.agg(count("*").alias("items"))


def forecast_demand(
    demand: DataFrame,
    start_date: datetime.date,
    horizon_days: int = 28,
    half_life_days: float = 56,
) -> DataFrame:
    """Forecast each category for ``horizon_days`` from ``start_date``, using earlier demand.

    A category's level is its exponentially weighted mean demand since its first sale. Weekly
    seasonality is shared by all categories. ``forecast_items`` is the median of a Poisson count
    with that mean, which minimises absolute error. ``repeated_items`` is the seasonal naive
    baseline: demand on the same weekday in the week before ``start_date``.
    """
    age_days = datediff(lit(start_date), "purchase_date")
    items_sold = col("items")
    history = demand.filter(age_days > 0).withColumn("weekday", pmod(-age_days, lit(7)))

    def sum_by_weekday(value: Column) -> Column:
        sums = (F.sum(when(col("weekday") == day, value)) for day in range(7))
        return array(*map(zeroifnull, sums))

    decay = 0.5 ** (1 / half_life_days)
    total_weight = (1 - F.pow(decay, F.max(age_days))) / (1 - decay)
    category_stats = history.groupBy(_CATEGORY).agg(
        (F.sum(items_sold * F.pow(decay, age_days - 1)) / total_weight).alias("level"),
        sum_by_weekday(when(age_days <= 7, items_sold)).alias("last_week"),
    )
    seasonality_agg = struct(
        sum_by_weekday(items_sold).alias("weekdays"), F.sum(items_sold).alias("total")
    )
    seasonality = history.agg(seasonality_agg).scalar()
    weekday = pmod("ahead", lit(7))
    mean = (
        col("level") * 7 * get(seasonality["weekdays"], weekday) / seasonality["total"]
    )
    return category_stats.withColumn(
        "ahead", explode(sequence(lit(0), lit(horizon_days - 1)))
    ).select(
        _CATEGORY,
        date_add(lit(start_date), "ahead").alias("forecast_date"),
        floor(mean + 1 / 3).cast("double").alias("forecast_items"),
        get("last_week", weekday).alias("repeated_items"),
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Return forecast and actual daily demand per category for four weeks from ``cutoff``."""
    out_dir = resolve_output_dir(spark, out_dir)
    demand = materialize(
        daily_demand(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))
    )
    join_keys = [_CATEGORY, "forecast_date"]
    actuals = demand.toDF(*join_keys, "actual_items").filter(
        col("forecast_date") >= cutoff
    )
    eval_df = skew_join(
        forecast_demand(demand, cutoff), actuals, join_keys, "left", null_matches=True
    )
    eval_df = store(eval_df.fillna({"actual_items": 0}), f"{out_dir}/predictions")
    errors = (
        F.sum(F.abs(col(f"{prefix}_items") - col("actual_items"))).alias(name)
        for prefix, name in (
            ("forecast", "model_error"),
            ("repeated", "repeated_week_error"),
        )
    )
    report(eval_df.agg(*errors), out_dir)
    return eval_df.drop("repeated_items")
