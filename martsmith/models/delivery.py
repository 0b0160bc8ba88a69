"""Predict at checkout how many days an order will take and whether it will be late.

Both are linear models over the same features: estimated delivery days, distance, and target
encodings of delay relative to the estimate by seller, customer state and week of year.
A saved model is a directory holding the encodings table (``paces``) and the fitted Spark model.
"""

import datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile,
    sqrt,
    to_date,
    weekofyear,
    zeroifnull,
)

from martsmith.analytics.locations import (
    route_km,
    with_destination,
    with_origin,
    compute_zip_positions,
)
from martsmith.functions.dates import days_between, midnight
from martsmith.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    delivery_time_days,
    is_late,
)
from martsmith.models.evaluation import DEFAULT_CUTOFF, area_under_roc, report
from martsmith.models.regression import fit_and_save
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import one_to_many_left_join, skew_join
from martsmith.sinks.folders import store
from martsmith.sources.schemas import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, SELLERS
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize, resolve_output_dir

# Smoothing weight, in shipments, that shrinks each target encoding towards the global mean.
PRIOR_SHIPMENTS = 10
_FACTORS = ["seller", "state", "week"]
# The target encodings, then estimated days and distance, each with a missing-value indicator.
_FEATURE_COUNT = len(_FACTORS) + 4


def build_shipments(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return one row per dated order and seller, with checkout-time features and any outcome.

    An order without items yields one row with a null seller.
    """
    dated_orders = ORDERS.once(
        filter_not_null(orders, PURCHASED),
        "customer_id",
        PURCHASED,
        DELIVERED,
        ESTIMATED,
    )
    zip_positions = compute_zip_positions(geolocation)
    shipments = one_to_many_left_join(
        with_destination(dated_orders, customers, zip_positions),
        with_origin(
            items.select("order_id", "seller_id").distinct(), sellers, zip_positions
        ),
        "order_id",
        keys_from=(orders, items),
    )
    return shipments.select(
        "order_id",
        PURCHASED,
        DELIVERED,
        ESTIMATED,
        route_km(),
        col("seller_id").alias("seller"),
        col("customer_state").alias("state"),
        weekofyear(to_date(PURCHASED)).cast("string").alias("week"),
    )


def train_days_model(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save a regression on the log ratio of actual to estimated delivery days.

    Fitting on a log scale targets the median rather than the mean.
    """
    log_ratio = log1p("actual_days") - zeroifnull("promise")
    regression = LinearRegression(regParam=1e-3, solver="normal")
    _train(
        regression,
        train_df.filter(delivery_time_days() >= 0),
        log_ratio,
        [0.0],
        model_dir,
    )


def predict_days(shipments: DataFrame, model_dir: str) -> DataFrame:
    """Return each order's ``predicted_days`` from the saved model, with its ``actual_days``."""
    days = greatest(expm1(zeroifnull("promise") + col("prediction")), lit(0.0))
    predictions = _score(LinearRegressionModel, shipments, model_dir)
    return predictions.select("order_id", days.alias("predicted_days"), "actual_days")


def train_lateness_model(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save a late-delivery classifier on shipments with an estimated delivery date."""
    regression = LogisticRegression(regParam=1e-3, family="binomial")
    label = col("is_late").cast("double")
    _train(
        regression, filter_not_null(train_df, ESTIMATED), label, [0.0, 1.0], model_dir
    )


def predict_lateness(shipments: DataFrame, model_dir: str) -> DataFrame:
    """Return each order's ``late_probability`` from the saved model, with its ``is_late`` label."""
    late_probability = vector_to_array("probability")[1].alias("late_probability")
    return _score(LogisticRegressionModel, shipments, model_dir).select(
        "order_id", late_probability, "is_late"
    )


def split_train_test(
    shipments: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split at ``cutoff``: train is purchased and delivered before, test purchased on or after."""
    shipments = materialize(shipments)
    cutoff_ts = midnight(cutoff)
    train_df = shipments.filter(
        (col(PURCHASED) < cutoff_ts) & (col(DELIVERED) < cutoff_ts)
    )
    return train_df, shipments.filter(col(PURCHASED) >= cutoff_ts)


def _train(
    estimator: Estimator,
    train_df: DataFrame,
    label: Column,
    neutral_labels: list[float],
    model_dir: str,
) -> None:
    log_ratio = _log_days(DELIVERED) - _log_days(ESTIMATED)
    train_df = train_df.withColumn(
        "slowness", log_ratio - train_df.agg(avg(log_ratio)).scalar()
    )
    encodings = store(
        filter_not_null(
            train_df.unpivot("slowness", _FACTORS, "factor", "member"),
            "slowness",
            "member",
        )
        .groupBy("factor", "member")
        .agg(F.sum("slowness").alias("total"), count("*").alias("shipments")),
        f"{model_dir}/paces",
    )
    examples = _build_features(train_df, encodings).select(
        "features", label.alias("label")
    )
    fit_and_save(
        estimator, examples, _FEATURE_COUNT, neutral_labels, f"{model_dir}/regression"
    )


def _score(model_class: type[Model], shipments: DataFrame, model_dir: str) -> DataFrame:
    encodings = shipments.sparkSession.read.parquet(f"{model_dir}/paces")
    scoring_df = shipments.withColumn("slowness", lit(None).cast("double"))
    return model_class.load(f"{model_dir}/regression").transform(
        _build_features(scoring_df, encodings)
    )


def _build_features(shipments: DataFrame, encodings: DataFrame) -> DataFrame:
    """Build one feature vector per order, with leave-one-out target encoding of ``slowness``."""
    leave_one_out_count = col("shipments") - isnotnull("slowness").cast("int")
    smoothed_mean = (col("total") - zeroifnull("slowness")) / (
        leave_one_out_count + PRIOR_SHIPMENTS
    )
    for factor in _FACTORS:
        factor_stats = encodings.filter(col("factor") == factor).withColumnRenamed(
            "member", factor
        )
        shipments = skew_join(shipments, factor_stats, factor, "left").select(
            *shipments.columns, zeroifnull(smoothed_mean).alias(f"{factor}_pace")
        )
    features = [avg(f"{factor}_pace") for factor in _FACTORS]
    log_estimated_days = avg(_log_days(ESTIMATED))
    for feature in (log_estimated_days, sqrt(avg("distance_km"))):
        features += [zeroifnull(feature), feature.isNull().cast("double")]
    return shipments.groupBy(
        "order_id", delivery_time_days().alias("actual_days"), is_late()
    ).agg(
        array_to_vector(array(*features)).alias("features"),
        log_estimated_days.alias("promise"),
    )


def _log_days(end_col: str) -> Column:
    """Return log1p of the days from purchase to ``end_col``; null if missing or negative."""
    return log1p(days_between(PURCHASED, end_col))


def _read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    return build_shipments(*tables)


def late_delivery_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the late-delivery probability of each order purchased on or after ``cutoff``."""
    out_dir = resolve_output_dir(spark, out_dir)
    train_df, test_df = split_train_test(_read_shipments(spark, data_dir), cutoff)
    train_lateness_model(train_df, f"{out_dir}/model")
    predictions = store(
        predict_lateness(test_df, f"{out_dir}/model"), f"{out_dir}/predictions"
    )
    report(area_under_roc(predictions, "late_probability", "is_late"), out_dir)
    return predictions


def delivery_days_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the delivery time in days of each order purchased on or after ``cutoff``."""
    out_dir = resolve_output_dir(spark, out_dir)
    train_df, test_df = split_train_test(_read_shipments(spark, data_dir), cutoff)
    train_days_model(train_df, f"{out_dir}/model")
    predictions = store(
        predict_days(test_df, f"{out_dir}/model"), f"{out_dir}/predictions"
    )

    train_days = ORDERS.once(train_df, delivery_time_days()).filter(
        "delivery_time_days >= 0"
    )
    histogram = train_days.groupBy("delivery_time_days").count()
    median = histogram.agg(percentile("delivery_time_days", 0.5, col("count"))).scalar()
    eval_df = predictions.filter("actual_days >= 0").withColumn("median_days", median)
    errors = (
        avg(F.abs(col(f"{prefix}_days") - col("actual_days"))).alias(name)
        for prefix, name in (
            ("predicted", "model_error_days"),
            ("median", "median_error_days"),
        )
    )
    report(eval_df.agg(count("*").alias("judged_rows"), *errors), out_dir)
    return predictions
