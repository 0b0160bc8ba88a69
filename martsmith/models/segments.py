"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from martsmith.analytics.buyers import compute_buyer_rfm
from martsmith.sinks.folders import store
from martsmith.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize, resolve_output_dir

FEATURE_COLUMNS = ("recency_days", "order_count", "paid_cents")
# Grid cell width, in standard deviations.
CELL_WIDTH = 0.05


def train_segments(
    rfm: DataFrame, model_dir: str, num_segments: int = 5, num_runs: int = 3
) -> None:
    """Fit k-means on ``compute_buyer_rfm`` output and save the scaling statistics and centroids.

    Buyers are first binned on a fine grid, so k-means iterates over weighted cells, whose
    number does not grow with data volume. K-means can converge to a poor local optimum, so
    the lowest-cost model from several seeded runs is kept.
    """
    scaling_aggs = (
        struct(
            avg(_log_transform(c)).alias("mean"),
            stddev_pop(_log_transform(c)).alias("spread"),
        ).alias(c)
        for c in FEATURE_COLUMNS
    )
    features = _standardise_features(
        store(rfm.agg(*scaling_aggs), f"{model_dir}/scaling").first()
    )
    cells = materialize(
        rfm.groupBy(*(floor(feature / CELL_WIDTH) for feature in features))
        .agg(_assemble_features(map(avg, features)), count("*").alias("buyers"))
        .select("features", "buyers")
    )
    cell_count = cells.count()
    if cell_count < 2:
        # K-means needs two points. Identical buyers all map to the first dummy point, the origin.
        dummy_features = _assemble_features([col("id")] * len(FEATURE_COLUMNS))
        cells = rfm.sparkSession.range(2).select(dummy_features, lit(1).alias("buyers"))
    # Spark fails without k initial centroids, and k-means|| may find fewer on small inputs.
    k = max(2, min(num_segments, cell_count))
    init_mode = "k-means||" if cell_count > 100 else "random"
    k_means = KMeans(k=k, initMode=init_mode, weightCol="buyers", tol=1e-2)
    models = [k_means.setSeed(seed).fit(cells) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    best_model.write().overwrite().save(f"{model_dir}/centres")


def assign_segments(rfm: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``segment`` column identifying the nearest centroid in the saved model."""
    model = KMeansModel.load(f"{model_dir}/centres").setPredictionCol("segment")
    features = _standardise_features(
        rfm.sparkSession.read.parquet(f"{model_dir}/scaling").first()
    )
    return model.transform(rfm.select("*", _assemble_features(features))).drop(
        "features"
    )


def _log_transform(feature: str) -> Column:
    """Apply log1p so that a few outliers, such as resellers, do not form their own clusters."""
    return log1p(greatest(feature, lit(0)))


def _standardise_features(scaling: Row) -> list[Column]:
    """Return z-scores of the log-transformed features, or 0 for a zero-variance feature."""
    return [
        (
            (_log_transform(c) - scaling[c].mean) / scaling[c].spread
            if scaling[c].spread
            else lit(0.0)
        )
        for c in FEATURE_COLUMNS
    ]


def _assemble_features(features: Iterable[Column]) -> Column:
    return array_to_vector(array(*features)).alias("features")


def buyer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value."""
    model_dir = f"{resolve_output_dir(spark, out_dir)}/model"
    rfm = compute_buyer_rfm(*read_tables(spark, data_dir, ORDERS, PAYMENTS, CUSTOMERS))
    train_segments(rfm, model_dir)
    return assign_segments(rfm, model_dir)
