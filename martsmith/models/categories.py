"""Predict each product's category from its seven numeric features.

The model is Gaussian naive Bayes on log-transformed features, with each feature's variance pooled
across categories so that small categories work too. Null features do not affect the likelihood.
Products are hashed into folds and predicted out-of-fold. The model needs only counts and sums,
so a single aggregation trains all folds.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    explode,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

from martsmith.models.evaluation import report
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.sinks.folders import store
from martsmith.sources.schemas import PRODUCTS
from martsmith.sources.tables import read_table
from martsmith.workspace import materialize, resolve_output_dir

FEATURE_COLUMNS = PRODUCTS.columns[2:]
_CATEGORY = "product_category_name"


def suggest_categories(
    products: DataFrame, folds: int = 5, block_size: int = 1000
) -> DataFrame:
    """Return each product's most likely category and its probability, predicted out-of-fold.

    Each model is split into rows of about ``block_size`` categories to support high cardinality.
    Ties are broken by name, ascending. If the other folds have no labelled rows, the prediction
    falls back to another product's category, then to the product's own, with a confidence of 0.
    """
    features = products.select(
        "product_id",
        _CATEGORY,
        pmod(xxhash64("product_id"), lit(folds)).alias("fold"),
        *(log1p(feature).alias(feature) for feature in FEATURE_COLUMNS),
    )

    def log_likelihood(category: Column) -> Column:
        deviations = {
            c: col(c) - coalesce(category[c], f"{c}_mean") for c in FEATURE_COLUMNS
        }
        squared_z_scores = (
            zeroifnull(deviations[c] ** 2 / col(f"{c}_variance"))
            for c in FEATURE_COLUMNS
        )
        return log(category["products"]) - sum(squared_z_scores) / 2

    labelled = filter_not_null(features, _CATEGORY)
    blocks = skew_join(
        features, _fit_folds(labelled, folds, block_size), "fold", "left"
    )
    max_score = col("best_fit")
    sum_exp = aggregate(
        "fits", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    top_category = element_at(
        "categories", array_position("fits", max_score).cast("int")
    )
    block_scores = (
        blocks.withColumn("fits", transform("categories", log_likelihood))
        .withColumn("best_fit", array_max("fits"))
        .select(
            "product_id",
            _CATEGORY,
            max_score,
            sum_exp.alias("odds"),
            top_category[_CATEGORY].alias("name"),
        )
    )
    score_gap = F.max(max_score).over(Window.partitionBy("product_id")) - max_score
    predictions = (
        block_scores.withColumn("lead", score_gap)
        .groupBy("product_id", _CATEGORY)
        .agg(
            min_by("name", struct("lead", "name")).alias("name"),
            F.sum(col("odds") * exp(-col("lead"))).alias("odds"),
        )
    )

    example = struct("product_id", _CATEGORY)
    first, last = (labelled.agg(agg_fn(example)).scalar() for agg_fn in (F.min, F.max))
    fallback = when(first["product_id"] != col("product_id"), first).otherwise(last)
    return predictions.select(
        "product_id",
        _CATEGORY,
        coalesce("name", fallback[_CATEGORY]).alias("predicted_category"),
        zeroifnull(1 / col("odds")).alias("confidence"),
    )


def _fit_folds(labelled: DataFrame, folds: int, block_size: int) -> DataFrame:
    """Fit each fold on the others; return ``categories`` blocks and feature means and variances."""
    other_folds = array_remove(
        sequence(lit(0).cast("long"), lit(folds - 1)), col("fold")
    )
    category_stats = materialize(
        labelled.withColumn("fold", explode(other_folds))
        .groupBy("fold", _CATEGORY)
        .agg(
            count("*").alias("products"),
            *(avg(c).alias(c) for c in FEATURE_COLUMNS),
            *(var_samp(c).alias(f"{c}_variance") for c in FEATURE_COLUMNS),
        )
    )

    def pooled_variance(feature: str) -> Column:
        variance = col(f"{feature}_variance")
        weight = when(variance.isNotNull(), col("products") - 1)
        # Smooth with one pseudo-observation of deviation 1 so a constant feature cannot dominate.
        return (zeroifnull(F.sum(variance * weight)) + 1) / (
            zeroifnull(F.sum(weight)) + 1
        )

    fold_stats = category_stats.groupBy("fold").agg(
        ceil(count("*") / block_size).alias("blocks"),
        *(avg(c).alias(f"{c}_mean") for c in FEATURE_COLUMNS),
        *(pooled_variance(c).alias(f"{c}_variance") for c in FEATURE_COLUMNS),
    )
    category_params = category_stats.select(
        "fold", struct(_CATEGORY, "products", *FEATURE_COLUMNS).alias("category")
    )
    block_id = pmod(xxhash64(col("category")[_CATEGORY]), "blocks").alias("block")
    # Safe to broadcast: fold_stats has one row per fold.
    blocks = category_params.join(broadcast(fold_stats), "fold").groupBy(
        *fold_stats.columns, block_id
    )
    return materialize(
        blocks.agg(sort_array(collect_list("category")).alias("categories"))
    )


def product_category_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every product's category to impute missing values and spot mislabelled products."""
    out_dir = resolve_output_dir(spark, out_dir)
    predictions = suggest_categories(read_table(spark, data_dir, PRODUCTS))
    predictions = store(predictions, f"{out_dir}/predictions")
    is_correct = (col("predicted_category") == col(_CATEGORY)).cast("int")
    report(
        predictions.agg(
            count(is_correct).alias("judged_rows"), avg(is_correct).alias("accuracy")
        ),
        out_dir,
    )
    return predictions
