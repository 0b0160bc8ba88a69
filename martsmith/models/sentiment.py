"""Review sentiment classifier that predicts low scores, trained on scored review comments."""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, trim, when

from martsmith.functions.dates import midnight
from martsmith.functions.orders import has_low_score, has_valid_score
from martsmith.functions.text import tokenize_words
from martsmith.models.evaluation import DEFAULT_CUTOFF, area_under_roc, report
from martsmith.models.regression import fit_and_save
from martsmith.operators.frames import filter_not_null
from martsmith.sinks.folders import store
from martsmith.sources.schemas import REVIEWS
from martsmith.sources.tables import read_table
from martsmith.workspace import resolve_output_dir

_MESSAGE = "review_comment_message"


def label_comments(reviews: DataFrame) -> DataFrame:
    """Deduplicate and label non-blank comments; ``is_low`` is null without a valid score."""
    is_low = when(has_valid_score(), has_low_score()).alias("is_low")
    return REVIEWS.once(
        reviews.filter(trim(_MESSAGE) != ""), "order_id", _MESSAGE, is_low
    )


def train_sentiment_model(
    comments: DataFrame, model_dir: str, num_features: int = 2**17
) -> None:
    """Fit and save a logistic regression on unigrams and bigrams (to capture e.g. "not bad").

    Hashing terms into ``num_features`` buckets bounds the model size for any vocabulary.
    """
    features_df = _with_features(filter_not_null(comments, "is_low"), num_features)
    train_df = features_df.select(
        "features", col("is_low").cast("double").alias("label")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, standardization=False, maxIter=30
    )
    fit_and_save(estimator, train_df, num_features, [0.0, 1.0], model_dir)


def predict_sentiment(comments: DataFrame, model_dir: str) -> DataFrame:
    """Predict each comment's ``low_probability`` from its text only, using the saved model."""
    model = LogisticRegressionModel.load(model_dir)
    low_probability = vector_to_array("probability")[1].alias("low_probability")
    predictions = model.transform(_with_features(comments, model.numFeatures))
    return predictions.select("review_id", "order_id", low_probability, "is_low")


def _with_features(comments: DataFrame, num_features: int) -> DataFrame:
    tokens_df = comments.withColumn("words", tokenize_words(_MESSAGE))
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokens_df)
    tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="features"
    )
    return tf.transform(bigrams_df.withColumn("terms", concat("words", "pairs")))


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the low-score probability of each comment from ``cutoff`` on, scored or not."""
    out_dir = resolve_output_dir(spark, out_dir)
    reviews = read_table(spark, data_dir, REVIEWS)
    is_train = col("review_creation_date") < midnight(cutoff)
    train_sentiment_model(label_comments(reviews.filter(is_train)), f"{out_dir}/model")
    predictions = predict_sentiment(
        label_comments(reviews.filter(~is_train)), f"{out_dir}/model"
    )
    predictions = store(predictions, f"{out_dir}/predictions")
    report(area_under_roc(predictions, "low_probability", "is_low"), out_dir)
    return predictions
