"""Fit and save Spark ML linear models."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit

from martsmith.operators.frames import create_literal_df
from martsmith.workspace import materialize


def fit_and_save(
    estimator: Estimator,
    train_df: DataFrame,
    feature_count: int,
    neutral_labels: list[float],
    path: str,
) -> None:
    """Fit a model on the ``features`` and ``label`` of ``train_df`` and save it to ``path``.

    One row with all-zero features is added for each of the ``neutral_labels``. These rows have
    negligible effect alongside real data, and yield a neutral model when ``train_df`` is empty.
    """
    zero_vector = array_to_vector(array_repeat(lit(0.0), feature_count))
    neutral_df = create_literal_df(
        train_df.sparkSession, ["label"], zip(neutral_labels)
    )
    train_df = materialize(
        train_df.unionByName(neutral_df.withColumn("features", zero_vector))
    )
    estimator.fit(train_df).write().overwrite().save(path)
