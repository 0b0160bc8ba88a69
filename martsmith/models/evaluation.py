"""Model evaluation. Every model job saves and logs its metrics."""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from martsmith.operators.frames import filter_not_null
from martsmith.operators.running import sum_before, with_running_aggregates
from martsmith.sinks.folders import store

log = logging.getLogger(__name__)

# Default train/test split date: models train on earlier data and score the rest.
DEFAULT_CUTOFF = datetime.date(2024, 9, 1)


def report(metrics: DataFrame, out_dir: str) -> None:
    """Write a single-row metrics DataFrame to ``<out_dir>/metrics`` and log it."""
    log.info("%s: %s", out_dir, store(metrics, f"{out_dir}/metrics").first().asDict())


def area_under_roc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive outscores a negative (ties count 0.5).

    Rows with a null label are excluded. The AUC is null unless both classes are present.
    """
    positives = col("positives")
    negatives = col("negatives")
    histogram = (
        filter_not_null(predictions, label_col)
        .groupBy(probability_col)
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    ranked = with_running_aggregates(
        histogram, [], [probability_col], beaten=sum_before(negatives)
    )
    u_statistic = F.sum(positives * (col("beaten") + negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked.agg(
        zeroifnull(F.sum(positives + negatives)).alias("judged_rows"),
        try_divide(u_statistic, total_pairs).alias("area_under_roc"),
    )
