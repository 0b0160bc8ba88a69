"""Evaluate each model on held-out data against a simple baseline."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from martsmith.models import recommendations
from martsmith.models.categories import product_category_prediction, suggest_categories
from martsmith.models.delivery import delivery_days_prediction, late_delivery_prediction
from martsmith.models.demand import category_demand_forecast
from martsmith.models.recommendations import buyer_product_recommendations
from martsmith.models.segments import FEATURE_COLUMNS, assign_segments, buyer_segments
from martsmith.models.sentiment import review_sentiment_model
from martsmith.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, REVIEWS
from tests.messy_shop import generate_messy_tables
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    data_moved,
    query_duckdb,
    order,
    write_tables,
)

CUTOFF = "2024-09-01"
OUTCOMES_SQL = """
SELECT DISTINCT order_id, order_purchase_timestamp AS bought,
    order_delivered_customer_date::DATE AS delivered, delivered - bought::DATE AS days,
    delivered > order_estimated_delivery_date::DATE AS is_late
FROM shop_orders
"""
DEMAND_SQL = """
SELECT product_category_name AS category, order_purchase_timestamp::DATE AS day,
    count(DISTINCT (order_id, order_item_id)) AS items
FROM shop_orders JOIN order_items USING (order_id) JOIN products USING (product_id) GROUP BY ALL
"""


def read_metrics(spark, out_dir):
    return spark.read.parquet(f"{out_dir}/metrics").first()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_labelled = labels.notna()
    ranks = scores[is_labelled].rank()
    is_positive = labels[is_labelled].astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def split_purchases_at_cutoff(folder):
    """Return each buyer's products purchased before the cutoff and those purchased on or after it."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for buyer, product, is_before_cutoff in query_duckdb(
        folder,
        f"""
        SELECT customer_unique_id, product_id, order_purchase_timestamp < '{CUTOFF}'
        FROM shop_orders JOIN order_items USING (order_id) JOIN shop_customers USING (customer_id)
        """,
    ):
        if None not in (buyer, product, is_before_cutoff):
            (history if is_before_cutoff else holdout)[buyer].add(product)
    return history, holdout


def test_late_delivery_prediction_meets_auc_threshold(spark, tmp_path):
    predictions_pdf = late_delivery_prediction(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    auc = area_under_roc(predictions_pdf.late_probability, predictions_pdf.is_late)
    assert auc >= 0.67
    assert read_metrics(spark, tmp_path).area_under_roc == pytest.approx(auc)


def test_delivery_days_prediction_beats_median_baseline(spark, tmp_path):
    source_dir = data_dir("sf0.1")
    predictions_pdf = delivery_days_prediction(
        spark, source_dir, str(tmp_path)
    ).toPandas()
    ((median,),) = query_duckdb(
        source_dir,
        f"SELECT median(days) FROM ({OUTCOMES_SQL}) WHERE delivered < '{CUTOFF}' AND days >= 0",
    )
    eval_pdf = predictions_pdf[predictions_pdf.actual_days >= 0]
    estimates = (eval_pdf.predicted_days, median)
    mean_abs_errors = [
        (estimate - eval_pdf.actual_days).abs().mean() for estimate in estimates
    ]
    assert mean_abs_errors[0] <= 0.9 * mean_abs_errors[1]
    assert list(read_metrics(spark, tmp_path)) == pytest.approx(
        [len(eval_pdf), *mean_abs_errors]
    )


@pytest.mark.parametrize(
    ("predict", "outcome", "ceiling"),
    [
        (late_delivery_prediction, "is_late", 1),
        (delivery_days_prediction, "days", np.inf),
    ],
)
def test_all_holdout_orders_are_scored_without_target_leakage(
    spark, messy_dir, tmp_path, predict, outcome, ceiling
):
    predictions = predict(spark, messy_dir).collect()
    holdout_sql = (
        f"SELECT order_id, {outcome} FROM ({OUTCOMES_SQL}) WHERE bought >= '{CUTOFF}'"
    )
    assert_same_rows(
        [(row[0], row[2]) for row in predictions], query_duckdb(messy_dir, holdout_sql)
    )
    assert all(0 <= row[1] <= ceiling for row in predictions)

    def alter_holdout_outcome(row: tuple) -> tuple:
        is_holdout = row[3] is not None and row[3] >= at(CUTOFF)
        altered_timestamps = [at("2024-01-01")] * 3
        return (
            (*row[:2], "canceled", row[3], *altered_timestamps, row[7])
            if is_holdout
            else row
        )

    tables = generate_messy_tables(seed=1)
    tables[ORDERS] = list(map(alter_holdout_outcome, tables[ORDERS]))
    new_predictions = predict(spark, write_tables(tmp_path, tables)).collect()
    assert dict(row[:2] for row in new_predictions) == pytest.approx(
        dict(row[:2] for row in predictions)
    )


@pytest.mark.parametrize(
    "predict",
    [late_delivery_prediction, delivery_days_prediction, review_sentiment_model],
)
def test_models_return_predictions_without_training_data(spark, tmp_path, predict):
    tables = {
        ORDERS: [order("o1", bought=CUTOFF)],
        REVIEWS: [("r1", "o1", None, None, "fine", CUTOFF)],
    }
    (row,) = predict(spark, write_tables(tmp_path, tables)).collect()
    assert row[-2] >= 0 and row[-1] is None


def test_sentiment_model_meets_auc_threshold(spark, tmp_path):
    predictions_pdf = review_sentiment_model(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    auc = area_under_roc(predictions_pdf.low_probability, predictions_pdf.is_low)
    assert auc >= 0.88
    assert read_metrics(spark, tmp_path).area_under_roc == pytest.approx(auc)


def test_sentiment_score_depends_only_on_full_comment_text(spark, tmp_path):
    # The review comments are synthetic test data.
    train = [
        (1, "broken lid"),
        (2, "came broken"),
        (5, "lovely lid"),
        (4, "came early"),
    ] * 5
    holdout = {
        "plain": (1, "broken"),
        "shouted": (5, "BROKEN"),
        "buried": (None, "filler " * 5000 + "broken"),
        "filler": (9, "filler " * 5000),
        "happy": (5, "lovely"),
        "wordless": (3, "\N{PARTY POPPER}\n"),
        "blank": (1, "  "),
    }
    reviews = [
        (str(n), "o", s, None, text, "2024-01-01") for n, (s, text) in enumerate(train)
    ]
    reviews += [
        (review_id, None, s, None, text, CUTOFF)
        for review_id, (s, text) in holdout.items()
    ] * 2
    predictions = review_sentiment_model(
        spark, write_tables(tmp_path, {REVIEWS: reviews})
    ).collect()
    low_probs = {row.review_id: row.low_probability for row in predictions}
    assert len(predictions) == 6 and "blank" not in low_probs
    assert (
        low_probs["plain"]
        == low_probs["shouted"]
        > low_probs["wordless"]
        > low_probs["happy"]
    )
    assert low_probs["buried"] > low_probs["filler"]


def test_category_prediction_meets_accuracy_threshold(spark, tmp_path):
    predictions_pdf = product_category_prediction(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="product_category_name")
    accuracy = (
        labelled_pdf.predicted_category == labelled_pdf.product_category_name
    ).mean()
    assert accuracy >= 0.45
    assert read_metrics(spark, tmp_path).accuracy == pytest.approx(accuracy)


def test_every_product_is_assigned_an_existing_category(spark, any_dir):
    catalogue = query_duckdb(
        any_dir, "SELECT product_id, product_category_name FROM products"
    )
    predictions = product_category_prediction(spark, any_dir).collect()
    assert_same_rows([row[:2] for row in predictions], catalogue)
    assert {row.predicted_category for row in predictions} <= {
        category for _, category in catalogue
    } - {None}
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_category_predictions_are_out_of_fold(spark, tmp_path):
    catalogue = [(f"p{n}", f"own category {n}", *[10**n] * 7) for n in range(8)]
    predictions_df = product_category_prediction(
        spark, write_tables(tmp_path, {PRODUCTS: catalogue})
    )
    assert (
        predictions_df.where("predicted_category != product_category_name").count() == 8
    )


def test_category_predictions_are_independent_of_block_size(spark):
    products_df = spark.read.parquet(f"{data_dir('sf0.01')}/products.parquet")
    assert_same_rows(
        suggest_categories(products_df, block_size=4), suggest_categories(products_df)
    )


def test_single_fold_falls_back_to_category_of_another_product(spark, tmp_path):
    source_dir = write_tables(tmp_path, {PRODUCTS: [("p1", "toys"), ("p2", "garden")]})
    predictions_df = suggest_categories(
        spark.read.parquet(f"{source_dir}/products.parquet"), folds=1
    )
    assert_same_rows(
        predictions_df, [("p1", "toys", "garden", 0.0), ("p2", "garden", "toys", 0.0)]
    )


def test_single_labelled_product_gets_zero_confidence_prediction(spark, tmp_path):
    source_dir = write_tables(tmp_path, {PRODUCTS: [("p1", "toys")]})
    assert_same_rows(
        product_category_prediction(spark, source_dir), [("p1", "toys", "toys", 0.0)]
    )


def test_recommendations_beat_popularity_baseline(spark, tmp_path):
    source_dir = data_dir("sf0.1")
    history, holdout = split_purchases_at_cutoff(source_dir)
    recommended_rows = buyer_product_recommendations(
        spark, source_dir, str(tmp_path)
    ).collect()
    hits = sum(product in holdout[buyer] for buyer, _, product in recommended_rows)

    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[buyer].intersection(
                islice((p for p in popular_products if p not in purchased), 10)
            )
        )
        for buyer, purchased in history.items()
    )
    assert hits > baseline_hits
    assert tuple(read_metrics(spark, tmp_path)) == (hits, baseline_hits)


def test_recommends_ten_unpurchased_products_per_buyer_when_available(spark, any_dir):
    history, _ = split_purchases_at_cutoff(any_dir)
    known_products = set().union(*history.values())
    ranks_by_buyer = defaultdict(dict)
    for buyer, rank, product in buyer_product_recommendations(spark, any_dir).collect():
        ranks_by_buyer[buyer][product] = rank
    assert ranks_by_buyer.keys() <= history.keys()
    for buyer, purchased in history.items():
        assert ranks_by_buyer[buyer].keys() <= known_products - purchased
        assert sorted(ranks_by_buyer[buyer].values()) == list(
            range(1, min(10, len(known_products - purchased)) + 1)
        )


def test_recommendations_are_independent_of_reseller_threshold(
    spark, messy_dir, monkeypatch
):
    expected_df = buyer_product_recommendations(spark, messy_dir)
    monkeypatch.setattr(recommendations, "_FEW_PRODUCTS", 2)
    assert_same_rows(buyer_product_recommendations(spark, messy_dir), expected_df)


def test_candidates_for_non_resellers_are_not_shuffled(spark):
    history_df = spark.range(5000).selectExpr(
        "string(id) AS customer_unique_id", "string(id % 50) AS product_id"
    )
    with data_moved(spark) as io_metrics:
        recommended_rows = recommendations.recommend_most_popular(history_df).collect()
    assert (
        len(recommended_rows) == 50_000
        and io_metrics["shuffled_rows"] < len(recommended_rows) / 2
    )


def test_segments_are_compact_and_reproducible_from_saved_model(spark, tmp_path):
    segments_df = buyer_segments(spark, data_dir("sf0.1"), str(tmp_path))
    buyers_pdf = segments_df.toPandas()
    features = np.log1p(buyers_pdf[list(FEATURE_COLUMNS)].clip(lower=0).astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    sq_distances = np.column_stack(
        [((features - c) ** 2).sum(axis=1) for _, c in centroids.iterrows()]
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= 0.42 * (features**2).to_numpy().sum()
    )
    assert_same_rows(
        assign_segments(segments_df.drop("segment"), f"{tmp_path}/model"), segments_df
    )


def test_buyers_with_identical_features_share_a_segment(spark, any_dir):
    buyers = buyer_segments(spark, any_dir).collect()
    assert len({row[1:] for row in buyers}) == len({row[1:-1] for row in buyers})
    assert {row.segment for row in buyers} <= set(range(5))


@pytest.mark.parametrize("count", [1, 3])
def test_assigns_distinct_segments_when_fewer_buyers_than_segments(
    spark, tmp_path, count
):
    ids = [str(number) for number in range(1, count + 1)]
    tables = {
        CUSTOMERS: zip(ids, ids),
        ORDERS: [
            order(buyer_id, buyer_id, bought=f"2024-0{buyer_id}-01") for buyer_id in ids
        ],
    }
    segments_df = buyer_segments(spark, write_tables(tmp_path, tables))
    assert segments_df.select("segment").distinct().count() == count


def test_forecast_beats_seasonal_naive_baseline(spark, tmp_path):
    source_dir = data_dir("sf0.1")
    forecast = category_demand_forecast(spark, source_dir, str(tmp_path)).collect()
    last_week_sql = (
        f"FROM ({DEMAND_SQL}) WHERE day BETWEEN '2024-09-24' AND '2024-09-30'"
    )
    baseline = {
        (category, day.weekday()): items
        for category, day, items in query_duckdb(source_dir, last_week_sql)
    }
    model_error = sum(abs(predicted - actual) for _, _, predicted, actual in forecast)
    baseline_error = sum(
        abs(baseline.get((category, day.weekday()), 0) - actual)
        for category, day, _, actual in forecast
    )
    assert model_error <= 0.95 * baseline_error
    assert tuple(read_metrics(spark, tmp_path)) == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_covers_four_weeks_without_future_data_leakage(
    spark, messy_dir, tmp_path
):
    forecast_df = category_demand_forecast(spark, messy_dir)
    expected_sql = f"""
        SELECT known.category, known.day, coalesce(items, 0)
        FROM (
            SELECT category, DATE '2024-10-01' + unnest(range(28))::INTEGER AS day
            FROM (SELECT DISTINCT category FROM ({DEMAND_SQL}) WHERE day < '2024-10-01')
        ) known
        LEFT JOIN ({DEMAND_SQL}) sold
            ON sold.category IS NOT DISTINCT FROM known.category AND sold.day = known.day
    """
    assert_same_rows(
        forecast_df.drop("forecast_items"), query_duckdb(messy_dir, expected_sql)
    )
    assert all(row.forecast_items >= 0 for row in forecast_df.collect())

    tables = generate_messy_tables(seed=1)
    tables[ORDERS] = [
        row for row in tables[ORDERS] if row[3] and row[3] < at("2024-10-01")
    ]
    train_only_forecast_df = category_demand_forecast(
        spark, write_tables(tmp_path, tables)
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_items"), forecast_df.drop("actual_items")
    )
