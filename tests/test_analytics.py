import numpy as np
import pytest

from martsmith.analytics import (
    buyers,
    deliveries,
    locations,
    products,
    revenue,
    reviews,
    sellers,
    sql,
)
from martsmith.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS
from tests.support import (
    assert_same_rows,
    at,
    parse_date,
    query_duckdb,
    create_source_df,
    order,
    parametrize_queries,
)


@parametrize_queries(
    (revenue.revenue_cube, sql.REVENUE_CUBE),
    (revenue.daily_revenue_trend, sql.DAILY_REVENUE_TREND),
    (revenue.category_monthly_growth, sql.CATEGORY_MONTHLY_GROWTH),
    (revenue.installment_schedule, sql.INSTALLMENT_SCHEDULE),
    (products.top_products_per_state_category, sql.TOP_PRODUCTS_PER_STATE_CATEGORY),
    (products.product_abc_classes, sql.PRODUCT_ABC_CLASSES),
    (locations.sales_with_locations, sql.SALES_WITH_LOCATIONS),
    (locations.freight_by_distance, sql.FREIGHT_BY_DISTANCE),
    (locations.geolocation_outliers, sql.GEOLOCATION_OUTLIERS),
    (deliveries.delivery_lane_percentiles, sql.DELIVERY_LANE_PERCENTILES),
    (deliveries.fulfilment_stage_durations, sql.FULFILMENT_STAGE_DURATIONS),
    (deliveries.open_order_backlog, sql.OPEN_ORDER_BACKLOG),
    (deliveries.delivery_survival_curve, sql.DELIVERY_SURVIVAL_CURVE),
    (sellers.seller_scorecard, sql.SELLER_SCORECARD),
    (sellers.seller_trailing_late_rate, sql.SELLER_TRAILING_LATE_RATE),
    (reviews.delay_vs_review_score, sql.DELAY_VS_REVIEW_SCORE),
    (reviews.category_review_average, sql.CATEGORY_REVIEW_AVERAGE),
    (reviews.product_rating_at_purchase, sql.PRODUCT_RATING_AT_PURCHASE),
    (reviews.complaint_terms_by_category, sql.COMPLAINT_TERMS_BY_CATEGORY),
    (buyers.buyer_rfm_scores, sql.BUYER_RFM_SCORES),
    (buyers.buyer_cohort_retention, sql.BUYER_COHORT_RETENTION),
    (buyers.repeat_purchase_after_delay, sql.REPEAT_PURCHASE_AFTER_DELAY),
)
def test_report_matches_reference_sql(check_everywhere, query, statement):
    check_everywhere(query, statement)


def test_adjusted_delivery_days_match_dense_ridge_regression(spark, any_dir):
    shipments = query_duckdb(
        any_dir,
        """
        SELECT DISTINCT order_id, seller_id, customer_state,
            order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days
        FROM shop_orders JOIN order_items USING (order_id) JOIN shop_customers USING (customer_id)
        WHERE seller_id IS NOT NULL AND customer_state IS NOT NULL AND days >= 0
        """,
    )
    feature_pairs = [
        (("seller", seller), ("state", state)) for _, seller, state, _ in shipments
    ]
    features = sorted({feature for pair in feature_pairs for feature in pair})
    result = sorted(sellers.delivery_time_attribution(spark, any_dir).collect())
    assert [(row.kind, row.member) for row in result] == features
    if not shipments:
        return

    design_matrix = np.array(
        [[feature in pair for feature in features] for pair in feature_pairs],
        dtype=float,
    )
    days = np.array([shipment[-1] for shipment in shipments], dtype=float)
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(len(features))
    effects = np.linalg.solve(normal_matrix, design_matrix.T @ (days - days.mean()))
    assert [row.observations for row in result] == design_matrix.sum(axis=0).tolist()
    assert [row.adjusted_days for row in result] == pytest.approx(
        days.mean() + effects, rel=1e-3
    )


def test_first_installment_includes_remainder_cents(spark):
    installments_df = revenue.compute_installments_due(
        create_source_df(spark, ORDERS, order("o1", bought="2023-12-31 23:59")),
        create_source_df(
            spark,
            PAYMENTS,
            ("o1", 1, "credit_card", 3, 1.0),
            ("o1", 2, "voucher", 2, -0.05),
        ),
    )
    assert_same_rows(
        installments_df.drop("installment_count"),
        [
            (parse_date("2023-12-01"), "credit_card", 34),
            (parse_date("2024-01-01"), "credit_card", 33),
            (parse_date("2024-02-01"), "credit_card", 33),
            (parse_date("2023-12-01"), "voucher", -3),
            (parse_date("2024-01-01"), "voucher", -2),
        ],
    )


def test_trailing_window_includes_start_and_excludes_purchase_time(spark):
    delivery_times = [
        "2024-03-01 11:59:59",
        "2024-03-01 12:00",
        "2024-03-20",
        "2024-03-31 12:00",
    ]
    prior_orders = [
        order(time, delivered=time, estimated="2024-03-10") for time in delivery_times
    ]
    orders = [order("new", bought="2024-03-31 12:00"), *prior_orders]
    items = ((row["order_id"], line, "p", "s") for row in orders for line in (1, 2))
    late_rates_df = sellers.compute_trailing_late_rate(
        create_source_df(spark, ORDERS, *orders), create_source_df(spark, ITEMS, *items)
    )
    assert_same_rows(late_rates_df, [("new", line, "s", 2, 1, 0.5) for line in (1, 2)])


def test_rating_excludes_reviews_at_or_after_purchase_time(spark):
    review_scores = [
        (2, "2024-01-01"),
        (5, "2024-01-02"),
        (1, "2024-01-03"),
        (1, "2024-01-04"),
    ]
    ratings_df = reviews.compute_ratings_at_purchase(
        create_source_df(spark, ORDERS, order("new", bought="2024-01-03")),
        create_source_df(
            spark, ITEMS, ("new", 1, "p"), ("old", 1, "p"), ("old", 2, "p")
        ),
        create_source_df(
            spark,
            REVIEWS,
            *(("r", "old", score, None, None, None, t) for score, t in review_scores)
        ),
    )
    assert_same_rows(ratings_df, [("new", 1, "p", 2, 3.5, at("2024-01-02"))])
