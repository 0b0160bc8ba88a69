"""Test reports on a small sample dataset against manually calculated results."""

import pytest

from martsmith.plans.reports import REPORTS
from martsmith.sources import schemas
from tests.support import (
    assert_same_rows,
    make_change_record,
    parse_date,
    order,
    write_tables,
)

LATE_ORDER = order(
    "late", "c1", "2024-01-01", delivered="2024-01-04", estimated="2024-01-02"
)
ON_TIME_ORDER = order(
    "prompt", "c2", "2024-01-02", delivered="2024-01-03", estimated="2024-01-09"
)
SHOP_TABLES = {
    schemas.ORDERS: [
        *[LATE_ORDER | {"order_delivered_carrier_date": "2024-01-03"}] * 2,
        ON_TIME_ORDER,
        order("open", "c1", "2024-01-03"),
        order("canceled", "c3", "2024-01-05", status="canceled"),
    ],
    schemas.CUSTOMERS: [
        ("c1", "twice", "01000", "Natal", "RN"),
        ("c2", "once", "03000", "Natal", "RN"),
        ("c3", "newest", None, None, None),
    ],
    schemas.ITEMS: [
        *[("late", 1, "toy", "s1", "2024-01-02", 10.0, 1.0)] * 2,
        ("late", 2, "hoe", "s1", "2024-01-03", 20.0, 2.0),
        ("prompt", 1, "toy", "s1", None, 5.5, None),
        ("canceled", 1, "toy", "s2", None, None, 0.25),
    ],
    schemas.PRODUCTS: [
        ("toy", "toys"),
        ("top", "toys"),
        ("kite", "Toys "),
        ("hoe", "garden"),
    ],
    schemas.PAYMENTS: [
        ("late", 1, "voucher", 1, 3.0),
        ("late", 2, "credit_card", 1, 30.0),
        ("prompt", 1, None, 1, 5.5),
    ],
    # The first two reviews are exact duplicates. The third differs only in its comment, so is kept.
    schemas.REVIEWS: [
        *[("r1", "late", 1, None, "slow")] * 2,
        ("r1", "late", 1, "slow", None),
        ("r2", "late", 4),
        ("r3", "prompt", 9),
    ],
    schemas.SELLERS: [("s1", "01000"), ("s2", None)],
    schemas.GEOLOCATION: [
        *(("01000", 0.0, longitude) for longitude in (-0.1, 0.0, 2.0)),
        ("03000", 0.0, 3.0),
    ],
    schemas.ORDER_UPDATES: [
        make_change_record(
            1, "2024-11-01 00:00", ON_TIME_ORDER | {"order_status": "approved"}
        ),
        make_change_record(
            2, "2024-11-01 06:00", ON_TIME_ORDER | {"order_status": "shipped"}
        ),
        make_change_record(
            3, "2024-11-01 00:00", order("late", "c2", status="approved")
        ),
        make_change_record(
            4, "2024-11-01 01:30", order("late", "c2", status="canceled")
        ),
    ],
    schemas.LANDING_FILES: [
        (1, "products", "a.csv", "2025-01-01", "product_id"),
        (2, "products", "a.csv", "2025-01-03", "product_id"),
        (3, "products", "b.csv", "2025-01-03", ""),
    ],
}
JANUARY = parse_date("2024-01-01")
EXPECTED = {
    "order_summary": [
        (
            "late",
            "RN",
            JANUARY,
            2,
            1,
            3000,
            300,
            3300,
            ["credit_card", "voucher"],
            2.0,
            3,
        ),
        ("prompt", "RN", parse_date("2024-01-02"), 1, 1, 550, 0, 550, [], None, 1),
        ("open", "RN", parse_date("2024-01-03"), 0, 0, 0, 0, 0, [], None, None),
        ("canceled", None, parse_date("2024-01-05"), 1, 1, 0, 25, 0, [], None, None),
    ],
    "seller_scorecard": [
        ("s1", 3, 3550, 1, 2, 0.5, 2.0),
        ("s2", 1, 0, 0, 1, None, None),
    ],
    "latest_review_per_order": [
        ("late", "r2", 4, None, 3),
        ("prompt", "r3", 9, None, 1),
    ],
    "open_order_backlog": [
        ("RN", JANUARY, 1, 0),
        ("RN", parse_date("2024-01-02"), 2, 0),
        ("RN", parse_date("2024-01-03"), 2, 1),
    ],
    "delivery_survival_curve": [("RN", 1, 3, 1, 2 / 3), ("RN", 3, 1, 1, 0.0)],
    "buyer_rfm_scores": [
        ("twice", 2, 2, 3300, 2, 4, 4),
        ("once", 3, 1, 550, 1, 1, 2),
        ("newest", 0, 1, 0, 4, 1, 1),
    ],
    "category_name_cleanup": [
        ("toy", "toys", "toys"),
        ("top", "toys", "toys"),
        ("kite", "Toys ", "toys"),
        ("hoe", "garden", "garden"),
    ],
    "freight_by_distance": [
        (0, 2, 3000, 300, 0.1),
        (250, 1, 550, 0, 0.0),
        (None, 1, 0, 25, None),
    ],
    "landing_file_arrivals": [
        ("products", parse_date("2025-01-01"), 1, 0, 0, 10),
        ("products", parse_date("2025-01-02"), 0, 0, 0, 0),
        ("products", parse_date("2025-01-03"), 2, 1, 1, 10),
    ],
    "order_status_transitions": [
        ("approved", "shipped", 1, 6.0, 0.5),
        ("approved", "canceled", 1, 1.5, 0.5),
    ],
    # The update replaces the late order's two rows with one. It has three item rows and two payments.
    "order_change_impact": [("delivery", 3, 6, 1), ("sales", 6, 12, 1)],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)
    return lambda name: REPORTS[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(report, name):
    assert_same_rows(report(name), EXPECTED[name])


def test_revenue_cube_counts_distinct_orders_and_separates_subtotals_from_nulls(report):
    assert_same_rows(
        report("revenue_cube").filter("rolled_up IN (0, 5, 7)"),
        [
            (0, JANUARY, "RN", "toys", 2, 2, 1550, 100),
            (0, JANUARY, "RN", "garden", 1, 1, 2000, 200),
            (0, JANUARY, None, "toys", 1, 1, 0, 25),
            (5, None, "RN", None, 3, 2, 3550, 300),
            (5, None, None, None, 1, 1, 0, 25),
            (7, None, None, None, 4, 3, 3550, 325),
        ],
    )


def test_point_offset_two_degrees_along_equator_is_outlier(report):
    ((*point, distance_km),) = report("geolocation_outliers").collect()
    assert point == ["01000", 0.0, 2.0] and distance_km == pytest.approx(222.4, abs=0.1)
