import pytest
from pyspark.errors import DateTimeException

from martsmith.marts import business, delivery, orders, sales, sql
from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from tests.support import (
    assert_same_rows,
    parse_date,
    create_source_df,
    order,
    parametrize_queries,
)


@parametrize_queries(
    (business.statewise_total, sql.STATEWISE_TOTAL),
    (business.statewise_payments, sql.STATEWISE_PAYMENTS),
    (business.payment_usage, sql.PAYMENT_USAGE),
    (business.category_reviews, sql.CATEGORY_REVIEWS),
    (delivery.delivery_join, sql.DELIVERY_JOIN),
    (delivery.delivery_select, sql.DELIVERY_SELECT),
    (delivery.delivery_dates, sql.DELIVERY_DATES),
    (delivery.delivery_metrics, sql.DELIVERY_METRICS),
    (delivery.delivery_table, sql.DELIVERY_TABLE),
    (sales.sales_join, sql.SALES_JOIN),
    (sales.sales_category, sql.SALES_CATEGORY),
    (sales.sales_item_detail, sql.SALES_ITEM_DETAIL),
    (sales.sales_revenue_stage, sql.SALES_TABLE),
    (sales.sales_table, sql.SALES_TABLE),
    (orders.order_summary, sql.ORDER_SUMMARY),
    (orders.sales_allocated_revenue, sql.SALES_ALLOCATED_REVENUE),
)
def test_mart_matches_reference_sql(check_everywhere, query, statement):
    check_everywhere(query, statement)


def test_customers_per_state_sorts_by_state_nulls_first(spark):
    customer_rows = [
        ("c1", "NY"),
        ("c2", "CA"),
        ("c2", "CA"),
        ("c3", None),
        ("c4", "ca"),
        (None, "NY"),
    ]
    customers_df = spark.createDataFrame(
        customer_rows, "customer_id string, customer_state string"
    )
    state_counts = [
        tuple(row) for row in business.customers_per_state(customers_df).collect()
    ]
    assert state_counts == [(None, 1), ("CA", 2), ("NY", 1), ("ca", 1)]


@pytest.mark.parametrize(
    ("types", "winner"),
    [
        (["credit_card", "debit_card"], "debit_card"),
        (["debit_card", "credit_card"], "debit_card"),
        (["voucher", "credit_card", "credit_card"], "credit_card"),
        ([None, "bank_slip"], "bank_slip"),
        ([None, None, "bank_slip"], None),
    ],
)
def test_top_payment_types_counts_all_payment_rows_and_breaks_ties_by_name(
    spark, types, winner
):
    top_types_df = business.top_payment_types(
        create_source_df(
            spark, CUSTOMERS, {"customer_id": "c1", "customer_state": "CA"}
        ),
        create_source_df(spark, ORDERS, ("o1", "c1")),
        create_source_df(
            spark,
            PAYMENTS,
            *(("o1", seq, payment_type) for seq, payment_type in enumerate(types)),
        ),
    )
    assert_same_rows(top_types_df, [("CA", winner)])


def test_top_payment_types_sorts_by_state_nulls_first(spark):
    states = ["NY", None, "ca", "CA"]
    top_types_df = business.top_payment_types(
        create_source_df(
            spark,
            CUSTOMERS,
            *({"customer_id": f"c{s}", "customer_state": s} for s in states),
        ),
        create_source_df(
            spark, ORDERS, *((f"o{state}", f"c{state}") for state in states)
        ),
        create_source_df(
            spark, PAYMENTS, *((f"o{state}", 1, "voucher") for state in states)
        ),
    )
    assert [row.customer_state for row in top_types_df.collect()] == [
        None,
        "CA",
        "NY",
        "ca",
    ]


@pytest.mark.parametrize("dropped", [[], ["price", "unit_sold"]])
def test_revenue_stage_requires_only_sales_id_and_customer_id(spark, dropped):
    schema = (
        "sales_id string, customer_id string, note string, price double, unit_sold int"
    )
    items_df = spark.createDataFrame(
        [("o1", "c1", "a", 9.0, 1), (None, None, "b", 9.0, 1)], schema
    )
    revenue_df = sales.join_payments_and_customers(
        items_df.drop(*dropped),
        create_source_df(
            spark,
            PAYMENTS,
            ("o1", 1, "voucher", 1, 4.0),
            ("o1", 2, "wallet", 1, 5.5),
            (None,),
        ),
        create_source_df(
            spark,
            CUSTOMERS,
            ("c1", "b1", "01000", " Natal", "RN"),
            (None, "b2", None, "Rio"),
        ),
    )
    assert revenue_df.columns == [
        "customer_id",
        "sales_id",
        "note",
        "revenue",
        "city",
        "state",
    ]
    matched_rows = [
        ("c1", "o1", "a", revenue, " Natal", "RN") for revenue in (4.0, 5.5)
    ]
    assert_same_rows(revenue_df, [*matched_rows, (None, None, "b", None, None, None)])


def test_reviews_per_category_counts_once_per_item_and_sorts_descending(spark):
    item_rows = [
        ("o1", 1, "toy"),
        ("o1", 2, "toy"),
        ("o2", 1, "hoe"),
        ("o1", 3, "unlisted"),
    ]
    review_counts_df = business.reviews_per_category(
        create_source_df(spark, ITEMS, *item_rows),
        create_source_df(
            spark, PRODUCTS, ("toy", "toys"), ("hoe", "garden"), ("unsold", "books")
        ),
        create_source_df(
            spark, REVIEWS, ("r1", "o1", 5), ("r2", "o1", 9), ("r3", "o2", None)
        ),
    )
    assert [tuple(row) for row in review_counts_df.collect()] == [
        ("toys", 4),
        ("garden", 0),
    ]


def test_delivery_metrics_use_calendar_days(spark):
    orders_df = create_source_df(
        spark,
        ORDERS,
        order(
            "late", bought="2023-01-01", delivered="2023-01-05", estimated="2023-01-03"
        ),
        order("night", bought="2023-01-01 23:50", delivered="2023-01-02 00:10"),
        order("open", bought="2023-01-01", estimated="2023-01-09"),
        order("without items", bought="2023-01-01", delivered="2023-01-02"),
    )
    items_df = create_source_df(
        spark, ITEMS, ("late", 1), ("night", 1), ("open", 1), ("without order", 1)
    )
    mart_df = delivery.delivery_mart(orders_df, items_df).select(
        "order_id", *delivery.METRIC_START_COLUMNS
    )
    assert_same_rows(
        mart_df, [("late", 4, 2), ("night", 1, None), ("open", None, None)]
    )


def test_milestone_strings_must_match_date_format(spark):
    def compute_metrics(purchase_date: str) -> tuple:
        row = (purchase_date, "2023-01-05", "2023-01-07")
        df = spark.createDataFrame([row], list(delivery.MILESTONES.values()))
        return tuple(
            delivery.with_delivery_days(delivery.cast_milestones_to_dates(df)).first()
        )[3:]

    assert compute_metrics("2023-01-01") == (4, -2)
    with pytest.raises(DateTimeException):
        compute_metrics("2023-01-01 10:00:00")


def test_sale_date_is_parsed_from_timestamp_string(spark):
    df = spark.createDataFrame(
        [("o1", "2023-01-01 23:59:00")], ["sales_id", sales.PURCHASED]
    )
    assert_same_rows(sales.with_sale_date(df), [("o1", parse_date("2023-01-01"))])


def test_sales_mart_fans_out_payments_per_item_and_keeps_unmatched_orders(spark):
    mart_df = sales.sales_mart(
        create_source_df(
            spark,
            ORDERS,
            order("o1", "c1", bought="2023-01-01 12:00"),
            order("bare", None),
        ),
        create_source_df(
            spark, ITEMS, ("o1", 1, "toy", "s1"), ("o1", 2, "unlisted", "s2")
        ),
        create_source_df(spark, PRODUCTS, ("toy", "toys")),
        create_source_df(
            spark, PAYMENTS, ("o1", 1, "voucher", 1, 10.0), ("o1", 2, "voucher", 1, 2.5)
        ),
        create_source_df(spark, CUSTOMERS, ("c1", "b1", "01234", "Town", "CA")),
    )
    sale_date = parse_date("2023-01-01")
    assert mart_df.schema.simpleString() == sales.SALES_SCHEMA.simpleString()
    assert_same_rows(
        mart_df,
        [
            ("c1", "o1", "s1", "toys", sale_date, 10.0, "Town", "CA"),
            ("c1", "o1", "s1", "toys", sale_date, 2.5, "Town", "CA"),
            ("c1", "o1", "s2", None, sale_date, 10.0, "Town", "CA"),
            ("c1", "o1", "s2", None, sale_date, 2.5, "Town", "CA"),
            (None, "bare", None, None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("prices", "paid", "shares"),
    [
        ([1.0, 1.0, 1.0], 1.0, [34, 33, 33]),
        ([1.0, 1.0, 1.0], -1.0, [-33, -33, -34]),
        ([0.0, None, -4.0], 0.05, [2, 2, 1]),
        ([1.0, 0.0, 2.0], 0.1, [3, 0, 7]),
        ([9e10, 9e10], 9e10 + 0.01, [4_500_000_000_001, 4_500_000_000_000]),
    ],
)
def test_allocated_revenue_sums_exactly_to_payment_total(spark, prices, paid, shares):
    item_rows = (
        ("o1", item_id, "p", "s", None, price) for item_id, price in enumerate(prices)
    )
    allocated_df = orders.allocate_revenue(
        create_source_df(spark, ITEMS, *item_rows),
        create_source_df(spark, PAYMENTS, ("o1", 1, "voucher", 1, paid)),
    )
    assert_same_rows(
        allocated_df.select("order_item_id", "revenue_cents"), enumerate(shares)
    )
