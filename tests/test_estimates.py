import numpy as np

from martsmith.analytics import estimates
from martsmith.sources.schemas import CUSTOMERS, ITEMS, ORDERS
from tests.support import assert_same_rows, data_dir, query_duckdb, order, write_tables

BUYER_ORDERS_SQL = """
SELECT order_id, customer_unique_id AS buyer, customer_state AS state,
    order_purchase_timestamp::DATE AS day, date_trunc('month', day)::DATE AS month
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE buyer IS NOT NULL AND day IS NOT NULL
"""


def assert_close_counts(result_df, exact_rows):
    estimated = {tuple(row[:-1]): row[-1] for row in result_df.collect()}
    exact = {row[:-1]: row[-1] for row in exact_rows}
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error > max(2, 0.05 * count) for error, count in errors) <= 0.01 * len(
        errors
    )


def fetch_exact_buyer_counts(folder):
    return query_duckdb(
        folder,
        f"""
        SELECT ['state_month', 'state', 'month', 'all'][grouping(state, month) + 1], state, month,
            count(DISTINCT buyer)
        FROM ({BUYER_ORDERS_SQL}) GROUP BY CUBE (state, month)
        """,
    )


def assert_finds_best_sellers(result_df, folder):
    reported = {(row.kind, row.member): row for row in result_df.collect()}
    for kind in ("product", "seller"):
        exact_counts = query_duckdb(
            folder,
            f"SELECT {kind}_id AS id, count(*) FROM order_items WHERE id IS NOT NULL GROUP BY id",
        )
        total = sum(count for _, count in exact_counts)
        for member_id, count in exact_counts:
            if row := reported.pop((kind, member_id), None):
                assert count >= 0.004 * total and row.total_rows == total
                assert abs(row.estimated_rows - count) <= 0.001 * total
            else:
                assert count < 0.005 * total
    assert not reported


def test_approx_distinct_buyers_are_within_tolerance(spark, any_dir):
    assert_close_counts(
        estimates.approx_distinct_buyers(spark, any_dir),
        fetch_exact_buyer_counts(any_dir),
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, tmp_path):
    ids = [str(n) for n in range(60_000)]
    tables = {
        CUSTOMERS: [(buyer_id, buyer_id, None, None, "AA") for buyer_id in ids],
        ORDERS: [order(buyer_id, buyer_id, bought="2024-01-05") for buyer_id in ids],
    }
    folder = write_tables(tmp_path / "shop", tables)
    estimates_df = estimates.approx_distinct_buyers(spark, folder, str(tmp_path))
    assert_close_counts(estimates_df, fetch_exact_buyer_counts(folder))
    (sketch_row,) = spark.read.parquet(f"{tmp_path}/buyer_summaries").collect()
    assert len(sketch_row.summary) < 10_000


def test_rollup_of_stored_sketches_reproduces_all_levels(spark, tmp_path):
    estimates_df = estimates.approx_distinct_buyers(
        spark, data_dir("sf0.001"), str(tmp_path)
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/buyer_summaries")
    assert_same_rows(
        estimates.roll_up_buyers(sketches_df.union(sketches_df)), estimates_df
    )


def test_approx_rolling_buyers_are_within_tolerance(spark, any_dir):
    exact_rows = query_duckdb(
        any_dir,
        f"""
        WITH bought AS (
            SELECT product_category_name AS category, buyer, day, max(day) OVER () AS today
            FROM ({BUYER_ORDERS_SQL}) JOIN order_items USING (order_id) JOIN products USING (product_id)
        )
        SELECT category, day + age::INTEGER AS window_end, count(DISTINCT buyer)
        FROM (SELECT *, unnest(range(30)) AS age FROM bought) WHERE window_end <= today GROUP BY ALL
        """,
    )
    assert_close_counts(
        estimates.approx_rolling_category_buyers(spark, any_dir), exact_rows
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, any_dir):
    exact_rows = query_duckdb(
        any_dir,
        """
        SELECT seller_id, list(hours) FROM (
            SELECT DISTINCT order_id, order_item_id, seller_id,
                epoch(order_delivered_customer_date - order_purchase_timestamp) / 3600 AS hours
            FROM shop_orders JOIN order_items USING (order_id)
        ) WHERE seller_id IS NOT NULL AND hours >= 0 GROUP BY seller_id
        """,
    )
    rows = sorted(estimates.approx_delivery_quantiles(spark, any_dir).collect())
    for row, (seller_id, hours) in zip(rows, sorted(exact_rows), strict=True):
        assert (row.seller_id, row.item_count) == (seller_id, len(hours))
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            deltas = np.array(hours) - value
            assert np.abs(deltas).min() < 1e-9
            assert np.mean(deltas < 1e-9) >= quantile - 0.01
            assert np.mean(deltas < -1e-9) <= quantile + 0.01


def test_best_sellers_are_within_error_bounds(spark, any_dir):
    assert_finds_best_sellers(estimates.approx_best_sellers(spark, any_dir), any_dir)


def test_best_sellers_are_within_error_bounds_beyond_sketch_capacity(spark, tmp_path):
    ids = ["just in"] * 500 + [f"rare {n}" for n in range(69_101)]
    ids += ["just out"] * 399 + ["hit"] * 30_000
    folder = write_tables(
        tmp_path, {ITEMS: [("o", n, key, key) for n, key in enumerate(ids)]}
    )
    assert_finds_best_sellers(estimates.approx_best_sellers(spark, folder), folder)
