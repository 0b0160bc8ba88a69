from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from martsmith.incremental import (
    delivery,
    history,
    impact,
    orders,
    payments,
    products,
    sales,
    sql,
)
from martsmith.incremental.feed import monthly_batches
from martsmith.marts.sales import SALES_SOURCES, sales_mart
from martsmith.sinks.targets import FolderTarget
from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    LANDING_FILES,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from martsmith.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_change_record,
    data_moved,
    parse_date,
    create_source_df,
    order,
    parametrize_queries,
    settings,
    write_tables,
)


def shuffled_batches(updates):
    """Split updates into out-of-order batches and replay one of them."""
    return [
        updates.filter(col("update_id") % 3 == remainder) for remainder in (2, 0, 1, 0)
    ]


@parametrize_queries(
    (orders.orders_upsert, sql.ORDERS_UPSERT),
    (delivery.delivery_mart_incremental, sql.DELIVERY_MART_INCREMENTAL),
    (products.products_upsert_from_files, sql.PRODUCTS_UPSERT_FROM_FILES),
    (sales.sales_mart_month_refresh, sql.SALES_MART_MONTH_REFRESH),
    (payments.payment_usage_incremental, sql.PAYMENT_USAGE_INCREMENTAL),
    (history.order_status_history, sql.ORDER_STATUS_HISTORY),
    (history.order_status_transitions, sql.ORDER_STATUS_TRANSITIONS),
    (impact.order_change_impact, sql.ORDER_CHANGE_IMPACT),
)
def test_incremental_result_matches_full_rebuild(check_everywhere, query, statement):
    check_everywhere(query, statement)


def test_only_newer_change_restores_deleted_order(spark, tmp_path):
    updates_df = create_source_df(
        spark,
        ORDER_UPDATES,
        make_change_record(1, "2024-11-20", {"order_id": "gone"}, kind="delete"),
        make_change_record(2, "2024-11-20", {"order_id": "back"}, kind="delete"),
        make_change_record(3, "2024-11-20", {"order_id": "unknown"}, kind="delete"),
        make_change_record(4, "2024-11-19", order("gone"), received="2025-01-05"),
        make_change_record(
            5, "2024-11-20", order("back", customer_id=None), received="2025-01-05"
        ),
    )
    orders_df = create_source_df(
        spark, ORDERS, order("gone"), order("back"), order("calm"), order("calm")
    )
    current_df = orders.upsert_orders(orders_df, updates_df, str(tmp_path))
    assert_same_rows(
        current_df.select("order_id", "customer_id", "last_update_id"),
        [("back", None, 5), ("calm", "c1", None)],
    )


def test_order_upsert_resumes_from_previous_run(spark, messy_dir, tmp_path):
    orders_df, updates_df = read_tables(spark, messy_dir, ORDERS, ORDER_UPDATES)
    orders.upsert_orders(
        orders_df, updates_df.filter("received_at < '2024-02-20'"), str(tmp_path)
    )
    resumed_df = orders.upsert_orders(orders_df, updates_df, str(tmp_path))
    assert_matches_sql(resumed_df, sql.ORDERS_UPSERT, messy_dir)


def test_order_upsert_handles_out_of_order_batches(spark, messy_dir, tmp_path):
    orders_df, updates_df = read_tables(spark, messy_dir, ORDERS, ORDER_UPDATES)
    batches = list(monthly_batches(updates_df))
    assert len(batches) > 2
    for batch_df in reversed(batches):
        current_df = orders.upsert_orders(orders_df, batch_df, str(tmp_path))
    assert_matches_sql(current_df, sql.ORDERS_UPSERT, messy_dir)


@pytest.mark.parametrize("batches_of", [shuffled_batches, monthly_batches])
def test_delivery_mart_is_independent_of_batching(
    spark, messy_dir, tmp_path, batches_of
):
    orders_df, items_df, updates_df = read_tables(
        spark, messy_dir, ORDERS, ITEMS, ORDER_UPDATES
    )
    if batches_of is shuffled_batches:
        updates_df = updates_df.withColumn(
            "received_at", lit("2025-01-01").cast("timestamp_ntz")
        )
    for batch_df in reversed(list(batches_of(updates_df))):
        mart_df = delivery.update_delivery_mart(
            orders_df, items_df, batch_df, str(tmp_path)
        )
    assert_matches_sql(mart_df, sql.DELIVERY_MART_INCREMENTAL, messy_dir)


def test_delivery_mart_update_and_read_do_not_shuffle_unchanged_orders(spark, tmp_path):
    order_ids = [f"o{n}" for n in range(20_000)]
    tables = {
        ORDERS: map(order, order_ids),
        ITEMS: [(order_id, 1) for order_id in order_ids],
        ORDER_UPDATES: [
            make_change_record(1, "2024-11-01", {"order_id": "o0"}, kind="delete"),
            make_change_record(2, "2024-11-01", order("o1", "c2")),
        ],
    }
    folder = write_tables(tmp_path / "shop", tables)
    out_dir = f"{tmp_path}/out"
    orders_df, items_df, updates_df = read_tables(
        spark, folder, ORDERS, ITEMS, ORDER_UPDATES
    )
    delivery.update_delivery_mart(orders_df, items_df, updates_df.limit(0), out_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with data_moved(spark) as metrics:
            mart_df = delivery.update_delivery_mart(
                orders_df, items_df, updates_df, out_dir
            )
            rows = mart_df.select("order_id", "customer_id").collect()
    assert_same_rows(
        rows, [("o1", "c2"), *((order_id, "c1") for order_id in order_ids[2:])]
    )
    assert metrics["shuffled_rows"] < len(order_ids) / 10


def test_payment_counts_are_correct_after_replay_and_crash(spark, messy_dir, tmp_path):
    updates_df, *base_dfs = read_tables(
        spark, messy_dir, ORDER_UPDATES, CUSTOMERS, ORDERS, PAYMENTS
    )
    usage = payments.PaymentUsage(*base_dfs, str(tmp_path))
    target = FolderTarget(str(tmp_path))
    batches = shuffled_batches(updates_df)
    usage.apply(batches[1], target)
    # Simulate a crash after updating the counts but before recording the batch as applied.
    next((tmp_path / "applied").glob("*/_SUCCESS")).unlink()
    for batch_df in batches:
        usage.apply(batch_df, target)
    assert_matches_sql(usage.report(), sql.PAYMENT_USAGE_INCREMENTAL, messy_dir)
    top_types_df = (
        usage.report().filter("is_top").select("customer_state", "payment_type")
    )
    assert_same_rows(target.read(spark, "statewisepayment"), top_types_df)


def test_product_upsert_is_independent_of_file_order(spark, messy_dir, tmp_path):
    products_df, files_df = read_tables(spark, messy_dir, PRODUCTS, LANDING_FILES)
    for predicate in ("file_id % 2 = 1", "file_id % 2 = 0", "file_id % 2 = 1"):
        merged_df = products.upsert_products(
            products_df, files_df.filter(predicate), str(tmp_path)
        )
    assert_matches_sql(merged_df, sql.PRODUCTS_UPSERT_FROM_FILES, messy_dir)


def test_refresh_overwrites_or_clears_only_affected_month_partitions(spark, tmp_path):
    tables = {
        ORDERS: [
            order("calm", bought="2024-01-10"),
            order("moved", bought="2024-02-10"),
            order("undated"),
        ],
        ORDER_UPDATES: [
            make_change_record(1, "2024-11-01", order("moved", bought="2024-03-10")),
            make_change_record(2, "2024-11-01", {"order_id": "undated"}, kind="delete"),
            make_change_record(3, "2024-11-02", order("moved", bought="2024-04-10")),
        ],
    }
    folder = write_tables(tmp_path / "shop", tables)
    path = f"{tmp_path}/sales"
    updates_df, *source_dfs = read_tables(spark, folder, ORDER_UPDATES, *SALES_SOURCES)
    sales.write_sales_months(sales_mart(*source_dfs), path)
    unaffected_files = set(Path(path, "sales_month=2024-01-01").iterdir())

    for last_update_id, month in [(2, "2024-03-01"), (3, "2024-04-01")]:
        sales.refresh_sales_months(
            path, updates_df.filter(col("update_id") <= last_update_id), *source_dfs
        )
        assert_same_rows(
            sales.read_sales_months(spark, path).select("sales_id", "sales_month"),
            [("calm", parse_date("2024-01-01")), ("moved", parse_date(month))],
        )
    assert set(Path(path, "sales_month=2024-01-01").iterdir()) == unaffected_files


def test_status_history_handles_skewed_order_updates(spark, tmp_path):
    statuses = [
        "created",
        "created",
        None,
        "approved",
        "approved",
        "approved",
        "created",
    ]
    updates = [
        make_change_record(
            n,
            f"2024-11-{1 + n % 28:02d}",
            order(f"o{min(n, 9)}", status=statuses[n // 3 % 7]),
        )
        for n in range(1500)
    ]
    folder = write_tables(tmp_path, {ORDER_UPDATES: updates})
    history_df = history.order_status_history(spark, folder)
    assert_matches_sql(history_df, sql.ORDER_STATUS_HISTORY, folder)
