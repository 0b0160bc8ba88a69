"""Test streaming jobs with incremental input and recovery from mid-batch failures."""

import os
import time
import uuid
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martsmith.plans.streams import STREAMS
from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    LANDING_FILES,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from martsmith.streaming import (
    business,
    customers,
    delivery,
    order_changes,
    sales,
    sessions,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    make_change_record,
    data_moved,
    make_landed_file,
    order,
    settings,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
STATIC_TABLES = {
    ORDERS: [
        order("o1", "c1"),
        order("o1", "c1"),
        order("o2", "c2"),
        order("o3", "nobody"),
    ],
    CUSTOMERS: [("c1", "b1", "01000", "Town", "AA"), ("c2", "b2", None, None, None)],
    ITEMS: [
        ("o1", 1, "toy", "s1"),
        ("o1", 2, "toy", "s2"),
        ("o2", 1, "hoe"),
        ("o3", 1, "odd"),
    ],
    PRODUCTS: [("toy", "toys"), ("hoe", "garden"), ("odd", None)],
    PAYMENTS: [("o1", 1, "voucher", 1, 5.0)],
}


class StreamingJobHarness:
    def __init__(self, spark, folder: Path, name: str):
        self.spark, self.job = spark, STREAMS[name]
        self.inbox = folder / "inbox"
        self.out_dir = f"{folder}/out"
        self.data_dir = write_tables(folder / "data", STATIC_TABLES)

    def deliver(self, rows_by_source: Mapping, age_days: int = 0) -> None:
        """Write input files and run the job until all available data is processed."""
        for source in self.job.arriving:
            (self.inbox / source.name).mkdir(parents=True, exist_ok=True)
            if source in rows_by_source:
                file = self.inbox / source.name / f"{uuid.uuid4().hex}.parquet"
                pq.write_table(create_arrow_table(source, rows_by_source[source]), file)
                os.utime(file, (time.time() - age_days * 86_400,) * 2)
        self.job.start(
            self.spark, str(self.inbox), self.out_dir, self.data_dir
        ).awaitTermination()

    def deliver_and_crash(self, rows_by_source: Mapping) -> None:
        """Process the rows, then delete the last checkpoint commit so Spark replays the batch."""
        self.deliver(rows_by_source)
        last_commit = max(Path(self.out_dir, "checkpoint", "commits").glob("[0-9]"))
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()


@pytest.fixture
def start(spark, tmp_path):
    return lambda name: StreamingJobHarness(spark, tmp_path, name)


def test_duplicate_customer_file_is_loaded_once(spark, start):
    # Synthetic CSV exports.
    csv_text = "customer_id,customer_zip_code_prefix\nc1,01234\nc1,01234\n,9\n"
    job = start("customer_files")
    job.deliver_and_crash(
        {LANDING_FILES: [make_landed_file(1, CUSTOMERS.name, csv_text)]}
    )
    next_files = [
        (CUSTOMERS.name, csv_text),
        (CUSTOMERS.name, "customer_id\nc2"),
        (ORDERS.name, csv_text),
    ]
    job.deliver(
        {
            LANDING_FILES: [
                make_landed_file(n, *file) for n, file in enumerate(next_files, start=2)
            ]
        }
    )

    customers_df = customers.read_customers(spark, job.out_dir)
    assert_same_rows(
        customers_df.select("customer_id", "customer_zip_code_prefix"),
        [("c1", "01234"), ("c1", "01234"), ("c2", None)],
    )
    quarantine_df = spark.read.parquet(f"{job.out_dir}/quarantine")
    assert_same_rows(
        quarantine_df.select("file_name", "reason"), [("export.csv", "missing_id")]
    )


def test_sales_mart_deduplicates_orders(spark, start):
    job = start("sales_mart")
    job.deliver_and_crash({ORDERS: [order("o1", "c1")] * 2})
    job.deliver({ORDERS: [order("o1", "c1"), order("bare", None)]})
    assert_same_rows(
        sales.read_sales(spark, job.out_dir).select(
            "sales_id", "seller_id", "revenue", "state"
        ),
        [("o1", "s1", 5.0, "AA"), ("o1", "s2", 5.0, "AA"), ("bare", None, None, None)],
    )


def test_sales_mart_does_not_shuffle_unrelated_items(spark, start):
    job = start("sales_mart")
    items = [(f"o{n}", 1, "toy", "s1") for n in range(20_000)]
    write_tables(Path(job.data_dir), STATIC_TABLES | {ITEMS: items})
    with settings(spark, NO_BROADCAST_CONF), data_moved(spark) as metrics:
        job.deliver({ORDERS: [order("o1", "c1")]})
    mart_df = sales.read_sales(spark, job.out_dir)
    assert_same_rows(
        mart_df.select("sales_id", "product_category", "revenue"), [("o1", "toys", 5.0)]
    )
    assert metrics["shuffled_rows"] < len(items) / 10


def test_delivery_mart_joins_streams_regardless_of_arrival_order(spark, start):
    job = start("delivery_mart")
    table = delivery.live_delivery_table(spark, job.out_dir)

    def read_mart():
        return table.read().select(*ITEMS.key, "delivery_time_days")

    initial_changes = [
        make_change_record(n, "2024-11-01", order(f"o{n}", bought="2024-11-01"))
        for n in (1, 2, 3)
    ]
    job.deliver(
        {ORDER_UPDATES: initial_changes, ITEMS: [("o1", 1), ("o2", 1), ("o4", 1)]}
    )
    assert_same_rows(read_mart(), [("o1", 1, None), ("o2", 1, None)])

    new_changes = [
        make_change_record(
            4, "2024-11-05", order("o1", bought="2024-11-01", delivered="2024-11-05")
        ),
        make_change_record(5, "2024-11-05", {"order_id": "o2"}, kind="delete"),
        make_change_record(6, "2024-11-05", order("o4")),
    ]
    job.deliver_and_crash({ORDER_UPDATES: new_changes})
    stale_changes = [
        make_change_record(6 + n, "2024-11-02", order(f"o{n}")) for n in (1, 2)
    ]
    job.deliver(
        {
            ORDER_UPDATES: stale_changes,
            ITEMS: [("o1", 1), ("o1", 2), ("o2", 2), ("o3", 1)],
        }
    )
    assert_same_rows(
        read_mart(), [("o1", 1, 4), ("o1", 2, 4), ("o3", 1, None), ("o4", 1, None)]
    )


def test_order_update_does_not_shuffle_unrelated_items(spark, start):
    job = start("delivery_mart")
    items = [(f"o{n}", 1) for n in range(20_000)]
    with settings(spark, NO_BROADCAST_CONF):
        with data_moved(spark) as initial_metrics:
            job.deliver(
                {
                    ITEMS: items,
                    ORDER_UPDATES: [make_change_record(1, "2024-11-01", order("o1"))],
                }
            )
        with data_moved(spark) as update_metrics:
            job.deliver(
                {ORDER_UPDATES: [make_change_record(2, "2024-11-02", order("o2"))]}
            )
    mart_df = delivery.live_delivery_table(spark, job.out_dir).read()
    assert_same_rows(mart_df.select(*ITEMS.key), [("o1", 1), ("o2", 1)])
    # Each new item is shuffled once for deduplication and adds one word to a Bloom filter bitset.
    assert initial_metrics["shuffled_rows"] < 2.1 * len(items)
    assert update_metrics["shuffled_rows"] < len(items) / 10


def test_top_payment_type_updates_across_batches(spark, start):
    job = start("statewise_payments")
    table = business.top_payments_table(spark, job.out_dir)
    first_batch = [
        ("o1", 1, "voucher"),
        ("o1", 2, "credit_card"),
        ("o2", 1, None),
        ("o3", 1, "wallet"),
    ]
    job.deliver_and_crash({PAYMENTS: first_batch})
    assert_same_rows(table.read(), [("AA", "voucher", 1, 2), (None, None, 1, 1)])
    job.deliver({PAYMENTS: [("o1", 1, "voucher"), ("o1", 3, "credit_card")]})
    assert_same_rows(table.read(), [("AA", "credit_card", 2, 3), (None, None, 1, 1)])


def test_counts_each_review_row_once_per_item(spark, start):
    job = start("category_reviews")
    job.deliver({REVIEWS: [("r1", "o1", 5), ("r2", "o2", None)]})
    job.deliver_and_crash({REVIEWS: [("r1", "o1", 5), ("r3", None, 1)]})
    job.deliver({REVIEWS: [("r4", "o3", 9)]})
    table = business.category_reviews_table(spark, job.out_dir)
    assert_same_rows(table.read(), [("toys", 4), ("garden", 0), (None, 1)])


def test_file_with_old_modification_time_is_not_skipped(spark, start):
    job = start("category_reviews")
    for age_days in (0, 30, 4000):
        job.deliver({REVIEWS: [(f"r{age_days}", "o2", 5)]}, age_days)
    table = business.category_reviews_table(spark, job.out_dir)
    assert_same_rows(table.read(), [("toys", 0), ("garden", 3), (None, 0)])


def test_late_change_updates_its_event_time_window(spark, start):
    job = start("hourly_order_changes")
    on_time_change = make_change_record(
        1, "2024-03-10 02:30", order("o1"), received="2024-03-10 03:30"
    )
    job.deliver_and_crash({ORDER_UPDATES: [on_time_change]})
    late_change = make_change_record(
        2, "2024-03-10 02:59", order("o2"), received="2024-09-01"
    )
    job.deliver({ORDER_UPDATES: [on_time_change, late_change]})
    table = order_changes.hourly_changes_table(spark, job.out_dir)
    assert_same_rows(
        table.read(), [(at("2024-03-10 02:00"), None, 2, 1, at("2024-09-01"))]
    )


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, start):
    job = start("checkout_sessions")
    original_conf = spark.conf.getAll
    job.deliver({ORDERS: [order("o1", bought="2024-01-01")]})
    assert "RocksDB" in Path(job.out_dir, "checkpoint", "offsets", "0").read_text()
    assert spark.conf.getAll == original_conf


def test_alerts_are_raised_resolved_and_retracted(spark, start):
    job = start("unshipped_alerts")
    table = order_changes.alerts_table(spark, job.out_dir)
    order_ids = ["silent", "slow", "timely"]
    approvals = [
        make_change_record(n, "2024-11-01", order(order_id, status="approved"))
        for n, order_id in enumerate(order_ids)
    ]
    job.deliver(
        {
            ORDER_UPDATES: [
                *approvals,
                make_change_record(3, "2024-11-04", order("other")),
            ]
        }
    )
    assert table.read().isEmpty()

    job.deliver_and_crash(
        {ORDER_UPDATES: [make_change_record(4, "2024-11-04 00:00:01", order("other"))]}
    )
    assert_same_rows(table.read().select("order_id"), zip(order_ids))

    shipments = [
        make_change_record(5, "2024-11-04", order("timely", status="shipped")),
        make_change_record(6, "2024-11-09", order("slow", status="shipped")),
    ]
    job.deliver({ORDER_UPDATES: shipments})
    assert_same_rows(
        table.read().select("order_id", "resolved_at"),
        [("silent", None), ("slow", at("2024-11-09"))],
    )


def test_late_order_merges_two_sessions(spark, start):
    job = start("checkout_sessions")
    table = sessions.sessions_table(spark, job.out_dir)

    def make_order_batch(*purchase_times):
        return {
            ORDERS: [
                order(purchase_time, bought=f"2024-03-10 {purchase_time}")
                for purchase_time in purchase_times
            ]
        }

    job.deliver_and_crash(make_order_batch("01:45", "02:45", "03:15:01"))
    assert table.read().count() == 3
    job.deliver(make_order_batch("02:15", "02:45"))
    assert_same_rows(
        table.read(),
        [
            ("c1", at("2024-03-10 01:45"), at("2024-03-10 02:45"), 3),
            ("c1", at("2024-03-10 03:15:01"), at("2024-03-10 03:15:01"), 1),
        ],
    )
