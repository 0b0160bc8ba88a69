"""Check the query plan properties required to scale on a cluster."""

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from martsmith.analytics.products import top_products_per_state_category
from martsmith.analytics.revenue import installment_schedule
from martsmith.marts import sql
from martsmith.marts.business import category_reviews
from martsmith.marts.delivery import delivery_table
from martsmith.marts.orders import sales_allocated_revenue
from martsmith.marts.sales import sales_table
from martsmith.plans.reports import REPORTS
from martsmith.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    Source,
)
from tests.support import (
    assert_matches_sql,
    data_dir,
    order,
    parametrize_queries,
    settings,
    write_tables,
)

# Lower the size thresholds so Spark plans these small tables as it would large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.files.maxPartitionBytes": "128k",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write a dataset where one order and one product each account for a third of all items."""
    rng = random.Random(4)
    ids = [f"o{number}" for number in range(20_000)]
    skewed_ids = ids + ids[:1] * 10_000
    item_rows = [
        (
            order_id,
            item_id,
            rng.choice(skewed_ids),
            rng.randbytes(16).hex(),
            None,
            item_id % 977 / 100,
        )
        for item_id, order_id in enumerate(rng.sample(skewed_ids, 29_900))
    ]
    tables = {
        ORDERS: [order(order_id, order_id) for order_id in ids],
        CUSTOMERS: zip(ids[5:]),
        PRODUCTS: zip(ids[:-5]),
        ITEMS: item_rows,
        PAYMENTS: [(order_id, 1, "voucher", 1, 123.45) for order_id in ids[:-5]],
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@parametrize_queries(
    (delivery_table, sql.DELIVERY_TABLE),
    (sales_table, sql.SALES_TABLE),
    (sales_allocated_revenue, sql.SALES_ALLOCATED_REVENUE),
)
def test_hot_order_is_spread_across_partitions_without_changing_results(
    spark, skewed_dir, query, statement
):
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = query(spark, skewed_dir)
        partition_ids = (
            result_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
        assert partition_ids.value_counts(normalize=True).max() < 0.2
        assert_matches_sql(result_df, statement, skewed_dir)


def test_category_reviews_prunes_comment_columns(spark):
    assert "review_comment" not in get_query_plan(
        category_reviews(spark, data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_summary",
        "seller_scorecard",
        "delay_vs_review_score",
        "category_review_average",
        "product_rating_at_purchase",
        "latest_review_per_order",
        "complaint_terms_by_category",
    ],
)
def test_review_deduplication_does_not_shuffle_comment_columns(
    spark, monkeypatch, name
):
    plans, original_once = [], Source.once

    def capture_review_plan(source, *args):
        df = original_once(source, *args)
        if source is REVIEWS:
            plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(Source, "once", capture_review_plan)
    REPORTS[name](spark, data_dir("sf0.001"))
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert exchange_inputs and "review_comment" not in "".join(exchange_inputs)


def test_filters_are_pushed_down_to_scans(spark):
    plan = get_query_plan(installment_schedule(spark, data_dir("sf0.001")))
    assert (
        "IsNotNull(payment_value)" in plan
        and "IsNotNull(order_purchase_timestamp)" in plan
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_query_plan(top_products_per_state_category(spark, data_dir("sf0.001")))
    assert "row_number(), 3, Partial" in plan
