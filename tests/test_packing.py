import pytest
from pyspark.sql.functions import lit

from martsmith.marts.delivery import delivery_mart
from martsmith.operators.packing import with_packed_ids
from martsmith.sources.schemas import ITEMS, ORDERS
from tests.support import (
    assert_same_rows,
    data_moved,
    create_source_df,
    hex_id,
    order,
    settings,
)

# Synthetic IDs that would collide or fail to round-trip under naive packing.
IDS = [
    *("a" * length for length in (0, 15, 16, 17, 31, 32, 33)),
    *("61" * 16, "A" * 32, "a" * 32 + "\n", "a" * 16 + "\0", "a" * 15 + "\0", "0" * 32),
    *("é" * 8, "é" * 16, "g" * 32, None),
]


@with_packed_ids
def joined(left, right):
    return left.join(right, "order_id", "left").withColumnRenamed(
        "order_id", "sales_id"
    )


def test_packed_ids_round_trip_without_collisions(spark):
    ids_df = spark.createDataFrame(list(enumerate(IDS)), "place int, order_id string")
    result_df = joined(ids_df, right=ids_df.toDF("partner", "ORDER_ID"))
    assert result_df.dtypes[0] == ("sales_id", "string")
    assert_same_rows(
        result_df,
        [
            (order_id, n, None if order_id is None else n)
            for n, order_id in enumerate(IDS)
        ],
    )


@pytest.mark.parametrize(("key", "payload"), [(7, "text"), ("7", b"x" * 16)])
def test_packing_skips_mixed_type_ids_and_binary_data(spark, key, payload):
    left_df = spark.range(1).select(lit("7").alias("order_id"))
    right_df = spark.range(1).select(
        lit(key).alias("order_id"), lit(payload).alias("payload")
    )
    assert_same_rows(joined(left_df, right_df), [("7", payload)])


def test_mart_shuffles_fewer_bytes_than_unpacked_id_size(spark):
    indices = range(10_000)
    orders_df = create_source_df(
        spark, ORDERS, *(order(hex_id(n), hex_id(f"c{n}")) for n in indices)
    )
    item_rows = [(hex_id(n), 1, hex_id(f"p{n}"), hex_id(f"s{n}")) for n in indices]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with data_moved(spark) as io_metrics:
            assert len(
                delivery_mart(
                    orders_df, create_source_df(spark, ITEMS, *item_rows)
                ).collect()
            ) == len(indices)
    assert 0 < io_metrics["shuffled_bytes"] < 5 * 32 * len(indices)
