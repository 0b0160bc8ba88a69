import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, desc, expr, least, lit, posexplode, when

from martsmith.operators import sieve
from martsmith.operators.calendar import forward_fill_daily
from martsmith.operators.components import find_component_roots
from martsmith.operators.joins import one_to_many_left_join, skew_join, tiled_join
from martsmith.operators.linear import solve
from martsmith.operators.medians import exact_median
from martsmith.operators.ranking import get_latest_per_key
from martsmith.operators.running import (
    group_sum,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from martsmith.operators.sieve import bloom_filter_join
from martsmith.operators.skew import has_hot_key
from tests.support import assert_same_rows, parse_date, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_skewed_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate numbered rows, about half of which share a single hot key."""
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None, None, "", *"abcdefg"]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-9, 30)]))
        for n in range(num_rows)
    ]


def create_keyed_df(spark, rows):
    return spark.createDataFrame(rows, "key string, n int, value int")


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(spark):
    uniform_df = spark.range(30_000)
    assert has_hot_key(uniform_df.select(least("id", lit(20_000)).alias("id")), "id")
    assert not has_hot_key(uniform_df, "id")
    assert not has_hot_key(uniform_df.select(when(col("id") < 5, 1).alias("id")), "id")
    assert not has_hot_key(spark.range(0), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, how):
    left_df = create_keyed_df(spark, generate_skewed_rows(40, seed=1))
    right_df = create_keyed_df(spark, generate_skewed_rows(12, seed=2)).toDF(
        "key", "m", "other"
    )
    assert_same_rows(
        skew_join(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
    )

    renamed_df = right_df.withColumnRenamed("key", "right_key")
    expected_df = left_df.join(renamed_df, expr("key <=> right_key"), how).drop(
        "right_key"
    )
    assert_same_rows(
        skew_join(left_df, right_df, "key", how, null_matches=True), expected_df
    )


@pytest.mark.parametrize("other_type", ["bigint", "double", "decimal(9,2)", "string"])
def test_join_key_type_coercion_matches_native_join(spark, other_type):
    int_df = spark.range(5).select(col("id").cast("int"))
    other_df = spark.range(3).select(col("id").cast(other_type))
    assert (
        skew_join(int_df, other_df, "id").count()
        == int_df.join(other_df, "id").count()
        == 3
    )
    assert skew_join(other_df, int_df, "id", null_matches=True).count() == 3
    assert bloom_filter_join(int_df, other_df, "id").count() == 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [sieve.WORDS, 1], ids=["roomy", "full"])
def test_bloom_filter_join_matches_native_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    large_df = create_keyed_df(spark, generate_skewed_rows(90, seed=1))
    small_df = create_keyed_df(spark, generate_skewed_rows(25, seed=2)).toDF(
        "name", "m", "value"
    )
    expected_df = large_df.join(small_df, "value", how)
    assert_same_rows(
        bloom_filter_join(large_df, small_df, "value", how).select(expected_df.columns),
        expected_df,
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 100), "id"
    )
    assert 2000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 2020


@pytest.mark.parametrize("child_count", [5, 3000])
def test_one_to_many_left_join_matches_native_join_with_and_without_skew(
    spark, child_count
):
    keys = ["hot", "hot", "a", "childless", "childless", "", None]
    parents_df = spark.createDataFrame(enumerate(keys), "parent int, key string")
    children_df = create_keyed_df(spark, generate_skewed_rows(child_count, seed=3))
    assert has_hot_key(children_df, "key") == (child_count > 5)
    actual_df = one_to_many_left_join(parents_df, children_df, "key")
    expected_df = parents_df.join(children_df, "key", "left")
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df)


def test_tiled_join_emits_each_match_exactly_once(spark):
    left_df = create_keyed_df(spark, generate_skewed_rows(80, seed=4) * 2)
    right_df = create_keyed_df(spark, generate_skewed_rows(30, seed=5)).toDF(
        "key", "m", "other"
    )
    assert_same_rows(
        tiled_join(left_df, right_df, "key", tile_rows=7), left_df.join(right_df, "key")
    )


@pytest.mark.parametrize(
    ("keys", "split"), [(["key"], True), (["key"], False), ([], True)]
)
def test_running_aggregates_carry_across_range_partitions(spark, keys, split):
    rows = generate_skewed_rows(200, seed=6)
    value_col = col("value")
    with settings(spark, NO_COALESCE_CONF):
        actual_df = with_running_aggregates(
            create_keyed_df(spark, rows),
            keys,
            [desc("n")],
            split=split,
            so_far=sum_before(value_col),
            highest=max_before(value_col),
            lowest=min_before(value_col),
            total=group_sum(value_col),
        )
    expected = []
    for key, n, value in rows:
        group = {m: v for k, m, v in rows if v is not None and (k == key or not keys)}
        preceding = [v for m, v in group.items() if m > n]
        extremes = max(preceding, default=None), min(preceding, default=None)
        expected.append((key, n, value, sum(preceding), *extremes, sum(group.values())))
    assert_same_rows(actual_df, expected)


def test_medians_are_exact_across_range_partitions(spark):
    rows = generate_skewed_rows(300, seed=7)
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    with settings(spark, NO_COALESCE_CONF):
        medians_df = exact_median(create_keyed_df(spark, rows), ["key"], "value")
    assert_same_rows(
        medians_df,
        [(k, len(v), statistics.median(v)) for k, v in values_by_key.items()],
    )


def test_get_latest_per_key_returns_entire_latest_row(spark):
    rows = [("a", 1, 5), ("a", 2, None), ("a", None, 9), (None, None, 1)]
    assert_same_rows(
        get_latest_per_key(create_keyed_df(spark, rows), ["key"], ["n"]),
        [rows[1], rows[3]],
    )


def test_forward_fill_daily_fills_until_next_observation(spark):
    series_df = spark.createDataFrame(
        [("a", parse_date("2024-02-28")), ("a", parse_date("2024-03-01"))], ["k", "d"]
    )
    filled_df = forward_fill_daily(
        series_df, ["k"], "d", "on", until=lit(parse_date("2024-03-02"))
    )
    assert_same_rows(
        filled_df.select(day("d"), day("on")), [(28, 28), (28, 29), (1, 1), (1, 2)]
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [
        (300, 300)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    assert_same_rows(
        find_component_roots(spark.createDataFrame(edges, ["a", "b"])), expected
    )


def test_linear_solver_converges_or_raises(spark):
    matrix = np.array([[4.0, 1, 0], [1, 3, -1], [0, -1, 2]])
    rhs = [1.0, -2.0, 3.0]
    rows = [(i, float(matrix[i, i]), rhs[i]) for i in range(3)]
    equations_df = spark.createDataFrame(rows, ["id", "diagonal", "target"])
    off_diagonal = lit((matrix - np.diag(matrix.diagonal())).tolist())

    def multiply_off_diagonal(vector_df):
        entries_df = vector_df.select(
            "value", posexplode(off_diagonal[col("id")]).alias("id", "entry")
        )
        return entries_df.groupBy("id").agg(
            F.sum(col("entry") * col("value")).alias("value")
        )

    solution_rows = sorted(
        solve(equations_df, multiply_off_diagonal, tolerance=1e-9).collect()
    )
    assert [row.solution for row in solution_rows] == pytest.approx(
        np.linalg.solve(matrix, rhs)
    )
    with pytest.raises(ArithmeticError):
        solve(equations_df, multiply_off_diagonal, tolerance=1e-9, max_steps=1)
