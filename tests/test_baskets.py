import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martsmith.analytics import baskets, sql
from martsmith.sources.schemas import ITEMS
from martsmith.sources.tables import read_table
from martsmith.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_moved,
    query_duckdb,
    parametrize_queries,
    settings,
    write_tables,
)

SQL_CASES = [
    (baskets.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    (baskets.copurchase_groups, sql.COPURCHASE_GROUPS),
]
NEIGHBOURS_SQL = """
SELECT a.product_id, count(DISTINCT b.product_id) - 1 AS neighbours
FROM order_items a JOIN order_items b USING (order_id) GROUP BY ALL
"""


def write_baskets(folder, order_products) -> str:
    """Write one order per collection of product numbers and return the data directory."""
    item_rows = [
        (f"o{order_index}", item_index, f"p{product:06d}")
        for order_index, products in enumerate(order_products)
        for item_index, product in enumerate(products)
    ]
    return write_tables(folder, {ITEMS: item_rows})


@pytest.fixture(scope="module")
def bulk_dir(tmp_path_factory):
    """Create a dataset of small orders and bulk orders with varying degrees of overlap."""
    rng = random.Random(2)
    bulk_orders = [
        range(150),
        range(100, 240),
        range(100, 240),
        range(239, 330),
        range(0, 400, 3),
    ]
    small_orders = [
        rng.sample(range(450), rng.choice([1, 2, 2, 3, 9])) for _ in range(150)
    ]
    return write_baskets(tmp_path_factory.mktemp("bulk"), bulk_orders + small_orders)


def assert_matches_page_rank(result_df, folder):
    basket_rows = query_duckdb(
        folder,
        "SELECT list(DISTINCT product_id) FROM order_items"
        " WHERE product_id IS NOT NULL GROUP BY order_id",
    )
    product_ids = sorted(
        {product_id for (basket,) in basket_rows for product_id in basket}
    )
    rows = sorted(result_df.collect())
    assert [row.product_id for row in rows] == product_ids
    if not product_ids:
        return

    index_by_id = {product_id: i for i, product_id in enumerate(product_ids)}
    weights = np.zeros((len(product_ids), len(product_ids)))
    for (basket,) in basket_rows:
        for src, dst in itertools.permutations(basket, 2):
            weights[index_by_id[src], index_by_id[dst]] += 1
    out_weight = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weight > 0, weights / np.maximum(out_weight, 1), 1 / len(product_ids)
    )
    teleport = np.full(len(product_ids), 0.15 / len(product_ids))
    expected_ranks = np.linalg.solve(
        np.eye(len(product_ids)) - 0.85 * transitions.T, teleport
    )
    assert [row.neighbours for row in rows] == (weights > 0).sum(axis=1).tolist()
    assert [row.centrality for row in rows] == pytest.approx(expected_ranks, rel=1e-3)
    assert sum(row.centrality for row in rows) == pytest.approx(1, rel=1e-9)


@parametrize_queries(*SQL_CASES)
def test_query_matches_reference_sql(check_everywhere, query, statement):
    check_everywhere(query, statement)


@parametrize_queries(*SQL_CASES)
def test_query_matches_sql_with_overlapping_bulk_orders(
    spark, bulk_dir, query, statement
):
    assert_matches_sql(query(spark, bulk_dir), statement, bulk_dir)


def test_centrality_matches_dense_page_rank(spark, any_dir):
    assert_matches_page_rank(baskets.product_centrality(spark, any_dir), any_dir)


def test_centrality_with_overlapping_bulk_orders(spark, bulk_dir):
    assert_matches_page_rank(baskets.product_centrality(spark, bulk_dir), bulk_dir)


def test_centrality_is_independent_of_edge_partitioning(spark, bulk_dir, monkeypatch):
    monkeypatch.setattr(baskets, "_PART_EDGES", 2)
    assert_matches_page_rank(baskets.product_centrality(spark, bulk_dir), bulk_dir)


def test_centrality_iteration_does_not_shuffle_edges(spark, tmp_path, monkeypatch):
    folder = write_baskets(tmp_path, [range(200)] * 200)
    solve = baskets.solve
    shuffle_counts = []

    def solve_with_metrics(equations_df, step_fn, tolerance):
        solution_df = solve(equations_df, step_fn, tolerance)
        with data_moved(spark) as metrics:
            step_fn(equations_df.withColumn("value", lit(1.0))).collect()
        shuffle_counts.append(metrics["shuffled_rows"])
        return solution_df

    monkeypatch.setattr(baskets, "solve", solve_with_metrics)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranks_df = baskets.product_centrality(spark, folder)
    assert_same_rows(ranks_df.drop("product_id"), [(199, 1 / 200)] * 200)
    assert shuffle_counts[0] < 200 * 200 / 4


@pytest.mark.parametrize("limits", [(2, 256), (2, 2), (100, 1), (1000, 256)])
def test_neighbour_counts_are_independent_of_bulk_thresholds(spark, bulk_dir, limits):
    basket_items_df = baskets.build_basket_items(read_table(spark, bulk_dir, ITEMS))
    assert_matches_sql(
        baskets.count_neighbours(basket_items_df, *limits), NEIGHBOURS_SQL, bulk_dir
    )


def test_randomly_overlapping_bulk_orders_do_not_materialize_pairs(
    spark, tmp_path, monkeypatch
):
    rng, materialized_dfs = random.Random(5), []
    folder = write_baskets(tmp_path, [rng.sample(range(800), 400) for _ in range(16)])

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    basket_items_df = baskets.build_basket_items(read_table(spark, folder, ITEMS))
    assert_matches_sql(
        baskets.count_neighbours(basket_items_df), NEIGHBOURS_SQL, folder
    )
    assert max(df.count() for df in materialized_dfs) <= 16 * 400


def test_huge_orders_do_not_cause_pair_explosion(spark, tmp_path):
    folder = write_baskets(
        tmp_path, [range(40_000), range(5_000, 45_000), [0, 44_999, 50_000]]
    )
    group_sizes_df = (
        baskets.copurchase_groups(spark, folder).groupBy("group_size").count()
    )
    assert_same_rows(group_sizes_df, [(35_000, 35_000), (1, 10_001)])
    neighbours_df = (
        baskets.product_centrality(spark, folder).groupBy("neighbours").count()
    )
    assert_same_rows(
        neighbours_df, [(44_999, 35_000), (39_999, 9_998), (40_001, 2), (2, 1)]
    )


def test_long_chain_forms_one_connected_component(spark, tmp_path):
    chain = random.Random(3).sample(range(300), 300)
    folder = write_baskets(tmp_path, [*itertools.pairwise(chain)] * 2 + [[0, 500]])
    groups = Counter(
        tuple(row[1:]) for row in baskets.copurchase_groups(spark, folder).collect()
    )
    assert groups == {("p000000", 300): 300, ("p000500", 1): 1}
