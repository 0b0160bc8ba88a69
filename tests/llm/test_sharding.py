from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit

from martsmith.llm.queries import document_shards
from martsmith.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    make_dirty_df,
)
from tests.support import data_dir, collect_sorted_rows, settings


def count_shard_moves(spark, old_layout, new_layout, num_keys=40_000) -> Counter:
    counts_df = (
        spark.range(num_keys)
        .groupBy(shard_for_key("id", old_layout), shard_for_key("id", new_layout))
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_sample_corpus_uses_all_shards_and_rebalances_only_to_new_shard(spark):
    sizes = {
        r["doc_id"]: len(r["text"].encode()) + 8
        for r in read_parquet_rows("sf0.01", "documents")
    }
    rows = document_shards(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)


def test_key_distribution_is_proportional_to_shard_weights(spark):
    layout = [Shard(0, "a", "r", 1), Shard(1, "a", "r", 3), Shard(2, "a", "s", 2)]
    layout += [Shard(7, "b", "r", 4), Shard(8, "b", "r", 0)]
    expected = {(s.number, s.number): 4000 * s.weight for s in layout if s.weight}
    assert count_shard_moves(spark, layout, layout) == pytest.approx(expected, rel=0.05)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    layout = build_uniform_layout(24)
    reweighted_layout = [
        layout[0]._replace(weight=0.5),
        layout[1]._replace(weight=1.5),
        *layout[2:],
    ]
    intra_rack_moves = {
        pair
        for pair in count_shard_moves(spark, layout, reweighted_layout)
        if pair[0] != pair[1]
    }
    assert intra_rack_moves == {(0, 1), (0, 2), (0, 3), (2, 1), (3, 1)}

    upweighted_layout = [layout[0]._replace(weight=3), *layout[1:]]
    for old, new in count_shard_moves(spark, layout, upweighted_layout):
        assert old == new or new == 0 or (new < 4 <= old) or (new < 12 <= old)


def test_slots_with_hot_key_are_independent_of_partitioning(spark):
    df = spark.range(3000).select("id", least(col("id") % 30, lit(20)).alias("site"))
    assigned = assign_shards(
        df, build_uniform_layout(5), key="site", row_id="id"
    ).collect()
    assert len({(row.site, row.shard) for row in assigned}) == 21
    assert_contiguous_slots(assigned)
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        reassigned_df = assign_shards(
            df.repartition(3), build_uniform_layout(5), key="site", row_id="id"
        )
        assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(assigned)


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = make_dirty_df(create_documents_df(spark, EDGE_CASE_TEXTS))
    write_shards(assign_shards(docs, build_uniform_layout(3)), f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(stored_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    assert_contiguous_slots(stored_df.collect())
    assert assign_shards(docs.limit(0), build_uniform_layout(3)).collect() == []


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "r", 0)], build_uniform_layout(2) * 2]
)
def test_rejects_invalid_layout(layout):
    with pytest.raises(ValueError):
        shard_for_key("id", layout)
