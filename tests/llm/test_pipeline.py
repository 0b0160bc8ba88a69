from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from martsmith.llm.corpus import read_corpus_table
from martsmith.workspace import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    table,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_near_dedup import brute_force_dedup
from tests.llm.test_sharding import assert_contiguous_slots
from tests.support import data_dir


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = data_dir("sf0.01")
    edge_case_rows = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)] * 2 + [
        (None, "")
    ]
    docs_df = read_corpus_table(spark, input_dir, "documents").unionByName(
        table(spark, "doc_id long, text string", edge_case_rows),
        allowMissingColumns=True,
    )
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.columns == columns
        stage_outputs[name] = docs_df.collect()

    def count_ids(stage: str) -> Counter:
        return Counter(row.doc_id for row in stage_outputs[stage])

    def get_texts(stage: str) -> dict:
        return {
            row.doc_id: row.text
            for row in stage_outputs[stage]
            if row.doc_id is not None
        }

    labels = read_parquet_rows("sf0.01", "labels")
    non_toxic_ids = count_ids("toxicity")
    assert sum(
        (row["doc_id"] in non_toxic_ids) != row["toxic"] for row in labels
    ) >= 0.93 * len(labels)
    canonical_ids = [
        row[0] for row in brute_force_dedup(get_texts("toxicity"), 80) if row[3]
    ]
    assert count_ids("near_dedup") == Counter([None, *canonical_ids])
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows("sf0.01", "benchmark")
    ]
    clean_ids = [
        n
        for n, (_, matched_positions, _) in brute_force_contamination(
            get_texts("near_dedup"), items
        ).items()
        if not matched_positions
    ]
    assert (
        count_ids("decontamination")
        == Counter([None, *clean_ids])
        < count_ids("near_dedup")
    )
    assert set(count_ids("mixing").values()) == {1, 2} and get_texts(
        "mixing"
    ).keys() < set(clean_ids)
    assert count_ids("sharding") == count_ids("mixing")
    assert_contiguous_slots(stage_outputs["sharding"])


def test_empty_tables_produce_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, data_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    shards_df = corpus_pipeline.run(spark, str(tmp_path))
    assert shards_df.columns[-2:] == ["shard", "slot"] and shards_df.collect() == []
