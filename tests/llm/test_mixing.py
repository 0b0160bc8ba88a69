from collections import Counter

import pytest

from martsmith.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from martsmith.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, read_parquet_rows, table, make_dirty_df
from tests.support import data_dir, collect_sorted_rows, settings

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute targets by capping sources and redistributing the budget until none exceeds its cap."""
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped
        )
        capped = {
            s
            for s in uncapped
            if weights[s] * budget_per_weight > max_epochs * sizes[s]
        }
        if not capped:
            return targets | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining_budget, uncapped = (
            remaining_budget - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assert_plan_matches_targets(
    plan: list, rows: list[tuple], weights: dict, budget=1.5, max_epochs=2
) -> None:
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    assert (
        len(plan) == len(rows) and {row.doc_id: row.size for row in plan} == word_counts
    )
    sizes = Counter()
    for doc_id, _, source in rows:
        sizes[source] += word_counts[doc_id]
    for source, target in compute_expected_targets(
        sizes, weights, budget, max_epochs
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        sampling_rate = target / max(sizes[source], 1)
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_sample_corpus_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_parquet_rows("sf0.01", "documents")
    ]
    weights = dict(zip(sorted({row[2] for row in rows}), [5, 2, 1] * 20))
    plan = source_mix(spark, data_dir("sf0.01")).collect()
    assert_plan_matches_targets(plan, rows, weights)
    assert all(row.taken == row.size * row.copies for row in plan)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(
            source_mix(spark, data_dir("sf0.01"))
        ) == collect_sorted_rows(plan)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uffff", "😀", None]
    docs_df = table(
        spark, DOCS_SCHEMA, [(n, "", source) for n, source in enumerate(sources * 2)]
    )
    assert dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1, 5, 2])
    )


@pytest.mark.parametrize("budget", [0.4, 9])
def test_handles_skewed_source_edge_cases_and_budget_above_capacity(spark, budget):
    rows = [("w " * (n % 17), "hot" if n % 2 else f"s{n % 6}") for n in range(400)]
    rows += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        ("a b", "unweighted"),
    ]
    rows = [(n, *row) for n, row in enumerate(rows)]
    weights = {"hot": 1.0, "s0": 50.0, "s2": 0.5, "s4": 0.0, None: 2.0, "wordless": 3.0}
    docs_df = make_dirty_df(table(spark, DOCS_SCHEMA, rows))
    plan_df = plan_mix(
        docs_df, table(spark, WEIGHTS_SCHEMA, weights.items()), budget, max_epochs=2
    )
    assert_plan_matches_targets(plan_df.collect(), rows, weights, budget)

    mixed_df = apply_mix(docs_df.dropna(subset="doc_id").distinct(), plan_df)
    expected_copies = Counter({row.doc_id: row.copies for row in plan_df.collect()})
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(r.doc_id for r in mixed_df.collect()) == expected_copies
    )


def test_no_documents(spark):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), 1.5, 2).collect() == []
    )
