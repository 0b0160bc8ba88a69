import random

import pytest
from pyspark.sql.functions import col, when

from martsmith.llm.corpus import is_held_out, read_corpus_table
from martsmith.llm.queries import build_toxicity_model, toxicity_scores
from martsmith.llm.sampling import Example
from martsmith.llm.toxicity import (
    fit_toxicity_model,
    train_toxicity_model,
    with_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_parquet_rows,
    table,
    make_dirty_df,
)
from tests.support import data_dir

# Nonsense words used as placeholders for toxic language.
INSULTS = ["grobnik", "snarfle", "blat", "vümpel"]


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    words = generate_words(rng, num_words, 300) + rng.choices(
        INSULTS, k=2 + num_words // 50
    )
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    lengths = [rng.choice([15, 60, 200, 1500]) for _ in range(200)]
    clean_examples = [
        Example(" ".join(generate_words(rng, num_words, 300)), 0, 1.0)
        for num_words in lengths
    ]
    return fit_toxicity_model(
        clean_examples
        + [Example(generate_toxic_text(rng, n), 1, 1.0) for n in lengths[:60]]
    )


def test_held_out_predictions_meet_min_recall_per_class(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows("sf0.1", "labels")
    }
    scored = toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert len(scored) == 10_000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label, min_recall in ((1, 0.85), (0, 0.99)):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in held_out_rows) >= min_recall * len(
            held_out_rows
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    source_dir = data_dir("sf0.01")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_corpus_table(spark, source_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    assert build_toxicity_model(spark, str(tmp_path)) == build_toxicity_model(
        spark, source_dir
    )


def test_detects_toxicity_at_end_of_long_text(model):
    rng = random.Random(2)
    long_text = " ".join(generate_words(rng, 60_000, 300))
    clean_score, toxic_score = model.scores(
        [long_text, f"{long_text} {generate_toxic_text(rng, 400).upper()}"]
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_generalizes_to_unseen_inflections_from_few_examples():
    rng = random.Random(3)

    def generate_inflected_text(suffixes: str) -> str:
        # Add one inflection of a placeholder insult per suffix.
        words = generate_words(rng, 200, 300) + [
            f"zwonk{suffix}" for suffix in suffixes
        ]
        rng.shuffle(words)
        return " ".join(words)

    examples = [Example(generate_inflected_text(""), 0, 1.0) for _ in range(100)]
    examples += [Example(generate_toxic_text(rng, 200), 1, 1.0) for _ in range(40)]
    examples += [
        Example(generate_inflected_text(suffixes), 1, 1.0)
        for suffixes in ("abcde", "fghij")
    ]
    clean_score, unseen_score = fit_toxicity_model(examples).scores(
        [generate_inflected_text(""), generate_inflected_text("uvwxyz")]
    )
    assert clean_score < 0.5 <= unseen_score


def test_small_training_set_meets_min_recall_per_class(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows("sf0.1", "labels")
    }
    docs = read_corpus_table(spark, data_dir("sf0.1"), "documents").filter(
        is_held_out()
    )
    scored = (
        with_toxicity(docs, build_toxicity_model(spark, data_dir("sf0.01")))
        .drop("text")
        .collect()
    )
    for label, min_recall in ((1, 0.8), (0, 0.99)):
        held_out_rows = [row for row in scored if labels.get(row.doc_id) == label]
        assert sum(row.predicted == label for row in held_out_rows) >= min_recall * len(
            held_out_rows
        )


def test_scores_all_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "w1 Grobnik, w2 snarfle!"]
    scored = with_toxicity(
        make_dirty_df(create_documents_df(spark, texts)), model
    ).collect()
    assert len(scored) == 3 * len(texts)
    assert {row.text for row in scored if row.predicted} == {texts[-1]}
    assert {row.score for row in scored if not (row.text or "").strip()} == {0.0}
    assert with_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(0, None), (None, 1)], [(0, 1)], [(0, 0), (1, 0)]]
)
def test_scores_are_zero_when_training_data_is_missing_a_class(spark, marks):
    docs = create_documents_df(spark, ["one text", "another text"])
    fallback_model = train_toxicity_model(
        docs, table(spark, "doc_id long, toxic int", marks)
    )
    assert fallback_model.scores(["one text", ""]).tolist() == [0.0, 0.0]


def test_fit_handles_minimal_or_conflicting_examples():
    for texts in (["a", "b"], ["same", "same"], ["...", "!!!"]):
        fitted_model = fit_toxicity_model(
            [Example(text, label, 1.0) for label, text in enumerate(texts)]
        )
        assert 0 <= fitted_model.scores(["a same"])[0] <= 1
