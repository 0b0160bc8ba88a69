import random

import pytest

from martsmith.llm.language import (
    fit_language_model,
    train_language_model,
    with_language,
)
from martsmith.llm.queries import document_languages
from martsmith.llm.sampling import Example
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    table,
    make_dirty_df,
)
from tests.support import data_dir

# Synthetic languages; "bb" and "bb2" are the same language in two scripts.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru"],
    "bb": ["zel", "bro", "dvy"],
    "bb2": ["жа", "бро", "ли"],
}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    examples = [
        Example(generate_text(rng, name, rng.randrange(10, 90)), name[:2], 1.0)
        for name in [*SYLLABLES] * 30
    ]
    return fit_language_model(examples, centroids_per_language=3)


def test_identifies_language_of_held_out_documents(spark):
    languages = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows("sf0.01", "documents")
    }
    rows = document_languages(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out_rows
    ) >= 0.97 * len(held_out_rows)
    assert sum(row.rejected for row in held_out_rows) <= 0.05 * len(held_out_rows)


def test_language_has_centroid_for_each_script(model):
    for name in ("bb", "bb2"):
        language, cosine, rejected = model.identify(
            generate_text(random.Random(2), name, 50).upper()
        )
        assert language == "bb" and cosine > 0.9 and not rejected


def test_unknown_language_is_rejected_but_still_gets_prediction(model):
    language, _, rejected = model.identify("αυτό είναι ένα κείμενο σε άλλη γλώσσα")
    assert language in ("aa", "bb") and rejected


def test_long_text_is_not_truncated(model):
    assert (
        model.identify("x " * 200_000 + generate_text(random.Random(3), "aa", 500))[0]
        == "aa"
    )
    assert (
        model.identify("x " * 200_000 + generate_text(random.Random(3), "bb", 500))[0]
        == "bb"
    )


def test_all_edge_case_rows_get_predictions(spark, model):
    rows = with_language(
        make_dirty_df(create_documents_df(spark, EDGE_CASE_TEXTS)), model
    ).collect()
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (("aa", "bb") if has_letter else ("und",))
            and 0 <= row.score <= 1
        )
    assert with_language(create_documents_df(spark, []), model).collect() == []


def test_ties_are_broken_alphabetically():
    tied_model = fit_language_model(
        [Example("same", "yy", 1.0), Example("same", "xx", 1.0)], 2
    )
    assert tied_model.identify("same")[0] == "xx"


def test_language_is_undetermined_without_training_examples(spark):
    rows = [(1, "words", None), (2, "123", "aa"), (3, None, "aa")]
    docs_df = table(spark, "doc_id long, text string, lang string", rows)
    assert train_language_model(docs_df).identify("words") == ("und", 0.0, True)
