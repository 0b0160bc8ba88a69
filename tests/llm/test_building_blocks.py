import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm.arrays import label_connected_components, batch_slices
from martsmith.llm.corpus import deduplicate_by_key
from martsmith.llm.sampling import SampleLimit, sample_labelled_texts
from martsmith.llm.words import Words
from tests.llm.support import (
    create_documents_df,
    find_connected_components,
    generate_words,
    table,
)
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_connected_components_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(label_connected_components(20, left, right))
    ) == find_connected_components(range(20), edges)


def test_batch_slices_cover_all_items_and_isolate_oversized_item():
    assert list(batch_slices([], 10)) == []
    assert list(batch_slices([4, 4, 4, 100, 0, 1], 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_equal_words_have_same_hash_regardless_of_position():
    words = Words.of_letters(["Straße, idiots", "", "?!", "idiotic STRASSE"])
    assert words.offsets.tolist() == [0, 2, 2, 2, 4]
    word_hashes = words.hashes()
    prefix_hashes = words.hashes(prefix=5)
    assert (
        word_hashes[0] == word_hashes[3]
        and word_hashes[1] != word_hashes[2]
        and prefix_hashes[1] == prefix_hashes[2]
    )
    assert len(Words.between_spaces([b"", b" "]).hashes()) == 0


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")]
    docs_df = table(spark, "doc_id long, text string", rows)
    assert collect_sorted_rows(deduplicate_by_key(docs_df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    rng = random.Random(1)
    texts = (
        [" ".join(generate_words(rng, 20)) for _ in range(600)]
        + ["copied"] * 300
        + [None, ""]
    )
    docs_df = create_documents_df(spark, texts)
    labels_df = table(
        spark, "doc_id long, label int", [(n, int(n < 5)) for n in range(len(texts))]
    )
    limit = SampleLimit(texts=100, text_bytes=8000)
    sample = sample_labelled_texts(docs_df, labels_df, limit)
    assert (
        20 < len(sample) <= 100 and sum(len(example.text) for example in sample) <= 8000
    )
    assert {example.text for example in sample if example.label} == set(texts[:5])
    assert 300 < sum(example.weight for example in sample) < 900
    assert sample_labelled_texts(docs_df.repartition(5), labels_df, limit) == sample
