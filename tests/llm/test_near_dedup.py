import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from martsmith.llm.chosen_path import ChosenPathForest
from martsmith.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from martsmith.llm.queries import text_duplicates
from martsmith.llm.shingles import (
    compute_intersection_sizes,
    build_shingle_sets,
    compute_minhash_sketches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    find_connected_components,
    generate_words,
    read_parquet_rows,
    make_dirty_df,
)
from tests.support import data_dir, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(texts: dict, threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in candidate_pairs
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return sorted(
        (n, len(doc_shingles), component_ids[n], component_ids[n] == n)
        for n, doc_shingles in shingle_sets.items()
    )


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def test_sample_corpus_matches_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows("sf0.01", "documents")
    }
    assert collect_sorted_rows(
        text_duplicates(spark, data_dir("sf0.01"))
    ) == brute_force_dedup(texts, 85)


def test_threshold_boundary_pairs_and_edge_cases_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for num_shared_shingles in [85, 84] * 150:
        words = generate_words(rng, 104)
        texts += [" ".join(words), "\n".join(words[: num_shared_shingles + 4]).upper()]
    long_text = generate_words(rng, 60_000)
    texts += [" ".join(long_text), " ".join(replace_random_words(rng, long_text, 300))]
    texts += [" ".join(long_text[:40_000] + generate_words(rng, 20_000))]
    texts += EDGE_CASE_TEXTS * 2 + [
        "one two",
        "One  two",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a",
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(
            make_dirty_df(create_documents_df(spark, texts)), SimilarityConfig(0.85)
        )
    )
    assert actual == brute_force_dedup(dict(enumerate(texts)), 85)
    assert [row[3] for row in actual[:4]] == [True, False, True, True]


@pytest.mark.parametrize("family_blocks", [99, 1], ids=["whole", "taken_apart"])
def test_loose_cluster_chain_and_shared_prefix_match_brute_force_in_small_blocks(
    spark, family_blocks
):
    rng = random.Random(2)
    base = generate_words(rng, 120)
    shared_prefix = generate_words(rng, 70)
    chain = [generate_words(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    cluster = [replace_random_words(rng, base, rng.randrange(1, 5)) for _ in range(150)]
    variants = [replace_random_words(rng, words, 2) for words in cluster[:40]]
    prefixed_docs = [
        shared_prefix + generate_words(rng, rng.randrange(5, 60)) for _ in range(80)
    ]
    texts = list(
        map(" ".join, cluster + variants + chain + prefixed_docs + cluster[:1] * 50)
    )
    rng.shuffle(texts)
    config = SimilarityConfig(leaf_size=6, block_docs=16, family_blocks=family_blocks)
    actual_df = near_duplicate_groups(create_documents_df(spark, texts), config)
    expected = brute_force_dedup(dict(enumerate(texts)), 80)
    assert collect_sorted_rows(actual_df) == expected
    assert max(Counter(row[2] for row in expected).values()) > 50


def test_no_documents(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_minhash_estimates_jaccard_and_intersection_sizes_are_exact():
    words = generate_words(random.Random(3), 9004, 10**9)
    texts = [
        " ".join(part).encode() for part in (words[:6004], words[3000:], [], words)
    ]
    shingle_sets = list(build_shingle_sets(texts, 5))
    assert compute_intersection_sizes(shingle_sets)[0, 1:].tolist() == [3000, 0, 6000]
    sketches = compute_minhash_sketches(shingle_sets)
    assert (sketches[0] == sketches[1:]).mean(axis=1) == pytest.approx(
        [1 / 3, 0, 2 / 3], abs=0.12
    )


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert ChosenPathForest(1).trees == 3
    assert (
        ChosenPathForest(0.85, 0.9).trees
        < ChosenPathForest(0.85).trees
        < ChosenPathForest(0.7).trees
    )
    with pytest.raises(ValueError):
        ChosenPathForest(0.85, recall=1)
