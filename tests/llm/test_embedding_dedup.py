import numpy as np

from martsmith.llm.embedding_dedup import PivotIndex, embedding_groups
from tests.llm.support import find_connected_components, table, make_dirty_df
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
THRESHOLD = 0.93


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= THRESHOLD) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


def create_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
    )


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(2000, 64)))
    above_threshold = rotate_to_cosine(rng, base_vectors[:1500], 0.9301)
    below_threshold = rotate_to_cosine(rng, base_vectors[1500:], 0.9299)
    vectors = np.vstack([base_vectors, above_threshold, below_threshold])
    labels = np.zeros(4000, int)
    actual = collect_sorted_rows(
        embedding_groups(create_embeddings_df(spark, vectors, labels), THRESHOLD)
    )
    expected = brute_force_dedup(vectors, labels)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 0


def test_dense_cluster_duplicates_and_chain_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(300, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.95))
    cluster = rotate_to_cosine(rng, np.repeat(base_vectors[1:2], 200, axis=0), 0.975)
    vectors = np.vstack([base_vectors, *chain, cluster, cluster[:30], 4 * cluster[:30]])
    labels = (np.arange(len(vectors)) % 7 == 6) * (np.arange(len(vectors)) > 320)
    embeddings_df = create_embeddings_df(spark, vectors, labels.astype(int))
    actual_df = embedding_groups(embeddings_df, THRESHOLD, PivotIndex(block_rows=40))
    assert collect_sorted_rows(actual_df) == brute_force_dedup(vectors, labels)


def test_splitting_long_posting_lists_preserves_matches(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize(rng.normal(size=(300, 32)))
    embeddings_df = create_embeddings_df(
        spark,
        np.vstack([base_vectors, rotate_to_cosine(rng, base_vectors, 0.94)]),
        np.zeros(600, int),
    )
    unsplit_rows, split_rows = (
        collect_sorted_rows(
            embedding_groups(
                embeddings_df, THRESHOLD, PivotIndex(posted=3, block_rows=block_rows)
            )
        )
        for block_rows in (600, 8)
    )
    assert split_rows == unsplit_rows and sum(row[1] for row in unsplit_rows) > 300


def test_invalid_and_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0, 0.0], 1), ([1.0, 0.0], 2), ([-1.0, 0.0], 1)]
    duplicates = [([1.0, 0.0], 1), ([3e38, 1e30], 1), ([1e-40, 0.0], 1)]
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, *row) for n, row in enumerate(duplicates + singletons)],
    )
    expected = [(n, 2, 0, n == 0) for n in range(3)]
    expected += [(n, 0, n, True) for n in range(3, 3 + len(singletons))]
    assert (
        collect_sorted_rows(
            embedding_groups(make_dirty_df(embeddings_df, "vec_id"), THRESHOLD)
        )
        == expected
    )
    assert embedding_groups(embeddings_df.limit(0), THRESHOLD).collect() == []
