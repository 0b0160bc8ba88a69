"""Near-duplicate embedding detection using a pivot-permutation index.

Based on Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files"
(2008). A vector's signature is its nearest pivots, ordered by distance, and the vector is added to
the posting lists of the first few. Two vectors form a candidate pair if they share two posting
lists and enough signature pivots. Candidate pairs are verified by cosine similarity.

Identical vectors are indexed once. Long posting lists are split by the second pivot that their
candidates must share, and lists that are still too long are tiled. Posting lists hold only
signatures: each tile fetches its candidates' vectors and returns edge counts and a spanning forest
instead of all matching pairs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martsmith.llm.arrays import label_connected_components, run_offsets
from martsmith.llm.corpus import deduplicate_by_key
from martsmith.llm.tiles import block_for_id, replicate_to_tiles
from martsmith.operators.components import find_component_roots
from martsmith.operators.joins import skew_join
from martsmith.workers import map_batches, map_groups
from martsmith.workspace import frees_scratch, materialize

_POSTING_LIST_KEY = ["pivot", "scope"]
_TILE_KEY = [*_POSTING_LIST_KEY, "second", "low", "high"]
_NO_SECOND_PIVOT = -1
_SIGNATURE_BATCH_ROWS = 256
_SIGNATURE_SCHEMA = "vec_id long, scope long, pivots array<int>"


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are chosen from a sample of ``4 * sqrt(num_vectors)`` vectors, capped at ``max_pivots``.
    A vector's signature holds its ``described`` nearest pivots, and it is indexed under the first
    ``posted``. A candidate pair must share two indexed pivots and ``min_shared`` pivots overall.
    Each task compares two blocks of about ``block_rows`` vectors; this does not affect the result.
    """

    max_pivots: int = 8192
    described: int = 24
    posted: int = 11
    min_shared: int = 7
    block_rows: int = 512


@frees_scratch
def embedding_groups(
    embeddings: DataFrame, threshold: float, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of direct matches),
    ``component_id`` (minimum id in the component) and ``kept`` (true for the vector with that id).

    Only vectors with the same non-null ``label`` and dimension are compared. A pair matches if its
    double-precision cosine similarity is at least ``threshold``. The index may miss a few matches,
    but never between identical vectors. Null, empty and zero vectors, and vectors with a null or
    non-finite element, match nothing. Rows with a null ``vec_id`` are dropped, the rest are
    deduplicated by ``vec_id``, and extra columns are ignored.
    """
    input_df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    input_df = deduplicate_by_key(input_df, "vec_id", "label", "embedding")
    # Use two differently seeded hashes to avoid collisions even among billions of vectors.
    digest = struct(*(xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)))
    scope = xxhash64("label", size("embedding"))
    valid_df = input_df.filter(_is_valid_vector()).withColumns(
        {"digest": digest, "scope": scope}
    )
    by_vector = valid_df.groupBy("digest", "scope", "embedding")
    distinct_df = materialize(
        by_vector.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )

    matches = materialize(_find_similar_vectors(distinct_df, threshold, index))
    degrees = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = find_component_roots(matches.select("vec_id", "other_id")).toDF(
        "vec_id", "root"
    )
    digest_components = (
        distinct_df.join(degrees, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("links"),
            coalesce("root", "vec_id").alias("root"),
        )
    )
    vector_components = skew_join(
        valid_df.select("vec_id", "digest"), digest_components, "digest"
    )
    component_id = coalesce("root", "vec_id")
    return (
        input_df.select("vec_id")
        .join(vector_components, "vec_id", "left")
        .select(
            "vec_id",
            zeroifnull("links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _find_similar_vectors(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return each matched vector's edge count (``links``) and minimum reachable id, per tile."""
    compute_signatures = partial(
        _compute_pivot_signatures,
        pivots=_choose_pivots(vectors, threshold, index),
        index=index,
    )
    projected_df = vectors.select("vec_id", "scope", "embedding")
    signatures = materialize(
        map_batches(projected_df, compute_signatures, _SIGNATURE_SCHEMA)
    )

    postings = _build_postings(signatures, index)
    list_sizes = (
        postings.groupBy(*_POSTING_LIST_KEY, "second").count().filter(col("count") > 1)
    )
    num_blocks = ceil(col("count") / index.block_rows)
    joined_df = skew_join(postings, list_sizes, [*_POSTING_LIST_KEY, "second"]).join(
        signatures.drop("scope"), "vec_id"
    )
    tiles = replicate_to_tiles(
        joined_df.withColumn("block", block_for_id("vec_id", num_blocks)), num_blocks
    )
    tiles = tiles.select(*_TILE_KEY, "block", "vec_id", "pivots")
    candidates = map_groups(
        tiles, _TILE_KEY, partial(_retrieve_candidates, index=index), tiles.schema
    )
    candidate_vectors = candidates.join(
        vectors.select("vec_id", "copies", "embedding"), "vec_id"
    )
    verify = partial(_verify_candidates, threshold=threshold, index=index)
    return map_groups(
        candidate_vectors, _TILE_KEY, verify, "vec_id long, other_id long, links long"
    )


def _build_postings(signatures: DataFrame, index: PivotIndex) -> DataFrame:
    """Assign each ``vec_id`` to its posting lists.

    In a split list, a vector appears once per higher-numbered pivot (``second``) it is indexed
    under. A list is split only if that shuffles fewer vectors than tiling it whole, since a
    cluster of near-duplicates would just be replicated in full to every sublist."""
    indexed_pivots = F.slice("pivots", 1, index.posted)
    higher_pivots = F.filter(indexed_pivots, lambda other: other > col("pivot"))
    postings = signatures.select(
        "vec_id", "scope", "pivots", explode(indexed_pivots).alias("pivot")
    )

    shuffle_cost = col("count") * ceil(col("count") / index.block_rows)
    long_lists = (
        postings.groupBy(_POSTING_LIST_KEY)
        .count()
        .filter(col("count") > index.block_rows)
    )
    long_lists = materialize(
        long_lists.select(*_POSTING_LIST_KEY, shuffle_cost.alias("whole"))
    )
    sublists = skew_join(postings, long_lists, _POSTING_LIST_KEY).withColumn(
        "second", explode(higher_pivots)
    )
    sublist_sizes = (
        sublists.groupBy(*_POSTING_LIST_KEY, "whole", "second")
        .count()
        .groupBy(*_POSTING_LIST_KEY, "whole")
    )
    split_lists = materialize(
        sublist_sizes.agg(F.sum(shuffle_cost).alias("in_parts")).filter(
            "in_parts < whole"
        )
    )

    second_pivots = when(isnotnull("in_parts"), higher_pivots).otherwise(
        lit([_NO_SECOND_PIVOT])
    )
    flagged_df = skew_join(postings, split_lists, _POSTING_LIST_KEY, "left")
    return flagged_df.select(
        "vec_id", *_POSTING_LIST_KEY, explode(second_pivots).alias("second")
    )


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample pivots separated by at least twice the angle corresponding to ``threshold``.

    Multiple pivots in one near-duplicate cluster would spread it across unrelated posting lists.
    """
    sample_size = min(index.max_pivots, math.ceil(4 * math.sqrt(vectors.count())))
    sample = vectors.orderBy("digest").limit(sample_size).select("embedding").toArrow()
    if not sample_size:
        return np.zeros((1, 1), np.float32)
    embeddings = sample["embedding"].combine_chunks()
    points = _normalize_embeddings(
        embeddings, embeddings.value_lengths().to_numpy().max()
    ).astype(np.float32)
    max_cosine = math.cos(2 * math.acos(min(1.0, max(0.0, threshold))))
    is_eligible = np.ones(len(points), bool)
    for i, point in enumerate(points):
        if is_eligible[i]:
            is_eligible[i + 1 :] &= points[i + 1 :] @ point < max_cosine
    return points[is_eligible]


def _normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Return the L2-normalized vectors as rows, zero-padded or truncated to ``width``."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max())))
    indices = np.repeat(np.arange(len(lengths)), lengths), run_offsets(lengths)
    matrix[indices] = embeddings.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _compute_pivot_signatures(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, index: PivotIndex
) -> Iterator[pa.RecordBatch]:
    signature_length = min(index.described, len(pivots))
    for batch in batches:
        for start in range(0, len(batch), _SIGNATURE_BATCH_ROWS):
            chunk = batch.slice(start, _SIGNATURE_BATCH_ROWS)
            distances = (
                -_normalize_embeddings(chunk["embedding"], pivots.shape[1]) @ pivots.T
            )
            nearest = distances.argpartition(signature_length - 1)[:, :signature_length]
            order = np.take_along_axis(distances, nearest, 1).argsort()
            permutations = pa.array(
                list(np.take_along_axis(nearest, order, 1).astype(np.int32))
            )
            yield chunk.drop_columns("embedding").append_column("pivots", permutations)


def _retrieve_candidates(tile: pa.Table, index: PivotIndex) -> pa.Table:
    """Filter a tile to the rows that appear in at least one candidate pair."""
    return tile.filter(
        np.bincount(np.concatenate(_find_candidate_pairs(tile, index)), None, len(tile))
        > 0
    )


def _verify_candidates(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    embeddings = tile["embedding"].combine_chunks()
    unit_vectors = _normalize_embeddings(embeddings, len(embeddings[0]))
    left, right = _find_candidate_pairs(tile, index)
    is_match = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
    left, right = left[is_match], right[is_match]

    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[label_connected_components(len(ids), left, right)]
    result = pa.table(
        {"vec_id": ids, "other_id": roots, "links": degrees.astype(np.int64)}
    )
    return result.filter(degrees > 0)


def _find_candidate_pairs(
    tile: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs from the tile's low and high blocks that share enough pivots."""
    blocks = tile["block"].to_numpy()
    pivot, second_pivot, low, high = (
        tile[key][0].as_py() for key in ("pivot", "second", "low", "high")
    )
    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)
    signatures = (
        tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    indexed_pivots = signatures[:, : index.posted]

    signature_length = signatures.shape[1]
    is_candidate = _count_shared_pivots(signatures, low_rows, high_rows) >= min(
        index.min_shared, signature_length
    )
    is_candidate &= _count_shared_pivots(indexed_pivots, low_rows, high_rows) >= min(
        2, signature_length
    )
    # A pair can occur in several posting lists, so count it only under its lowest shared pivots.
    is_candidate &= (
        _count_shared_pivots(indexed_pivots, low_rows, high_rows, below=pivot) == 0
    )
    if second_pivot != _NO_SECOND_PIVOT:
        is_candidate &= (
            _count_shared_pivots(
                indexed_pivots, low_rows, high_rows, below=second_pivot
            )
            == 1
        )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    left, right = np.nonzero(is_candidate)
    return low_rows[left], high_rows[right]


def _count_shared_pivots(
    pivots: np.ndarray,
    low_rows: Sequence[int],
    high_rows: Sequence[int],
    below: int | None = None,
) -> np.ndarray:
    """Count the ``pivots`` shared by each low/high row pair, optionally only ids < ``below``."""
    membership = np.zeros((pivots.max() + 1, len(high_rows)), np.uint8)
    membership[pivots[high_rows], np.arange(len(high_rows))[:, None]] = 1
    if below is not None:
        membership[below:] = 0
    return membership[pivots[low_rows]].sum(axis=1, dtype=np.uint16)
