"""Near-duplicate text detection using a Chosen Path join, verified on the full shingle sets.

Documents with identical shingle sets are deduplicated first. The join's candidates connect the rest
into candidate clusters (the ``family`` column), and only the texts of their members are fetched and
compared. No step emits all pairs in a group: each task returns a spanning forest of the edges it
has verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)
from xxhash import xxh3_128_digest

from martsmith.llm.arrays import label_connected_components, batch_slices
from martsmith.llm.chosen_path import ChosenPathForest, candidate_groups
from martsmith.llm.corpus import deduplicate_by_key, utf8_bytes
from martsmith.llm.shingles import (
    compute_intersection_sizes,
    build_shingle_sets,
    compute_minhash_sketches,
)
from martsmith.llm.tiles import block_for_id, replicate_to_tiles
from martsmith.operators.components import find_component_roots
from martsmith.operators.frames import union_by_name
from martsmith.operators.joins import semi_join, skew_join
from martsmith.operators.sieve import bloom_filter_join
from martsmith.workers import map_batches, map_groups
from martsmith.workspace import frees_scratch, materialize

_SKETCH_BATCH_BYTES = 1 << 19
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch binary"
_VERIFIED_EDGES_SCHEMA = "family long, doc_id long, other_id long, in_core boolean"


@dataclass(frozen=True)
class SimilarityConfig(ChosenPathForest):
    """Configuration for near-duplicate text detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``threshold``.

    Each task verifies two blocks at a time, each limited to about ``block_docs`` texts or
    ``block_shingles`` shingles, whichever is reached first. Candidate clusters with more than
    ``family_blocks`` blocks are verified group by group. These limits never drop candidates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_docs: int = 768
    block_shingles: int = 1 << 20
    family_blocks: int = 16


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (minimum id in the
    component) and ``kept`` (true for the document with that id).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
    width yields one shingle; null and blank texts yield none and match nothing. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and extra columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    texts = deduplicate_by_key(texts, "doc_id", "text")
    compute_sketches = partial(_sketch_batches, width=similarity.shingle_words)
    sketches = materialize(map_batches(texts, compute_sketches, _SKETCH_SCHEMA))
    distinct_df = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "sketch"
    )
    distinct_df = materialize(distinct_df.agg(F.min("doc_id").alias("doc_id")))

    members = _build_candidate_clusters(
        candidate_groups(distinct_df, similarity), distinct_df, similarity
    )
    members = materialize(bloom_filter_join(texts, members, "doc_id"))
    components = find_component_roots(_find_verified_edges(members, similarity))
    digest_components = distinct_df.join(
        components, distinct_df["doc_id"] == components["node"], "left"
    ).select("digest", coalesce("root", "doc_id").alias("root"))
    component_id = coalesce("root", "doc_id")
    return skew_join(sketches, digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, plus all rows with a null ``doc_id``."""
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        near_duplicate_groups(unique_docs, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    deduplicated_df = bloom_filter_join(
        unique_docs, duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated_df.unionByName(docs.filter(isnull("doc_id")))


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]), _SKETCH_BATCH_BYTES
        ):
            shingle_sets = list(
                build_shingle_sets(batch["text"][row_slice].to_pylist(), width)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxh3_128_digest, shingle_sets)),
                    "sketch": [
                        sketch.tobytes()
                        for sketch in compute_minhash_sketches(shingle_sets)
                    ],
                }
            )


def _build_candidate_clusters(
    candidates: DataFrame, distinct_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member's ``doc_id``, ``n_shingles``, ``family`` and block count (``blocks``).

    Overlapping candidate groups are merged into one ``family`` so that each text is fetched once.
    However, loosely related texts can chain into an oversized component in which few pairs are
    candidates. Such a component is split back into its dense groups (null ``cluster``) and the
    ``cluster`` groups that are not contained in a single dense group.
    """

    def merge_overlapping_groups(groups: DataFrame) -> DataFrame:
        roots = find_component_roots(groups.select("doc_id", "leader"))
        return roots.union(roots.select("root", "root").distinct()).toDF(
            "doc_id", "family"
        )

    def with_block_counts(members: DataFrame) -> DataFrame:
        members = members.join(distinct_df.select("doc_id", "n_shingles"), "doc_id")
        block_counts = members.groupBy("family").agg(
            _block_count(lit(True), similarity).alias("blocks")
        )
        return materialize(skew_join(members, block_counts, "family"))

    members = with_block_counts(merge_overlapping_groups(candidates))
    is_oversized = col("blocks") > similarity.family_blocks
    if members.filter(is_oversized).isEmpty():
        return members
    subgroups = semi_join(candidates, members.filter(is_oversized), "doc_id")
    dense_groups = merge_overlapping_groups(subgroups.filter(isnull("cluster")))
    clusters = subgroups.filter(isnotnull("cluster")).join(
        dense_groups, "doc_id", "left"
    )
    group_id = coalesce("family", "doc_id")
    cluster_flags = clusters.groupBy("cluster").agg(
        (F.min(group_id) < F.max(group_id)).alias("is_mixed")
    )
    mixed_clusters = semi_join(
        clusters, cluster_flags.filter("is_mixed"), "cluster"
    ).select("doc_id", "cluster")
    return union_by_name(
        members.filter(~is_oversized),
        with_block_counts(dense_groups.union(mixed_clusters)),
    )


def _find_verified_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a spanning forest of all true matches within each candidate cluster.

    Each block is first compared with itself and with block 0. This fully resolves single-block
    clusters and connects most members of a large cluster into one *core* component. Core members
    need no further edges between them, so only non-core members are then compared with all blocks.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select("family", "low", "high", "block", "doc_id", "text")
        verify = partial(_verify_tile, similarity=similarity)
        return map_groups(
            tiles, ["family", "low", "high"], verify, _VERIFIED_EDGES_SCHEMA
        )

    blocked_df = members.withColumn("block", block_for_id("doc_id", col("blocks")))
    num_paired_blocks = when(col("block") == 0, col("blocks")).otherwise(1)
    edges = materialize(verify_tiles(replicate_to_tiles(blocked_df, num_paired_blocks)))
    multi_block_df = members.filter("blocks > 1")
    if not multi_block_df.isEmpty():
        core_members = (
            edges.filter("in_core").select("family", "doc_id", "in_core").distinct()
        )
        edges = union_by_name(
            edges,
            verify_tiles(
                _build_non_core_tiles(multi_block_df, core_members, similarity)
            ),
        )
    return edges.select("doc_id", "other_id")


def _build_non_core_tiles(
    members: DataFrame, core_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair non-core members with each other and with ``core_members``."""
    flagged_df = members.join(core_members, ["doc_id", "family"], "left")
    is_non_core = isnull("in_core")
    non_core_blocks = col("outer")
    core_blocks = col("inner")
    block_counts = flagged_df.groupBy("family").agg(
        _block_count(is_non_core, similarity).alias("outer"),
        _block_count(~is_non_core, similarity).alias("inner"),
    )
    block = when(is_non_core, block_for_id("doc_id", non_core_blocks)).otherwise(
        non_core_blocks + block_for_id("doc_id", core_blocks)
    )
    blocked_df = skew_join(
        flagged_df, block_counts.filter(non_core_blocks > 0), "family"
    ).withColumn("block", block)
    return replicate_to_tiles(
        blocked_df,
        when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks),
    )


def _block_count(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of blocks needed for the group members that satisfy ``condition``."""
    num_docs = count_if(condition)
    num_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(
            num_docs / similarity.block_docs, num_shingles / similarity.block_shingles
        )
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Map each document to the minimum id reachable within the tile, and flag core members.

    The core is seeded from the largest component within block 0, which is the same in every tile
    containing that block.
    """
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    shingle_sets = list(
        build_shingle_sets(tile["text"].to_pylist(), similarity.shingle_words)
    )
    sizes = np.array(list(map(len, shingle_sets)))
    # Test common / (a + b - common) >= p / q in integers so pairs exactly at the threshold match.
    p, q = Fraction(similarity.threshold).limit_denominator(10**6).as_integer_ratio()
    is_match = compute_intersection_sizes(shingle_sets) * np.int64(
        p + q
    ) >= np.add.outer(p * sizes, p * sizes)
    left, right = np.nonzero(np.triu(is_match, 1))
    roots = label_connected_components(len(ids), left, right)

    in_first_block = tile["block"].to_numpy() == 0
    is_first_block_edge = in_first_block[left] & in_first_block[right]
    core_seed = np.bincount(
        label_connected_components(
            len(ids), left[is_first_block_edge], right[is_first_block_edge]
        ),
        in_first_block,
    ).argmax()
    in_core = (roots == roots[core_seed]) & in_first_block.any()
    return pa.table(
        {
            "family": tile["family"],
            "doc_id": ids,
            "other_id": ids[roots],
            "in_core": in_core,
        }
    )
