"""Candidate generation for a set similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree
node uses its hash to select a MinHash sketch position and splits its documents by the token at that
position, so similar documents tend to share nodes while dissimilar ones quickly diverge. Node sizes
are computed every few levels. Small nodes are compared exhaustively. Large nodes are expanded into
enough subtrees to compensate for the pairs at the threshold that each subtree separates.

The forest has enough independent trees for such a pair to share at least three nodes at every depth
with high probability. A document in fewer large nodes than that, for example because of a single
common passage, can therefore be pruned from further passes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from martsmith.llm.arrays import (
    label_connected_components,
    run_offsets,
    batch_slices,
    splitmix64,
)
from martsmith.llm.shingles import SKETCH_TOKENS, TOKEN_DTYPE
from martsmith.operators.frames import union_by_name
from martsmith.operators.sieve import bloom_filter_join
from martsmith.workers import map_batches
from martsmith.workspace import frees_scratch, materialize

_LEVELS_PER_PASS = 4
_PASSES = 2
_MIN_SHARED_NODES = 3
# Fraction of the false negative budget allocated to sketch comparison.
_SKETCH_MISS_RATE = 0.01
_COMPARE_BATCH_ROWS = 1 << 13


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find pairs at Jaccard similarity ``threshold`` with probability ``recall``.

    The guarantee holds even if a pair never reaches a leaf. Recall is much higher for pairs that
    are more similar or that reach a node of at most ``leaf_size`` documents early.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 64

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "expected a threshold from 0.5 to 1 and a recall between 0 and 1"
            )

    @property
    def subtrees(self) -> int:
        return max(2, math.ceil(self.threshold**-_LEVELS_PER_PASS))

    @property
    def trees(self) -> int:
        def estimate_miss_rate(num_trees: int) -> float:
            return sum(
                self._too_few([num_trees] + [self.subtrees] * n) for n in range(_PASSES)
            )

        max_miss_rate = (1 - self.recall) * (1 - _SKETCH_MISS_RATE)
        return next(
            num_trees
            for num_trees in count(_MIN_SHARED_NODES)
            if estimate_miss_rate(num_trees) <= max_miss_rate
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens for two sketches in a leaf to be a candidate pair."""
        max_miss_rate = (1 - self.recall) * _SKETCH_MISS_RATE
        return int(self._agreement_odds().cumsum().searchsorted(max_miss_rate))

    def _too_few(self, trees_per_pass: list[int]) -> float:
        """Return the probability that a pair at the threshold ends with at most two shared nodes.

        All trees use the same sketches, so the result is averaged over the distribution of
        matching token counts.
        """
        p_collision = (np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS) ** _LEVELS_PER_PASS
        p0, p1, p2 = 0, 1, 0
        for n in reversed(trees_per_pass):
            p0 = 1 - p_collision * (1 - p0)
            p1 = p_collision * p1
            p2 = p_collision * p2
            p2 = n * p2 * p0 ** (n - 1) + math.comb(n, 2) * p1**2 * p0 ** (n - 2)
            p0, p1 = p0**n, n * p1 * p0 ** (n - 1)
        return self._agreement_odds() @ (p0 + p1 + p2)

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of matching token counts for a pair at the threshold."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        coefficients = np.array(
            [math.comb(SKETCH_TOKENS, k) for k in match_counts], float
        )
        return (
            coefficients
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_TOKENS - match_counts)
        )


@frees_scratch
def candidate_groups(sketched: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return overlapping groups covering all candidate pairs, as ``doc_id`` and group ``leader``.

    ``sketched`` is a materialized table of ``doc_id`` and ``sketch``. Within a leaf, documents
    connected by similar sketches form one ``cluster``. A node that is still oversized at the
    maximum depth is returned in full with a null ``cluster``, so no group is truncated.
    """
    active_docs = sketched.select(
        "doc_id", "sketch", array(lit(0).cast("long")).alias("nodes")
    )
    # First-pass paths cover every document and are cheaper to compute twice than to materialize.
    # Later passes produce few paths.
    paths = _descend_trees(active_docs, forest.trees)
    leaf_dfs = []
    for depth in range(_PASSES):
        if depth:
            paths = materialize(_descend_trees(active_docs, forest.subtrees))
        shared_paths = bloom_filter_join(
            paths, materialize(_find_shared_nodes(paths, forest)), "node"
        )
        is_leaf = col("is_leaf")
        nodes_by_doc = shared_paths.groupBy("doc_id").agg(
            collect_list(when(is_leaf, col("node"))).alias("leaves"),
            collect_list(when(~is_leaf, col("node"))).alias("nodes"),
            collect_set(when(~is_leaf, col("leader"))).alias("leaders"),
        )
        # Most documents share no nodes at this point, so avoid shuffling their sketches.
        sketches = active_docs.select("doc_id", "sketch")
        assigned_docs = materialize(
            bloom_filter_join(sketches, materialize(nodes_by_doc), "doc_id")
        )
        leaf_dfs.append(
            assigned_docs.select("doc_id", "sketch", explode("leaves").alias("node"))
        )
        active_docs = assigned_docs.filter(size("nodes") >= _MIN_SHARED_NODES)
        if active_docs.isEmpty():
            break
    oversized_groups = active_docs.select("doc_id", explode("leaders").alias("leader"))
    return union_by_name(
        _compare_leaves(union_by_name(*leaf_dfs), forest), oversized_groups
    )


def _descend_trees(docs: DataFrame, num_trees: int) -> DataFrame:
    """Return the ``node`` each ``doc_id`` reaches in one pass of each tree under its ``nodes``."""
    tree_ids = explode(sequence(lit(1), lit(num_trees))).alias("tree")
    roots = docs.select("doc_id", "sketch", explode("nodes").alias("node")).select(
        "*", tree_ids
    )
    paths = roots.withColumn("node", xxhash64("node", "tree"))
    position = pmod("node", lit(SKETCH_TOKENS)).cast("int")
    token = substring(
        "sketch", position * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
    )
    for _ in range(_LEVELS_PER_PASS):
        paths = paths.withColumn("node", xxhash64("node", token))
    return paths.select("doc_id", "node")


def _find_shared_nodes(paths: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return nodes with multiple documents, deduplicating leaves that have the same members."""
    node_stats = paths.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("leader"),
        bit_xor(xxhash64("doc_id")).alias("content"),
    )
    is_leaf = col("size") <= forest.leaf_size
    dedup_key = when(is_leaf, col("content")).otherwise(col("node"))
    grouped = node_stats.filter("size > 1").groupBy(
        dedup_key, "leader", is_leaf.alias("is_leaf")
    )
    return grouped.agg(F.min("node").alias("node")).select("node", "leader", "is_leaf")


def _compare_leaves(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    # Repartition first: leaf members rarely share a partition, so map-side aggregation is wasted.
    grouped = members.repartition("node").groupBy("node")
    sorted_members = sort_array(collect_list(struct("doc_id", "sketch")))
    leaves = grouped.agg(sorted_members.alias("members"))
    compare = partial(_find_similar_sketches, least_agreement=forest.least_agreement)
    return map_batches(
        leaves, compare, "doc_id long, leader long, cluster long"
    ).distinct()


def _find_similar_sketches(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Cluster each leaf by comparing sketches at lags 1, 2, 3, ..., vectorized across leaves."""
    for batch in batches:
        leaf_sizes = batch["members"].value_lengths().to_numpy()
        for leaf_slice in batch_slices(leaf_sizes, _COMPARE_BATCH_ROWS):
            doc_ids, sketches = batch["members"][leaf_slice].flatten().flatten()
            ids = doc_ids.to_numpy()
            tokens = np.frombuffer(b"".join(sketches.to_pylist()), TOKEN_DTYPE).reshape(
                len(ids), -1
            )
            offsets = run_offsets(leaf_sizes[leaf_slice])
            pairs = []
            for lag in range(1, offsets.max() + 1):
                indices = np.flatnonzero(offsets >= lag)
                match_counts = np.count_nonzero(
                    tokens[indices] == tokens[indices - lag], axis=1
                )
                indices = indices[match_counts >= least_agreement]
                pairs.append([indices - lag, indices])
            roots = label_connected_components(len(ids), *np.hstack(pairs))
            # Derive cluster IDs from member IDs so that clusters can be deduplicated across trees.
            cluster_ids = np.zeros(len(ids), np.int64)
            np.bitwise_xor.at(cluster_ids, roots, splitmix64(ids).view(np.int64))
            assignments = pa.record_batch(
                {"doc_id": ids, "leader": ids[roots], "cluster": cluster_ids[roots]}
            )
            yield assignments.filter(pa.array(np.bincount(roots)[roots] > 1))
