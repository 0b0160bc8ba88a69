"""Mix sources to target weights by systematic sampling, using native DataFrame operations.

All documents in a source have the same expected number of copies: the source's target divided by
its size. The cumulative sum of expected copies, shifted by a random per-source offset, assigns each
document an interval, and the document is sampled once per integer in that interval. Documents are
sorted by size, so a source's sampled word count differs from its target by less than the length of
its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from martsmith.llm.corpus import deduplicate_by_key
from martsmith.operators.joins import skew_join
from martsmith.operators.running import group_sum, sum_before, with_running_aggregates
from martsmith.workspace import frees_scratch, materialize

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18,12)"


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text_col, lit(r"\S+"))).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked_df = with_running_aggregates(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        rank=sum_before(lit(1)),
    )
    weight = get(
        lit(list(map(float, weight_cycle))),
        (col("rank") % len(weight_cycle)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


@frees_scratch
def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (in words), ``source_size``,
    the source's ``target`` and the number of ``copies``.

    A total of ``budget`` times the corpus word count is allocated according to ``weights``, a
    table of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the source
    size; the excess is redistributed, or left unused if all sources are capped. Sources without a
    positive weight or without any words are not sampled.

    Null is treated as a separate source, and null text has size 0. Rows with a null ``doc_id`` are
    dropped, the rest are deduplicated by ``doc_id``, and extra columns are ignored. The result is
    deterministic for a given ``seed``.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    doc_sizes = deduplicate_by_key(doc_sizes, "doc_id", "size", "source")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(_allocate_budget(source_sizes, weights, budget, max_epochs))

    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    order_by = [desc("size"), xxhash64("doc_id", lit(seed)), "doc_id"]
    docs_with_targets = skew_join(doc_sizes, targets, "source", null_matches=True)
    cumulative_df = with_running_aggregates(
        docs_with_targets, ["source"], order_by, before=sum_before(expected_copies)
    )
    offset = (pmod(xxhash64("source", lit(seed)), lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    interval_start = col("before") + offset
    copies = (floor(interval_start + expected_copies) - floor(interval_start)).cast(
        "int"
    )
    return cumulative_df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` in ``plan``; unmatched rows appear once."""
    packed_df = docs.select("doc_id", struct("*").alias("row"))
    # The plan grows with the corpus, so don't broadcast it. A shuffle hash join avoids sorting
    # the texts.
    copy_counts = plan.select("doc_id", "copies").hint("shuffle_hash")
    joined_df = skew_join(packed_df, copy_counts, "doc_id", "left")
    repeats = array_repeat(lit(True), coalesce("copies", lit(1)))
    return joined_df.select("row", explode(repeats)).select("row.*")


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget across sources with the water-filling algorithm.

    Each target is ``min(capacity, weight * level)`` at the level that exhausts the budget. Sources
    saturate in order of capacity per weight, so that level is the maximum of the levels obtained
    by assuming the first 0, 1, 2, ... sources are saturated."""
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weighted_df = materialize(
        skew_join(source_sizes, weights, "source", "left", null_matches=True)
    )
    word_budget = budget * (weighted_df.agg(F.sum("source_size")).first()[0] or 0)
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    cumulative_df = with_running_aggregates(
        weighted_df.filter(weight.isNotNull()),
        [],
        [capacity / weight, "source"],
        size_before=sum_before(col("source_size")),
        weight_before=sum_before(weight),
        all_weight=group_sum(weight),
    )
    remaining_words = word_budget - col("size_before") * float(max_epochs)
    remaining_weight = greatest(col("all_weight") - col("weight_before"), weight)
    level = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(capacity, zeroifnull(weight) * level)
    return weighted_df.select("source", "source_size", target.alias("target"))
