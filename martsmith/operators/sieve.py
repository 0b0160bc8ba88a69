"""Bloom filter joins, which reduce shuffling when most rows of a large table have no match.

The other side's keys are hashed into a blocked Bloom filter. It has at most ``WORDS`` 64-bit
words regardless of key count, so it is safe to broadcast. Only rows that pass the filter enter
the actual join. More keys raise the false positive rate but do not change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from martsmith.operators.frames import union_by_name
from martsmith.operators.joins import cast_to_common_type, skew_join

WORDS = 1 << 21


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible ``key`` matches in ``build_df`` and definite non-matches."""
    digest = xxhash64(cast_to_common_type(rows, build_df, key))
    index = pmod(digest, lit(WORDS))
    mask = _build_bloom_mask(digest)
    bloom_df = build_df.groupBy(index.alias("_sieve_word")).agg(
        bit_or(mask).alias("_sieve_bits")
    )
    probed_df = rows.join(broadcast(bloom_df), index == bloom_df["_sieve_word"], "left")
    might_match = bloom_df["_sieve_bits"].bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed_df.filter(condition).drop(
            bloom_df["_sieve_word"], bloom_df["_sieve_bits"]
        )
        for condition in (might_match, ~might_match)
    )


def bloom_filter_join(
    rows: DataFrame, build_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a Bloom-filtered inner, left, semi or anti join. Both inputs should be materialized:
    ``build_df`` is scanned twice, as is ``rows`` for left and anti joins."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, build_df, key)
    joined_df = skew_join(candidates_df, build_df, key, how)
    return (
        union_by_name(unmatched_df, joined_df)
        if how in ("left", "left_anti")
        else joined_df
    )


def _build_bloom_mask(digest: Column) -> Column:
    """Return a 64-bit mask with up to three bits set, chosen by the top 18 bits of ``digest``."""
    first, second, third = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(digest, offset).bitwiseAND(63).cast("int"),
        )
        for offset in (46, 52, 58)
    )
    return first.bitwiseOR(second).bitwiseOR(third)
