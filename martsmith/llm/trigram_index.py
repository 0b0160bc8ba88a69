"""A trigram inverted index over documents, using native DataFrame operations."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from martsmith.llm.trigram_query import TrigramClause

# Texts are indexed in overlapping chunks of this many bytes to keep array sizes bounded.
_CHUNK_BYTES = 1 << 14


def build_trigram_postings(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct ``(trigram, doc_id)`` pairs of the lowercased texts.

    Pass ``only`` to index a subset of trigrams. Each trigram is stored as the hash of its three
    bytes. Persist a full index to try new patterns without scanning every text.
    """
    texts = docs.select("doc_id", lower("text").cast("binary").alias("bytes"))
    chunks = texts.select("*", _places("bytes", _CHUNK_BYTES)).select(
        "doc_id", substring("bytes", "place", _CHUNK_BYTES + 2).alias("piece")
    )
    postings = chunks.select("*", _places("piece", 1)).select(
        xxhash64(substring("piece", "place", 3)).alias("trigram"), "doc_id"
    )
    if only is not None:
        postings = postings.filter(
            col("trigram").isin([_hash_trigram(trigram) for trigram in sorted(only)])
        )
    return postings.distinct()


def collect_query_trigrams(queries: Mapping[str, Sequence[TrigramClause]]) -> set[str]:
    alternatives = (
        alternative
        for query in queries.values()
        for clause in query
        for alternative in clause
    )
    return set().union(*alternatives)


def find_candidates(
    postings: DataFrame, queries: Mapping[str, Sequence[TrigramClause]]
) -> DataFrame:
    """Return each ``doc_id`` that matches a query, with the matching query names in ``meets``.

    The posting lists of all queries are grouped by document in one pass, which avoids collecting
    a frequent trigram's postings in a single task.
    """
    is_query_trigram = col("trigram").isin(
        [_hash_trigram(trigram) for trigram in sorted(collect_query_trigrams(queries))]
    )
    doc_trigrams = (
        postings.filter(is_query_trigram)
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("held"))
    )
    matched_names = (
        when(_build_match_condition(query), lit(name))
        for name, query in queries.items()
    )
    doc_matches = doc_trigrams.select(
        "doc_id", array_compact(array(*matched_names)).alias("meets")
    )
    return doc_matches.filter(size("meets") > 0)


def _places(column: str, step: int) -> Column:
    last_start = greatest(length(column) - 2, lit(1))
    return explode_outer(sequence(lit(1), last_start, lit(step))).alias("place")


def _hash_trigram(trigram: str) -> Column:
    return xxhash64(lit(trigram.encode()))


def _build_match_condition(query: Sequence[TrigramClause]) -> Column:
    def contains_all(trigrams: frozenset[str]) -> Column:
        return reduce(
            and_,
            (
                array_contains("held", _hash_trigram(trigram))
                for trigram in sorted(trigrams)
            ),
        )

    return reduce(
        and_,
        (
            reduce(or_, map(contains_all, sorted(clause, key=sorted)))
            for clause in query
        ),
    )
