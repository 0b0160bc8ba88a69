"""Positional inverted index with phrase and proximity search, using native DataFrame operations.

The index is a table of postings ``(term, doc_id, position)``, where a term is the 64-bit hash of a
word with A-Z lowercased. It is partitioned by document, so building it requires no shuffle and the
posting list of a frequent word is spread across all files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from martsmith.operators.joins import skew_join
from martsmith.operators.sieve import split_by_bloom_filter, bloom_filter_join
from martsmith.workspace import IterationCheckpointer, frees_scratch, materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_REGEX = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
_MATCH_KEY = ["doc_id", "phrase_id", "start"]


def extract_words(text_col: str) -> Column:
    """Extract words as runs of ASCII letters, digits and any non-ASCII characters."""
    return regexp_extract_all(text_col, lit(_WORD_REGEX), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Index every word in ``docs`` by its zero-based position. ``doc_id`` must be unique.

    Materialize the index before searching it. Sorting partitions by term makes a long-lived index
    much smaller, but for a single search it costs more memory and time than it saves.
    """
    words_df = docs.select(
        "doc_id", posexplode(extract_words("text")).alias("position", "word")
    )
    return words_df.select(_term_hash("word"), "doc_id", "position")


@frees_scratch
def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``doc_id``, ``phrase_id`` and ``start`` for every match, including overlapping ones.

    ``phrases`` must have a unique ``phrase_id`` and a ``words`` column. Candidate start positions
    come from the posting list of each phrase's rarest word, shifted by that word's offset. The
    second-rarest word eliminates nearly all false positives, so only the remaining candidates are
    checked against the frequent words.

    With ``slop`` 0 the phrase must match exactly. Otherwise this is a proximity search: each word
    may be up to ``slop`` positions from its expected position relative to the rarest word.
    """
    probe_plans = materialize(_order_probes_by_frequency(postings, phrases))
    anchors = probe_plans.select("phrase_id", inline(F.slice("probes", 1, 1)))
    candidates = bloom_filter_join(postings, anchors, "term").select(
        "doc_id", "phrase_id", (col("position") - col("offset")).alias("start")
    )
    checkpointer = IterationCheckpointer()
    for probes in (F.slice("probes", 2, 1), F.slice("probes", 3, size("probes"))):
        required_probes = probe_plans.select("phrase_id", probes.alias("probes"))
        candidates = _intersect_postings(
            checkpointer.store(candidates), required_probes, postings, slop
        )
    return candidates.select(*_MATCH_KEY)


def _term_hash(word_col: str) -> Column:
    # ``lower`` is several times faster than ``translate``, but also changes non-ASCII letters.
    lowercased = when(octet_length(word_col) == length(word_col), lower(word_col))
    return xxhash64(
        lowercased.otherwise(translate(word_col, _UPPER, _UPPER.lower()))
    ).alias("term")


def _order_probes_by_frequency(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Collect each phrase's terms and offsets into ``probes``, by ascending index frequency."""
    terms = phrases.select("phrase_id", posexplode("words").alias("offset", "word"))
    terms = materialize(terms.select("phrase_id", "offset", _term_hash("word")))
    filtered_postings, _ = split_by_bloom_filter(postings, terms, "term")
    frequencies = filtered_postings.groupBy("term").agg(count("*").alias("frequency"))
    probe = struct(zeroifnull("frequency").alias("frequency"), "offset", "term")
    joined_df = skew_join(terms, frequencies, "term", "left")
    return joined_df.groupBy("phrase_id").agg(
        sort_array(collect_list(probe)).alias("probes")
    )


def _intersect_postings(
    candidates: DataFrame, required_probes: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the ``candidates`` for which all of the phrase's ``required_probes`` match a posting."""
    filtered_postings, _ = split_by_bloom_filter(
        postings, required_probes.select(inline("probes")), "term"
    )
    filtered_postings, _ = split_by_bloom_filter(
        filtered_postings, candidates, "doc_id"
    )
    if slop:
        position_range = sequence(col("position") - slop, col("position") + slop)
        filtered_postings = filtered_postings.withColumn(
            "position", explode(position_range)
        )
    expected_df = skew_join(candidates, required_probes, "phrase_id").select(
        *_MATCH_KEY, inline("probes")
    )
    expected_df = expected_df.withColumn("position", col("start") + col("offset"))
    missing_df = expected_df.join(
        filtered_postings, ["doc_id", "position", "term"], "left_anti"
    )
    return candidates.join(missing_df.select(*_MATCH_KEY), _MATCH_KEY, "left_anti")
