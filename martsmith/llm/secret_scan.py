"""Regex-based credential scanning with a trigram prefilter, using native DataFrame operations.

Each rule's pattern is converted to a Boolean trigram query, and the regex runs only on documents
that match that query. Rules with no required trigrams run on all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    inline_outer,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from martsmith.llm.corpus import deduplicate_by_key
from martsmith.llm.trigram_index import (
    build_trigram_postings,
    find_candidates,
    collect_query_trigrams,
)
from martsmith.llm.trigram_query import extract_required_trigrams
from martsmith.operators.frames import union_by_name
from martsmith.operators.sieve import bloom_filter_join
from martsmith.workspace import frees_scratch, materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` is a Java regex that must not match empty text. ``group``
    captures the secret and must end the match. Secrets shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIzaSy[A-Za-z0-9_-]{33}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer\x20([A-Za-z0-9._~+/-]{24,}=*)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


@frees_scratch
def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Scan the full texts and return one row per match: ``doc_id``, ``kind``, ``start``, ``end``
    and ``secret_start``. Offsets are 0-based code points, end exclusive. Secret values are omitted.

    Each rule yields its leftmost non-overlapping matches; matches of different rules may overlap.
    ``postings`` is a prebuilt trigram index of ``docs``; if omitted, only the required posting
    lists are built. Null and empty texts have no matches. Rows with a null ``doc_id`` are dropped,
    the rest are deduplicated by ``doc_id``, and other columns are ignored.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("expected one or more rules, each of a different kind")
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := extract_required_trigrams(rule.pattern))
    }

    match_dfs = []
    if unindexed_rules := [rule for rule in rules if rule.kind not in queries]:
        all_docs = docs.withColumn(
            "meets", lit([rule.kind for rule in unindexed_rules])
        )
        match_dfs.append(_extract_matches(all_docs, unindexed_rules))
    if queries:
        if postings is None:
            postings = build_trigram_postings(
                docs, only=collect_query_trigrams(queries)
            )
        candidates = bloom_filter_join(
            docs, materialize(find_candidates(postings, queries)), "doc_id"
        )
        match_dfs.append(
            _extract_matches(
                candidates, [rule for rule in rules if rule.kind in queries]
            )
        )

    running_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    with_offsets = union_by_name(*match_dfs).withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    return with_offsets.filter(col("secret_length") >= col("min_length")).select(
        "doc_id",
        "kind",
        (col("end") - col("length")).alias("start"),
        "end",
        (col("end") - col("secret_length")).alias("secret_start"),
    )


def _extract_matches(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the lengths of each match, its secret and the preceding ``gap``, without any text."""
    by_rule = candidates.select(
        "doc_id", inline_outer(array(*map(_rule_matches, rules)))
    )
    exploded = by_rule.select("*", posexplode("matches").alias("number", "match"))
    return exploded.select("doc_id", "kind", "min_length", "number", "match.*")


def _rule_matches(rule: Rule) -> Column:
    def lengths(texts: Column) -> Column:
        return transform(texts, lambda text: length(text))

    # The text after the last match adds a trailing gap, which has no secret and is filtered out.
    matches = arrays_zip(
        lengths(split("text", rule.pattern)).alias("gap"),
        lengths(regexp_extract_all("text", lit(rule.pattern), 0)).alias("length"),
        lengths(regexp_extract_all("text", lit(rule.pattern), rule.group)).alias(
            "secret_length"
        ),
    )
    return when(
        array_contains("meets", rule.kind) & col("text").rlike(rule.pattern),
        struct(
            lit(rule.kind).alias("kind"),
            lit(rule.min_length).alias("min_length"),
            matches.alias("matches"),
        ),
    )
