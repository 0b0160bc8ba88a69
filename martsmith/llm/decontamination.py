"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from martsmith.llm.corpus import deduplicate_by_key
from martsmith.llm.positional_index import build_postings, find_phrases, extract_words
from martsmith.operators.joins import skew_join
from martsmith.operators.sieve import bloom_filter_join
from martsmith.workspace import frees_scratch, materialize

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``words`` for each item's distinct sliding windows.

    Windows are ``window_words`` words long. A shorter item produces one window, and an item with
    no words or null text produces none.
    """
    items = benchmark.select("item_id", extract_words("text").alias("all")).filter(
        size("all") > 0
    )
    max_start = greatest(size("all") - window_words + 1, lit(1))
    window_starts = items.withColumn("first", explode(sequence(lit(1), max_start)))
    words = F.slice("all", col("first"), window_words)
    windows = window_starts.select(
        "item_id", xxhash64(words).alias("phrase_id"), words.alias("words")
    )
    return windows.distinct()


@frees_scratch
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return one row per document summarizing the benchmark windows found in its full text.

    ``n_words`` is the document's word count and ``n_hit`` is the number of words covered by a
    match. ``spans`` holds the merged ranges of matched words (end exclusive), and ``item_ids``
    holds the sorted IDs of the matched benchmark items. A positive ``slop`` also matches windows
    with shifted word positions; see ``find_phrases``.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, and those with a null
    ``doc_id`` are dropped. An item with a null ID produces matches but is omitted from
    ``item_ids``. Other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    postings = materialize(build_postings(docs))
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    phrases = windows.select("phrase_id", "words").distinct()
    matches = find_phrases(postings, phrases, slop)

    word_counts = postings.groupBy("doc_id").agg(count("*").alias("n_words"))
    matched_windows = skew_join(
        matches.select("doc_id", "phrase_id").distinct(), windows, "phrase_id"
    )
    matched_items = matched_windows.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    report = docs.select("doc_id")
    for summary_df in (
        word_counts,
        _merge_match_spans(matches, phrases),
        matched_items,
    ):
        report = report.join(summary_df, "doc_id", "left")

    # Clamp spans to the document bounds: with slop, a match can extend past either end.
    spans = transform(
        coalesce("spans", array()),
        lambda span: struct(
            greatest(span["start"], lit(0)).cast("long").alias("start"),
            least(span["end"], "n_words").alias("end"),
        ),
    )
    matched_word_count = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return report.select(
        "doc_id",
        zeroifnull("n_words").alias("n_words"),
        matched_word_count.alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


@frees_scratch
def contaminated_ids(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return each ``doc_id`` that ``contamination`` flags, without computing counts or spans."""
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    phrases = (
        build_benchmark_windows(benchmark, window_words)
        .select("phrase_id", "words")
        .distinct()
    )
    matches = find_phrases(materialize(build_postings(docs)), phrases, slop)
    return matches.select("doc_id").distinct()


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop contaminated documents. Other rows, including those with a null ID, are unchanged."""
    contaminated_df = contaminated_ids(docs, benchmark, window_words, slop)
    return bloom_filter_join(docs, contaminated_df, "doc_id", "left_anti")


def _merge_match_spans(matches: DataFrame, phrases: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans for each document."""
    phrase_lengths = phrases.select("phrase_id", size("words").alias("size"))
    match_spans = skew_join(matches, phrase_lengths, "phrase_id").select(
        "doc_id", "start", (col("start") + col("size")).alias("end")
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        match_spans.withColumn("opening", new_span_start)
        .select("doc_id", F.max("opening").over(window_spec).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
