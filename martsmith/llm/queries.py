"""Per-row reports that run each corpus operator on a table directory with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    get,
    inline,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from martsmith.llm.corpus import is_held_out, read_corpus_table, utf8_bytes
from martsmith.llm.decontamination import contamination
from martsmith.llm.embedding_dedup import embedding_groups
from martsmith.llm.language import train_language_model, with_language
from martsmith.llm.mixing import assign_cyclic_weights, plan_mix
from martsmith.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from martsmith.llm.secret_scan import BASE_RULES, RULES, Rule, find_secrets
from martsmith.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from martsmith.llm.token_store import read_token_store, write_token_store
from martsmith.llm.tokenization import Encoding
from martsmith.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from martsmith.llm.warc_captures import assemble_captures, get_field_value, read_records
from martsmith.llm.warc_writer import PAGE_ID_FIELD, write_archives
from martsmith.operators.frames import filter_not_null, union_by_name
from martsmith.operators.joins import skew_join
from martsmith.workspace import materialize, resolve_output_dir

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"

_ID_BYTES = 8


def build_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_corpus_table(spark, sf_dir, "documents"), labels)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scored_df = with_toxicity(docs, build_toxicity_model(spark, sf_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    report = contamination(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and digest."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    rule_rank = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    span = struct(
        "start", rule_rank, concat_ws(":", "kind", "start", "end").alias("text")
    )

    def format_spans(rules: Sequence[Rule]) -> Column:
        matching_span = when(col("kind").isin([rule.kind for rule in rules]), span)
        return array_join(sort_array(collect_list(matching_span))["text"], ",")

    counts = (
        count_if(col("kind") == rule.kind).alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    )
    doc_ids = filter_not_null(docs, "doc_id").select("doc_id").distinct()
    matches_by_doc = doc_ids.join(find_secrets(docs), "doc_id", "left").groupBy(
        "doc_id"
    )
    digest = sha2(format_spans(BASE_RULES), 256).alias("base_sha256")
    return matches_by_doc.agg(*counts, digest, format_spans(RULES).alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether its label was held out."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions = with_language(docs, train_language_model(docs.filter(~is_held_out())))
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the embeddings within each label at a cosine similarity of 0.93 or higher."""
    return embedding_groups(
        read_corpus_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    doc_sizes = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(utf8_bytes("text")).cast("long") + _ID_BYTES).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", build_uniform_layout(SHARDS + 1))
    return assign_shards(doc_sizes, build_uniform_layout(SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back to report how each is stored."""
    files = write_archives(
        read_corpus_table(spark, sf_dir, "pages"), resolve_output_dir(spark, out_dir)
    )
    captures = assemble_captures(read_records(files, keep_payloads=False))
    page_id = get_field_value(get("metadata", 0), PAGE_ID_FIELD).cast("long")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = captures.select(page_id.alias("page_id"), inline("responses"))
    responses = materialize(responses.select(*columns, "record_id", "refers_to"))

    originals = responses.select(
        col("record_id").alias("link"), col("page_id").alias("first")
    )
    revisits = filter_not_null(responses, "refers_to").withColumnRenamed(
        "refers_to", "link"
    )
    return union_by_name(
        responses.filter(isnull("refers_to")).select(*columns),
        skew_join(revisits, originals, "link").select(
            *columns, col("first").alias("refers_to")
        ),
    )


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.85 or higher."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(threshold=0.85))


def stored_tokens(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back to report each one's location.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    encoding = Encoding.from_file(tokenizer_path, end_id=1, by_word=True)
    store_dir = resolve_output_dir(spark, out_dir)
    write_token_store(
        read_corpus_table(spark, sf_dir, "documents"), store_dir, encoding
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = build_mix_plan(read_corpus_table(spark, sf_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )
