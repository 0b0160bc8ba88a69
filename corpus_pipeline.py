"""From raw documents to a sharded training mix, in five stages.

Each stage consumes the full output of the previous one and is checkpointed as Parquet to shared
storage, so losing an executor only requires rerunning its tasks from the current stage.

Null and empty texts pass all three filters. Rows with a null ``doc_id`` go through the toxicity
filter and are otherwise passed through once. The second stage deduplicates identical rows. Extra
columns are preserved, except ``shard`` and ``slot``, which the last stage overwrites. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from martsmith.llm.corpus import read_corpus_table
from martsmith.llm.decontamination import drop_contaminated
from martsmith.llm.mixing import apply_mix
from martsmith.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from martsmith.llm.queries import SHARDS, build_mix_plan, build_toxicity_model
from martsmith.llm.sharding import assign_shards, build_uniform_layout, write_shards
from martsmith.llm.toxicity import TOXICITY_THRESHOLD, toxicity_score
from martsmith.session import build_session
from martsmith.workspace import IterationCheckpointer, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return docs.filter(
        toxicity_score(spark, build_toxicity_model(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their original ID."""
    return apply_mix(docs, build_mix_plan(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard."""
    return assign_shards(docs, build_uniform_layout(SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet tables"
    )
    parser.add_argument("--out", required=True, help="new folder for the shards")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark, scratch_scope(spark):
        write_shards(run(spark, args.data), args.out)


if __name__ == "__main__":
    main()
