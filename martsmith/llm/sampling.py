"""Size-limited, stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, length, lit, xxhash64

from martsmith.llm.corpus import utf8_bytes
from martsmith.operators.frames import filter_not_null
from martsmith.operators.joins import skew_join
from martsmith.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of texts and total text bytes to collect into one process for training."""

    texts: int
    text_bytes: int


class Example(NamedTuple):
    """A full text, its label, and its weight (the number of labelled texts it represents)."""

    text: str
    label: int | str
    weight: float


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> list[Example]:
    """Sample distinct texts from ``docs``, up to ``limit``, with an equal quota per label.

    ``labels`` has ``doc_id`` and ``label`` columns. Texts are sampled by content hash, so the
    result is independent of ids, row order and partitioning, and duplicate texts count once per
    label. Empty texts, null texts and null labels carry no training signal and are skipped. Texts
    larger than a tenth of the byte limit are also skipped, as they would dominate the sample.
    """
    texts = docs.select("doc_id", utf8_bytes("text").alias("text")).select(
        "*", xxhash64("text").alias("draw"), length("text").alias("size")
    )
    texts = texts.filter(col("size").between(1, limit.text_bytes // 10))
    valid_labels = filter_not_null(labels.select("doc_id", "label"), "label").distinct()
    with scratch_scope(docs.sparkSession):
        labelled = skew_join(texts.drop("text"), valid_labels, "doc_id")
        candidates = materialize(
            _sample_by_label(materialize(labelled.drop("doc_id").distinct()), limit)
        )
        selected_rows = _select_within_byte_budget(candidates, limit.text_bytes)
        if not selected_rows:
            return []
        selected_keys = candidates.filter(col("priority") <= selected_rows[-1].priority)
        selected_texts = texts.join(broadcast(selected_keys), "draw", "left_semi")
        text_by_hash = dict(selected_texts.groupBy("draw").agg(F.min("text")).collect())
    return [
        Example(text_by_hash[row.draw].decode(errors="replace"), row.label, row.weight)
        for row in selected_rows
    ]


def _sample_by_label(labelled: DataFrame, limit: SampleLimit) -> DataFrame:
    """Return at most ``limit.texts`` rows, downsampling labels over their quota by ``weight``."""
    totals = labelled.groupBy("label").agg(
        greatest(count("*") / limit.texts, F.sum("size") / limit.text_bytes).alias(
            "load"
        )
    )
    weights = totals.select(
        "label", greatest(col("load") * totals.count(), lit(1.0)).alias("weight")
    )
    priority = (col("draw") / 2.0**64 + 0.5) * col("weight")
    weighted = skew_join(labelled, weights, "label").withColumn("priority", priority)
    return (
        weighted.filter("priority <= 1").orderBy("priority", "label").limit(limit.texts)
    )


def _select_within_byte_budget(candidates: DataFrame, remaining_bytes: int) -> list:
    selected_rows = []
    for candidate in sorted(
        candidates.collect(), key=lambda row: (row.priority, row.label)
    ):
        remaining_bytes -= candidate.size
        if remaining_bytes < 0:
            break
        selected_rows.append(candidate)
    return selected_rows
