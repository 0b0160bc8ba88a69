"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector over hashed character n-grams. Spherical k-means
fits several centroids per language to cover different scripts, registers and text lengths. A text
is assigned the language of the centroid with the highest cosine similarity, and is flagged as
rejected if it is much farther from that centroid than the centroid's training examples were.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from martsmith.llm.corpus import utf8_bytes
from martsmith.llm.sampling import Example, SampleLimit, sample_labelled_texts
from martsmith.llm.words import (
    CHUNK_BYTES,
    character_table,
    to_code_points,
    decode_in_chunks,
)
from martsmith.workers import ship_package

SAMPLE_LIMIT = SampleLimit(texts=4000, text_bytes=16 << 20)
UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_FEATURES = 1 << _FEATURE_BITS
_MIN_CLUSTER_EXAMPLES = 8
_MAX_KMEANS_ITERATIONS = 10
# A centroid's rejection threshold is this fraction of its examples' 1st-percentile similarity.
_REJECTION_SLACK = 0.7
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class _Vector(NamedTuple):
    features: np.ndarray
    weights: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Vector":
        weights = self.weights * idf.take(self.features)
        return _Vector(self.features, weights / np.sqrt(weights @ weights))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return self.weights @ centroids.take(self.features, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` has one column per entry in ``languages`` and ``least_cosines`` (the rejection
    thresholds).
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_cosines: tuple[float, ...]

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity and a low-confidence flag."""
        frequencies = _term_frequencies(text)
        if frequencies is None or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = frequencies.weighted(self.idf).cosines(self.centroids)
        nearest = cosines.argmax()
        cosine = min(1.0, float(cosines[nearest]))
        return self.languages[nearest], cosine, cosine < self.least_cosines[nearest]


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
) -> LanguageModel:
    """Train on a sample of the ``docs`` with a non-null ``lang``, capped by ``sample_limit``."""
    labels = docs.select("doc_id", col("lang").alias("label"))
    return fit_language_model(
        sample_labelled_texts(docs, labels, sample_limit), centroids_per_language
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, computed from the full ``text``.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken by ascending
    language name. Rejected texts still report their nearest language. If the text is null or has
    no letters, or the model had no training examples, the result is ``und``, score 0, rejected.
    """
    ship_package(docs.sparkSession)

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(model.identify, chain.from_iterable(decode_in_chunks(texts))),
            _PREDICTION_TYPE,
        )

    prediction = identify(utf8_bytes("text"))
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def fit_language_model(
    examples: Sequence[Example], centroids_per_language: int
) -> LanguageModel:
    vectors_by_language: dict[str, list[_Vector]] = {}
    doc_frequencies = np.zeros(_FEATURES)
    for example in examples:
        if (frequencies := _term_frequencies(example.text)) is not None:
            vectors_by_language.setdefault(example.label, []).append(frequencies)
            doc_frequencies[frequencies.features] += 1
    num_docs = sum(map(len, vectors_by_language.values()))
    idf = (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)

    clusters = [
        (language, members)
        for language, vectors in sorted(vectors_by_language.items())
        for members in _fit_spherical_kmeans(
            [v.weighted(idf) for v in vectors], centroids_per_language
        )
    ]
    centroids = _compute_centroids([members for _, members in clusters])
    rejection_thresholds = (
        _REJECTION_SLACK
        * float(np.quantile([v.cosines(centroids)[cluster_id] for v in members], 0.01))
        for cluster_id, (_, members) in enumerate(clusters)
    )
    return LanguageModel(
        idf, centroids, tuple(name for name, _ in clusters), tuple(rejection_thresholds)
    )


def _term_frequencies(text: str) -> _Vector | None:
    """Return log-scaled character n-gram counts, collapsing runs of non-letters to one space."""
    code_points = to_code_points(f" {text.lower()} ")
    if not character_table(r"\p{L}").take(code_points).any():
        return None
    is_letter = character_table(r"[\p{L}\p{M}]").take(code_points)
    follows_letter = np.concatenate([[True], is_letter[:-1]])
    code_points = np.where(is_letter, code_points, ord(" "))[is_letter | follows_letter]

    counts = np.zeros(_FEATURES, np.int64)
    for start in range(0, len(code_points), CHUNK_BYTES):
        chunk = code_points[start : start + CHUNK_BYTES + _MAX_NGRAM_LENGTH - 1]
        ngram_hashes = [np.zeros(min(len(chunk), CHUNK_BYTES), np.uint32)]
        for offset in range(_MAX_NGRAM_LENGTH):
            next_chars = chunk[offset : offset + CHUNK_BYTES]
            ngram_hashes.append(
                (ngram_hashes[-1][: len(next_chars)] ^ next_chars) * 0x9E3779B1
            )
        features = np.concatenate(ngram_hashes[1:]) >> (32 - _FEATURE_BITS)
        counts += np.bincount(features, minlength=_FEATURES)
    features = np.flatnonzero(counts > 0).astype(np.uint16)
    return _Vector(features, 1 + np.log(counts.take(features), dtype=np.float32))


def _fit_spherical_kmeans(
    vectors: list[_Vector], max_clusters: int
) -> list[list[_Vector]]:
    """Cluster vectors with spherical k-means, initialized by grouping texts of similar length."""
    num_clusters = max(1, min(max_clusters, len(vectors) // _MIN_CLUSTER_EXAMPLES))
    vectors = sorted(vectors, key=lambda vector: len(vector.features))
    assignments = [i * num_clusters // len(vectors) for i in range(len(vectors))]
    for _ in range(_MAX_KMEANS_ITERATIONS):
        clusters = [
            [
                vector
                for vector, assigned_id in zip(vectors, assignments)
                if assigned_id == cluster_id
            ]
            for cluster_id in sorted(set(assignments))
        ]
        centroids = _compute_centroids(clusters)
        prev_assignments, assignments = assignments, [
            vector.cosines(centroids).argmax() for vector in vectors
        ]
        if assignments == prev_assignments:
            break
    return clusters


def _compute_centroids(clusters: list[list[_Vector]]) -> np.ndarray:
    sums = np.zeros((_FEATURES, len(clusters)), np.float32)
    for cluster_id, members in enumerate(clusters):
        features, weights = map(np.concatenate, zip(*members))
        sums[:, cluster_id] = np.bincount(features, weights, _FEATURES)
    return sums / np.linalg.norm(sums, axis=0)
