"""Compression-based toxicity classification using two zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text. A text is split into windows, and
a window's *gain* is the number of bytes the toxic dictionary saves over the non-toxic one. Gains
that reach a calibrated threshold are summed over a sliding passage of 32 windows. Logistic
regression maps the largest sum to a score, so abuse is not diluted by any amount of harmless text.
A term that repeats within one window counts once, since its repeats compress without a dictionary.

On raw bytes, chance matches of common syllables outweigh the few informative words. Each word is
therefore encoded before compression as two fixed-width codes, one for its stem and one for the full
word, and the dictionaries are trained only on terms that discriminate between the two classes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from martsmith.llm.arrays import batch_slices
from martsmith.llm.corpus import utf8_bytes
from martsmith.llm.sampling import Example, SampleLimit, sample_labelled_texts
from martsmith.llm.words import CHUNK_BYTES, Words, decode_in_chunks
from martsmith.workers import ship_package

SAMPLE_LIMIT = SampleLimit(texts=8000, text_bytes=24 << 20)
TOXICITY_THRESHOLD = 0.5

_STEM_LETTERS = 5
_WINDOW_TERMS = 64
_PASSAGE_KERNEL = np.ones(32)
_CODE_BYTES = 16
# Without compressible padding, zstandard stores a window raw and a single match saves nothing.
_PADDING = bytes(64)
# Faster levels miss some matches and add a byte or two of noise on windows with no match.
_COMPRESSION_LEVEL = 6
_DICTIONARY_BYTES = 1 << 17
_MIN_TRAINING_SAMPLES = 16
_MIN_SURPRISE = 0.75
_MIN_CREDIT = 0.25
_SAMPLED_TRIPLES = 16
_FOLDS = 5
_GAIN_THRESHOLDS = (5, 8, 16, 32)
_RIDGE = 0.3


class _CompressionScorer:
    """Computes each window's compression gain from the two dictionaries."""

    def __init__(self, toxic_dictionary: bytes, ordinary_dictionary: bytes) -> None:
        self._toxic, self._ordinary = (
            zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(
                    dictionary, zstandard.DICT_TYPE_RAWCONTENT
                ),
            ).compress
            for dictionary in (toxic_dictionary, ordinary_dictionary)
        )

    def gains(self, terms: np.ndarray) -> np.ndarray:
        encoded = _encode_terms(terms)
        window_bytes = _WINDOW_TERMS * _CODE_BYTES
        windows = (
            encoded[start : start + window_bytes] + _PADDING
            for start in range(0, len(encoded), window_bytes)
        )
        return np.array(
            [len(self._ordinary(w)) - len(self._toxic(w)) for w in windows], int
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class dictionaries, a gain threshold and logistic regression coefficients (``curve``)."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    gain_threshold: int
    curve: tuple[float, ...]

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return a score from 0 to 1 for each text. Texts without words score 0."""
        scorer = _CompressionScorer(self.toxic_dictionary, self.ordinary_dictionary)
        gains = [scorer.gains(terms) for terms in _hash_terms(texts)]
        scores = _sigmoid(_build_features(gains, self.gain_threshold) @ self.curve)
        return np.where(list(map(len, gains)), scores, 0.0)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
) -> ToxicityModel:
    """Train on a sample, up to ``limit``, of the ``docs`` whose ``toxic`` label is 0 or 1.

    If either class has no examples, the resulting model never flags a text.
    """
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    return fit_toxicity_model(
        sample_labelled_texts(docs, int_labels.filter("label IN (0, 1)"), limit)
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text_col: str = "text"
) -> Column:
    """Return a column that scores each full text from 0 to 1. Null and empty texts score 0."""
    ship_package(spark)

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([[], *map(model.scores, decode_in_chunks(texts))])
        )

    return score_batch(utf8_bytes(text_col))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= TOXICITY_THRESHOLD``). Keeps duplicates."""
    scored = docs.withColumn("score", toxicity_score(docs.sparkSession, model))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def fit_toxicity_model(examples: Sequence[Example]) -> ToxicityModel:
    """Train the dictionaries and calibrate the score on out-of-fold gains."""
    is_toxic = np.array([example.label == 1 for example in examples], bool)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            _PADDING, _PADDING, _GAIN_THRESHOLDS[0], (-np.inf, 0.0, 0.0)
        )
    texts = [example.text for example in examples]
    keep_mask = _flag_non_duplicates(_hash_terms(texts), is_toxic)
    texts, is_toxic = list(compress(texts, keep_mask)), is_toxic[keep_mask]
    weights = np.array([example.weight for example in examples])[keep_mask]
    vocabularies = list(map(_extract_distinct_word_terms, _hash_terms(texts)))

    fold_ids = np.arange(len(texts)) % _FOLDS
    scorers = [
        _CompressionScorer(
            *_train_class_dictionaries(vocabularies, is_toxic, fold_ids != fold)
        )
        for fold in range(_FOLDS)
    ]
    gains = [
        scorers[fold].gains(terms) for fold, terms in zip(fold_ids, _hash_terms(texts))
    ]
    _, coefficients, threshold = min(
        (
            *_fit_logistic_regression(
                _build_features(gains, min_gain), is_toxic, weights
            ),
            min_gain,
        )
        for min_gain in _GAIN_THRESHOLDS
    )
    return ToxicityModel(
        *_train_class_dictionaries(vocabularies, is_toxic, fold_ids >= 0),
        threshold,
        coefficients,
    )


def _hash_terms(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield one array per text, with the stem hash and full-word hash of each word in order."""
    for batch_slice in batch_slices(list(map(len, texts)), CHUNK_BYTES):
        words = Words.of_letters(texts[batch_slice])
        terms = np.column_stack([words.hashes(_STEM_LETTERS), words.hashes()]).ravel()
        yield from np.split(terms, 2 * words.offsets[1:-1])


def _extract_distinct_word_terms(terms: np.ndarray) -> np.ndarray:
    """Return the terms of a text's distinct words, counting a stem once per word form.

    Repeated words add no signal, but a stem with many forms is informative even in few texts.
    """
    _, first_indices = np.unique(terms[1::2], return_index=True)
    return terms.reshape(-1, 2)[first_indices].ravel()


def _flag_non_duplicates(
    hashed_texts: Iterator[np.ndarray], labels: np.ndarray
) -> list[bool]:
    """Flag texts that are not near-duplicates of earlier ones in their class, by sampled trigrams.

    Duplicates would make all their words look discriminative and would leak across folds.
    """
    seen: tuple[set[int], set[int]] = set(), set()
    keep_mask = []
    for terms, is_toxic in zip(hashed_texts, labels.tolist()):
        words = terms[1::2]
        word_trigrams = np.sort(words[:-2] + 3 * words[1:-1] + 5 * words[2:])[
            :_SAMPLED_TRIPLES
        ].tolist()
        keep_mask.append(
            2 * len(seen[is_toxic].intersection(word_trigrams)) <= len(word_trigrams)
        )
        seen[is_toxic].update(word_trigrams)
    return keep_mask


def _encode_terms(terms: np.ndarray) -> bytes:
    return np.column_stack([terms, ~terms]).tobytes()


def _train_class_dictionaries(
    vocabularies: list[np.ndarray], is_toxic: np.ndarray, train_mask: np.ndarray
) -> tuple[bytes, bytes]:
    toxic_texts, ordinary_texts = (
        [vocabularies[row] for row in np.flatnonzero(train_mask & class_mask)]
        for class_mask in (is_toxic, ~is_toxic)
    )
    toxic_counts = _TermCounts(toxic_texts)
    ordinary_counts = _TermCounts(ordinary_texts)
    return (
        _train_dictionary(
            _select_discriminative_terms(toxic_texts, toxic_counts, ordinary_counts)
        ),
        _train_dictionary(
            _select_discriminative_terms(ordinary_texts, ordinary_counts, toxic_counts)
        ),
    )


class _TermCounts:
    """Term frequencies across the vocabularies of one class's texts."""

    def __init__(self, vocabularies: list[np.ndarray]) -> None:
        self.uses = np.concatenate([np.empty(0, np.uint64), *vocabularies])
        self.uses.sort()

    def terms(self) -> np.ndarray:
        return self.uses[np.concatenate([[True], self.uses[1:] != self.uses[:-1]])]

    def of(self, terms: np.ndarray) -> np.ndarray:
        return self.uses.searchsorted(terms, "right") - self.uses.searchsorted(terms)


def _select_discriminative_terms(
    vocabularies: list[np.ndarray], class_counts: _TermCounts, other_counts: _TermCounts
) -> list[np.ndarray]:
    """Filter each text's vocabulary to the terms that discriminate its class from the other.

    A term must be overrepresented in the class according to a log-likelihood ratio test, whose
    threshold rises with the number of terms tested. Each text then splits one unit of credit among
    these terms. The credit a term needs to be kept grows with its frequency in the other class.
    """
    if not len(class_counts.uses) or not len(other_counts.uses):
        return []
    terms = class_counts.terms()
    class_freq = class_counts.of(terms)
    other_freq = other_counts.of(terms)
    expected = len(class_counts.uses) / (
        len(class_counts.uses) + len(other_counts.uses)
    )
    observed = class_freq / (class_freq + other_freq)
    log_likelihood_ratio = class_freq * np.log(observed / expected)
    log_likelihood_ratio += other_freq * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    is_significant = (observed > expected) & (
        log_likelihood_ratio >= _MIN_SURPRISE * np.log(len(terms))
    )
    terms, other_freq = terms[is_significant], other_freq[is_significant]

    indices_by_text = [_places(terms, vocabulary) for vocabulary in vocabularies]
    credit = np.zeros(len(terms))
    for indices in filter(len, indices_by_text):
        np.add.at(credit, indices, 1 / len(indices))
    is_discriminative = credit >= _MIN_CREDIT * (1 + other_freq)
    return [terms[indices[is_discriminative[indices]]] for indices in indices_by_text]


def _places(sorted_terms: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the indices of ``terms`` in ``sorted_terms``, skipping any that are missing."""
    indices = sorted_terms.searchsorted(terms)
    return indices[sorted_terms.searchsorted(terms, "right") > indices]


def _train_dictionary(term_arrays: list[np.ndarray]) -> bytes:
    """Train a zstandard dictionary on ``term_arrays``. It is loaded as raw content, since separate
    entropy tables would give different sizes even on windows that match neither dictionary.
    """
    samples = [_encode_terms(terms) for terms in term_arrays if len(terms)]
    samples += [_PADDING] * _MIN_TRAINING_SAMPLES
    # By default the trainer holds out the last quarter of the samples, which would lose their terms.
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=16 * _CODE_BYTES, d=8, split_point=1.0
    )
    return dictionary.as_bytes()


def _build_features(gains: list[np.ndarray], threshold: int) -> np.ndarray:
    """Build per-text features: intercept, log of the maximum passage gain, log passage length."""
    max_passage_gains = [
        (
            np.convolve(
                window_gains * (window_gains >= threshold), _PASSAGE_KERNEL
            ).max()
            if len(window_gains)
            else 0
        )
        for window_gains in gains
    ]
    log_gains = np.log1p(np.divide(max_passage_gains, _CODE_BYTES))
    log_lengths = np.log1p(np.minimum(list(map(len, gains)), len(_PASSAGE_KERNEL)))
    return np.column_stack([np.ones(len(gains)), log_gains, log_lengths])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with Newton's method and return its loss and coefficients."""
    weights = weights / weights.mean()
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels)) + ridge @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    loss = weights @ np.logaddexp(
        0, np.where(labels, -1, 1) * (features @ coefficients)
    )
    return float(loss), tuple(coefficients.tolist())
