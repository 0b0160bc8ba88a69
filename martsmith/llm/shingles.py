"""Hashed word shingles, MinHash sketches and exact set intersection sizes."""

from collections.abc import Iterator, Sequence

import numpy as np

from martsmith.llm.arrays import run_offsets, batch_slices, splitmix64
from martsmith.llm.words import CHUNK_BYTES, Words

# MinHash tokens per sketch. More tokens reduce estimator variance, so fewer trees are needed.
SKETCH_TOKENS = 256
TOKEN_DTYPE = np.dtype("<u2")

_PERMUTATIONS = (splitmix64(np.arange(SKETCH_TOKENS)) | 1).astype(np.uint32)
_SHARED_COLUMNS = 2048


def build_shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words has one shingle, and a text without words has none.
    """
    multipliers = splitmix64(np.arange(width)) | 1
    for batch_slice in batch_slices(list(map(len, texts)), CHUNK_BYTES):
        words = Words.between_spaces(texts[batch_slice])
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = np.repeat(words.offsets[:-1], shingle_counts) + run_offsets(
            shingle_counts
        )
        text_lengths = np.repeat(word_counts, shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(multipliers):
            shingles += (
                hashes.take(starts + offset, mode="clip")
                * multiplier
                * (offset < text_lengths)
            )
        for text_shingles in np.split(shingles, shingle_counts.cumsum()[:-1]):
            text_shingles.sort()
            yield np.concatenate(
                [
                    text_shingles[:1],
                    text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                ]
            )


def compute_minhash_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row per set, with one MinHash token per permutation. Empty sets get all zeros."""
    sizes = np.array(list(map(len, sets)))
    # Odd multipliers permute odd values without bias; 0 would be the minimum in every permutation.
    members = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
    non_empty = np.flatnonzero(sizes)
    starts = (sizes.cumsum() - sizes)[non_empty]
    tokens = np.zeros((len(sets), SKETCH_TOKENS), TOKEN_DTYPE)
    min_hashes = [
        np.minimum.reduceat(members * multiplier, starts)
        for multiplier in _PERMUTATIONS
    ]
    tokens[non_empty] = splitmix64(np.array(min_hashes).T).astype(TOKEN_DTYPE)
    return tokens


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size for each pair of different sets.

    Multiplies the incidence matrix by its transpose, using only members of two or more sets.
    """
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    members = np.concatenate(sets)
    order = members.argsort()
    members, set_ids = members[order], set_ids[order]
    is_duplicate = np.concatenate([[False], members[1:] == members[:-1]])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, _SHARED_COLUMNS):
        block = slice(*columns.searchsorted([start, start + _SHARED_COLUMNS]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
