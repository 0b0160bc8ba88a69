"""Vectorised building blocks for the work inside one task."""

from collections.abc import Iterator, Sequence

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 mixing function: a one-to-one hash of 64-bit numbers."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... counted anew in each of several runs of these ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def batch_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Cut items of these ``sizes`` into runs that exceed ``limit`` by their last item at most."""
    sizes = np.asarray(sizes, np.int64)
    firsts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def label_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For the nodes ``0 .. count - 1``, the least node that the links ``left``-``right`` reach."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := roots[roots], roots):
            roots = further
        left, right = roots[left], roots[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return roots
