"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes"
(2013). Level 0 stores the low-order bits of every value. A continuation bitmap flags the values
that have more bits, level 1 stores the next bits of only those values, and so on. A value's index
in the next level is its rank, the number of set bits before it. A rank directory provides this
from one counter and at most one bitmap block.

The layout consists entirely of little-endian 64-bit words::

    number of levels
    per level: chunk width in bits, number of chunks
    per level: packed chunks, then (except for the last level) the bitmap and rank directory
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

WORD_DTYPE = np.dtype("<u8")
_BLOCK_BITS = 512


def encode(values: np.ndarray) -> Iterator[bytes]:
    """Encode unsigned 32-bit ``values``, yielding the sections in layout order."""
    widths = _find_optimal_widths(values)
    header = []
    sections = []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            values = values >> width
            has_more_bits = values != 0
            bitmap = np.packbits(
                _pad_to_multiple(has_more_bits, _BLOCK_BITS), bitorder="little"
            ).view(WORD_DTYPE)
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_BITS // 64).sum(axis=1)
            )
            sections += [
                bitmap.tobytes(),
                (popcounts.cumsum() - popcounts).astype(WORD_DTYPE).tobytes(),
            ]
            values = values.compress(has_more_bits)
    yield np.array([len(widths), *header], WORD_DTYPE).tobytes()
    yield from sections


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class Reader:
    """Random-access reader for a DAC at byte ``offset``, backed by ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read_at = read_at
        num_levels = self._word(offset)
        header = np.frombuffer(
            read_at(16 * num_levels, offset + 8), WORD_DTYPE
        ).reshape(num_levels, 2)
        self._levels = []
        offset = offset + 8 + 16 * num_levels
        for width, count in header.tolist():
            num_blocks = -(-count // _BLOCK_BITS)
            bitmap_offset = offset + 8 * width * -(-count // 64)
            directory_offset = bitmap_offset + num_blocks * _BLOCK_BITS // 8
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + 8 * num_blocks

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        return int(self.read(place, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` values from index ``start``, fetching and decoding only that range."""
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(f"{count} values from place {start} of {len(self)}")
        return self._read(0, start, count)

    def _read(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        byte_offset, bit_offset = divmod(start * level.width, 8)
        packed = self._read_at(
            -(-(bit_offset + count * level.width) // 8), level.chunks_at + byte_offset
        )
        values = _unpack(packed, bit_offset, count, level.width)
        if count and depth + 1 < len(self._levels):
            block, prefix_bits = divmod(start, _BLOCK_BITS)
            block_offset = level.bitmap_at + block * _BLOCK_BITS // 8
            bitmap = np.frombuffer(
                self._read_at(-(-(prefix_bits + count) // 8), block_offset), np.uint8
            )
            has_more_bits = np.unpackbits(
                bitmap, count=prefix_bits + count, bitorder="little"
            ).view(bool)
            if len(continued_indices := np.flatnonzero(has_more_bits[prefix_bits:])):
                rank = self._word(level.directory_at + 8 * block) + int(
                    has_more_bits[:prefix_bits].sum()
                )
                values[continued_indices] |= (
                    self._read(depth + 1, rank, len(continued_indices)) << level.width
                )
        return values

    def _word(self, offset: int) -> int:
        return int.from_bytes(self._read_at(8, offset), "little")


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, by dynamic programming from the top bit."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = []
        for high in range(low + 1, max_bits + 1):
            bits_per_value = (
                high - low + (1 + 64 / _BLOCK_BITS if high < max_bits else 0)
            )
            candidates.append(
                (count * bits_per_value + best[high][0], [high - low, *best[high][1]])
            )
        best[low] = min(candidates)
    return best[0][1]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.concatenate([values, np.zeros(-len(values) % multiple, values.dtype)])


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of 64 chunks into ``width`` words, vectorized across groups."""
    groups = _pad_to_multiple(chunks, 64).reshape(-1, 64)
    words = np.zeros((width, len(groups)), WORD_DTYPE)
    for i in range(64):
        word_index, shift = divmod(i * width, 64)
        column = groups[:, i].astype(WORD_DTYPE)
        words[word_index] |= column << shift
        if shift + width > 64:
            words[word_index + 1] |= column >> (64 - shift)
    return words.T.tobytes()


def _unpack(packed: bytes, bit_offset: int, count: int, width: int) -> np.ndarray:
    """Unpack each group of 8 chunks from ``width`` bytes, vectorized across groups."""
    groups = np.empty((-(-count // 8), 8), np.uint32)
    padded = packed + bytes(width + 8)
    for i in range(min(8, count)):
        byte_offset, shift = divmod(bit_offset + i * width, 8)
        words = np.ndarray(len(groups), WORD_DTYPE, padded, byte_offset, (width,))
        groups[:, i] = (words >> shift) & ((1 << width) - 1)
    return groups.ravel()[:count]
