"""Vectorized tokenization into 64-bit word hashes, without creating a Python object per word."""

import functools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from martsmith.llm.arrays import run_offsets, batch_slices, splitmix64

# Process texts in chunks of this many bytes so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17


def decode_in_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode a UTF-8 batch to strings in chunks to avoid holding two full copies in memory."""
    for chunk_slice in batch_slices(pc.binary_length(texts), 8 * CHUNK_BYTES):
        yield [text.decode(errors="replace") for text in texts[chunk_slice].to_pylist()]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@functools.cache
def character_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points in a class such as ``[\\p{L}\\p{N}]``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(code_points), bool)
    for match in regex.finditer(character_class + "+", all_characters):
        table[match.start() : match.end()] = True
    return table


class Words:
    """A batch of tokenized texts. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(
        self, code_units: np.ndarray, word_mask: np.ndarray, text_lengths: Sequence[int]
    ) -> None:
        """Tokenize ``code_units``, which holds texts of ``text_lengths`` joined by one non-word unit."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        starts = boundaries[0::2]
        lengths = boundaries[1::2] - boundaries[0::2]
        self.offsets = starts.searchsorted(
            np.cumsum([0, *text_lengths]) + np.arange(len(text_lengths) + 1)
        )
        self._units = code_units[word_mask].astype(np.uint64) + 1
        self._places = run_offsets(lengths)
        self._firsts = lengths.cumsum() - lengths
        self._longest = lengths.max(initial=0)

    @classmethod
    def between_spaces(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing only A to Z."""
        code_units = np.frombuffer(b" ".join(texts).lower(), np.uint8)
        word_mask = (code_units != 0x20) & ((code_units < 0x09) | (code_units > 0x0D))
        return cls(code_units, word_mask, list(map(len, texts)))

    @classmethod
    def of_letters(cls, texts: Sequence[str]) -> "Words":
        """Tokenize into case-folded runs of Unicode letters, marks and digits."""
        casefolded = [text.casefold() for text in texts]
        code_units = to_code_points(" ".join(casefolded))
        word_mask = character_table(r"[\p{L}\p{M}\p{N}]").take(code_units)
        return cls(code_units, word_mask, list(map(len, casefolded)))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a multilinear hash of each word.

        If ``prefix`` is set, hash only that many leading code units, using a different seed.
        """
        coefficients = splitmix64(np.arange(self._longest) + ((prefix or 0) << 32))
        if prefix:
            coefficients[prefix:] = 0
        return splitmix64(
            np.add.reduceat(self._units * coefficients.take(self._places), self._firsts)
        )
