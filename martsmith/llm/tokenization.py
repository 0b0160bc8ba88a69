"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import functools
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import filterfalse, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHED_WORDS = 1 << 20
_ENCODE_BATCH_SIZE = 2048
_WORDS_PER_TEXT = 128
_WORD_SEPARATOR = " ~ "
_PROBE_TEXT = "It's  two\twords,\n 12 (or) more. "

# Normalization and pre-tokenization steps of CLIP-style tokenizers.
_PRE_TOKENIZER_REGEX = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCASED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_REGEX},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# ASCII punctuation except ' and <, which begin contractions and added tokens.
_PUNCTUATION = r"!-&(-/:;=-@\[-`{-~"
# Latin, Greek and Cyrillic letters that normalize to a single letter regardless of context.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ"
_PLAIN_WORD_REGEX = f"^[{_LETTERS}0-9{_PUNCTUATION}]+$"
_LETTER_RUN_REGEX = re.compile(f"[{_LETTERS}]+")

_Encoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and the ``end_id`` token appended to every document.

    Set ``by_word`` if the tokenizer discards whitespace and encodes words independently. Each
    distinct word is then encoded once and cached, which gives the same ids several times faster.
    With CLIP-style tokenizers, words that differ only in case or punctuation share cache entries.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Encoding":
        """Load a tokenizer file. Its contents ship with tasks, so executors don't need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        if by_word:
            text_ids, *word_ids = _encode(
                Tokenizer.from_str(definition), [_PROBE_TEXT, *_PROBE_TEXT.split()]
            )
            if text_ids != b"".join(word_ids):
                raise ValueError(f"{path} does not encode word by word")
        return cls(definition, end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must not be null."""
        tokenizer, word_encoder = _get_worker_state(self.definition)
        if self.by_word:
            encoded = _encode_by_word(word_encoder, texts).to_pylist()
        else:
            encoded = _encode(tokenizer, texts.to_pylist())
        end_token = np.array(self.end_id, TOKEN_ID_DTYPE).tobytes()
        counts = np.array(
            [len(ids) // TOKEN_ID_DTYPE.itemsize + 1 for ids in encoded], np.int64
        )
        return np.frombuffer(end_token.join([*encoded, b""]), TOKEN_ID_DTYPE), counts


@functools.lru_cache(maxsize=1)
def _get_worker_state(definition: str) -> tuple[Tokenizer, _Encoder]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    if not _has_uncased_steps(json.loads(definition)):
        return tokenizer, _memoize_encoder(functools.partial(_encode_words, tokenizer))
    normalized_encoder = _memoize_encoder(
        functools.partial(_encode_normalized_words, tokenizer)
    )
    return tokenizer, lambda words: _encode_by_word(
        normalized_encoder, _normalize_words(words)
    )


def _has_uncased_steps(definition: dict) -> bool:
    steps = [
        *(definition.get("normalizer") or {}).get("normalizers", []),
        *(definition.get("pre_tokenizer") or {}).get("pretokenizers", []),
    ]
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    return steps == _UNCASED_STEPS and all(
        token.startswith("<") for token in added_tokens
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ``words`` and pad their punctuation with spaces, mirroring ``_UNCASED_STEPS``.

    A word is left unchanged unless all its characters are known to give the same ids afterwards.
    """
    normalized = pc.utf8_lower(words)
    is_non_alnum = pc.invert(pc.utf8_is_alnum(normalized))
    padded = pc.replace_substring_regex(
        normalized.filter(is_non_alnum), f"[{_PUNCTUATION}]+", r" \0 "
    )
    normalized = pc.replace_with_mask(normalized, is_non_alnum, padded)
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_REGEX), normalized, words
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        for encoded in tokenizer.encode_batch_fast(
            texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
        )
    ]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode individual words, amortizing the per-text overhead that dominates ``_encode``.

    Words are joined into longer texts, and the output is split on the separator's token id. If a
    word also produces that id, the words in its group are encoded individually instead.
    """
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    if len(separator_ids) != 1:
        return _encode(tokenizer, words)
    encoded = []
    for offset in range(0, len(words), _WORDS_PER_TEXT):
        group = words[offset : offset + _WORDS_PER_TEXT]
        (ids,) = _encode(tokenizer, [_WORD_SEPARATOR.join([*group, ""])])
        ends = (
            np.flatnonzero(np.frombuffer(ids, TOKEN_ID_DTYPE) == separator_ids[0])
            * TOKEN_ID_DTYPE.itemsize
        )
        if len(ends) == len(group):
            starts = [0, *(ends + TOKEN_ID_DTYPE.itemsize).tolist()]
            encoded += [ids[start:end] for start, end in zip(starts, ends.tolist())]
        else:
            encoded += _encode(tokenizer, group)
    return encoded


def _encode_normalized_words(tokenizer: Tokenizer, forms: list[str]) -> list[bytes]:
    """Encode words that have already been through ``_normalize_words``.

    Preprocessing costs more than the model itself. Letter-only words need just the byte-level
    mapping, so they skip the other steps. All other words go through ``_encode_words``.
    """
    fallback_words = list(filterfalse(_LETTER_RUN_REGEX.fullmatch, forms))
    encoded = dict(zip(fallback_words, _encode_words(tokenizer, fallback_words)))
    to_byte_level = normalizers.ByteLevel().normalize_str
    tokenize = tokenizer.model.tokenize

    def encode_letters(word: str) -> bytes:
        tokens = tokenize(word if word.isascii() else to_byte_level(word))
        return b"".join(
            [token.id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little") for token in tokens]
        )

    return [
        encoded[form] if form in encoded else encode_letters(form) for form in forms
    ]


def _memoize_encoder(encode: Callable[[list[str]], list[bytes]]) -> _Encoder:
    """Return an encoder for distinct words that calls ``encode`` only for cache misses."""
    cache: dict[str, bytes] = {}

    def encode_cached(words: pa.Array) -> pa.Array:
        ids = pa.array(
            list(map(cache.get, words.to_numpy(zero_copy_only=False))), pa.binary()
        )
        is_miss = ids.is_null()
        uncached_words = words.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
        encoded = encode(uncached_words)
        # Frequent words tend to appear early, so stop adding entries once the cache is full.
        cache.update(islice(zip(uncached_words, encoded), _CACHED_WORDS - len(cache)))
        return pc.replace_with_mask(ids, is_miss, pa.array(encoded, pa.binary()))

    return encode_cached


def _encode_by_word(word_encoder: _Encoder, texts: pa.Array) -> pa.Array:
    """Encode ``texts`` by applying ``word_encoder`` to their distinct words and joining the ids."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = word_encoder(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
