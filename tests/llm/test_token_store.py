import json
import os
import string
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from martsmith.llm import dac, task_files, tokenization
from martsmith.llm.queries import TOKENIZER_FILE, stored_tokens
from martsmith.llm.token_store import TokenFile, read_token_store, write_token_store
from martsmith.llm.tokenization import Encoding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    make_dirty_df,
)
from tests.support import data_dir, collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's ΟΔΟΣ 'S a<|endoftext|>b <|startoftext|>",
    "e \u0301 e\u0301\u00a0\u2003x\x1cy\x85z",
    "long words " * 30_000,
    *(f"document number {n}" for n in range(40)),
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def encode_texts(texts: list, tokenizer_name: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    batch = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in batch]


def create_reader(values: np.ndarray, read_sizes: list[int]) -> dac.Reader:
    encoded = b"".join(dac.encode(values))

    def read_at(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return encoded[offset : offset + size]

    return dac.Reader(read_at)


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 30),
)
def test_dac_encoding_round_trips(values, repeats):
    values = values * repeats
    reader = create_reader(np.array(values, np.uint32), [])
    for start in {0, len(values) // 3, len(values)}:
        assert reader.read(start, len(values) - start).tolist() == values[start:]


def test_dac_is_compact_and_random_access_reads_few_bytes():
    values = (
        np.random.default_rng(1).zipf(1.3, 200_000).clip(0, 2**20).astype(np.uint32)
    )
    assert sum(map(len, dac.encode(values))) < 1.3 * len(values)
    read_sizes: list[int] = []
    reader = create_reader(values, read_sizes)
    for index in (0, 511, 512, int(values.argmax()), *range(1, 200_000, 997), 199_999):
        read_sizes.clear()
        assert reader[index] == values[index] and sum(read_sizes) < 600
    with pytest.raises(IndexError):
        reader[200_000]


def test_stored_tokens_match_tokenizer_on_sample_corpus(spark):
    texts = dict(
        sorted(
            (r["doc_id"], r["text"]) for r in read_parquet_rows("sf0.01", "documents")
        )
    )
    ids = encode_texts(list(texts.values()))
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    )
    assert collect_sorted_rows(stored_tokens(spark, data_dir("sf0.01"))) == expected


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, name, by_word
):
    store_dir = f"{tmp_path}/token store"
    ids = encode_texts(TEXTS, name)
    encoding = Encoding.from_file(tokenizer_path(name), 1, by_word)
    manifest = write_token_store(
        make_dirty_df(create_documents_df(spark, TEXTS)), store_dir, encoding, 40
    ).collect()
    (tmp_path / "token store" / "of-a-lost-attempt.dac").write_bytes(b"unfinished")

    stored_rows = collect_sorted_rows(read_token_store(spark, store_dir))
    assert [np.frombuffer(row[3], "<u4").tolist() for row in stored_rows] == ids
    assert [row[1] for row in stored_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
    assert len(manifest) > 3
    for entry in manifest:
        with task_files.open_file(entry.path) as file:
            assert (
                TokenFile(file).document(entry.last_doc_id).tolist()
                == ids[entry.last_doc_id]
            )


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    encoding = Encoding.from_file(tokenizer_path(), 1)
    write_token_store(create_documents_df(spark, []), str(tmp_path), encoding)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(create_documents_df(spark, ["text"]), str(tmp_path), encoding)


def test_wordwise_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Encoding.from_file(tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)


def test_uncached_words_are_batched_into_few_tokenizer_inputs(monkeypatch):
    text = " ".join(f"unseen{n}" for n in range(5000))
    encode = tokenization._encode
    recorded_texts = []
    encoding = Encoding.from_file(tokenizer_path(), end_id=1, by_word=True)

    def encode_spy(tokenizer, texts):
        recorded_texts.extend(texts)
        return encode(tokenizer, texts)

    monkeypatch.setattr(tokenization, "_encode", encode_spy)
    assert encoding.encode(pa.array([text]))[0].tolist() == encode_texts([text])[0]
    assert 0 < len(recorded_texts) < 100


@pytest.mark.parametrize(
    "word", ["~", "a~b", "~~", "/~", "\u0338", "\u00a0", "<|endoftext|>~", ""]
)
def test_words_with_separator_or_no_tokens_preserve_batch_alignment(word):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    words = [word, "before", word, "after", word]
    encoded_words = tokenization._encode_words(tokenizer, words)
    assert [[*np.frombuffer(ids, "<u4"), 1] for ids in encoded_words] == encode_texts(
        words
    )


def assert_wordwise_encoding_matches_full_text(
    texts: list[str], definition: str | None = None
) -> None:
    definition = definition or Encoding.from_file(tokenizer_path(), 1).definition
    full_encodings = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    ids, counts = Encoding(definition, 1, by_word=True).encode(
        pa.array(texts, pa.string())
    )
    for text, actual, expected in zip(
        texts, np.split(ids, counts.cumsum())[:-1], full_encodings, strict=True
    ):
        assert actual.tolist() == [*expected.ids, 1], text


@pytest.fixture
def tokenized(monkeypatch):
    """Clear the word cache and record the texts passed to the full tokenizer pipeline."""
    encode, texts = tokenization._encode, []

    def encode_spy(tokenizer, batch):
        texts.extend(batch)
        return encode(tokenizer, batch)

    monkeypatch.setattr(tokenization, "_encode", encode_spy)
    tokenization._get_worker_state.cache_clear()
    return texts


def test_case_and_punctuation_variants_are_encoded_once(tokenized):
    assert_wordwise_encoding_matches_full_text(["Route66 route66, (ROUTE66)"])
    assert_wordwise_encoding_matches_full_text(['route66. "Route66!" route66/route66'])
    assert " ".join(tokenized).lower().count("route66") == 1


def test_alphabetic_words_bypass_full_tokenizer_pipeline(tokenized):
    assert_wordwise_encoding_matches_full_text(["Plain Größe ÉTÉ Łódź ΟΔΟΣ Слово"])
    assert tokenized == []


def test_wordwise_encoding_handles_unicode_next_to_letters_and_punctuation():
    characters = map(chr, [*range(0x1200), *range(0x1E00, 0x2200)])
    assert_wordwise_encoding_matches_full_text(
        [f"{c} A{c}. {c}{c}S -{c}- J{c} a={c} {c}7" for c in characters]
    )


def test_wordwise_encoding_handles_punctuation_contractions_and_added_tokens():
    words = [
        f"{a}{b}So{a}{b}LL{a}{b}" for a, b in product(string.punctuation, repeat=2)
    ]
    assert_wordwise_encoding_matches_full_text(
        [*words, "A<|endoftext|>.", "<|ENDOFTEXT|>", "(<|startoftext|>)"]
    )


@pytest.mark.parametrize("texts", [[], [""], [" ", "\n"], ["..."]])
def test_wordwise_encoding_handles_batches_without_letters(texts):
    assert_wordwise_encoding_matches_full_text(texts)


@pytest.mark.parametrize(
    "change", [{"normalizer": None}, {"pre_tokenizer": {"type": "WhitespaceSplit"}}]
)
def test_custom_tokenizer_pipeline_receives_original_case_and_punctuation(change):
    definition = json.loads(Encoding.from_file(tokenizer_path(), 1).definition) | change
    assert_wordwise_encoding_matches_full_text(
        ["Some Words, (some) words."], json.dumps(definition)
    )


def test_matches_added_token_inside_alphabetic_word():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.add_special_tokens(["[MASK]", "ology"])
    assert_wordwise_encoding_matches_full_text(
        ["a [MASK]. [mask] Biology BIOLOGY"], tokenizer.to_str()
    )


def test_words_beyond_cache_capacity_are_reencoded(monkeypatch, tokenized):
    monkeypatch.setattr(tokenization, "_CACHED_WORDS", 2)
    for _ in range(2):
        assert_wordwise_encoding_matches_full_text(["a1 b2 c3 Four"])
    assert [" ".join(tokenized).count(word) for word in ("a1", "b2", "c3")] == [1, 1, 2]
