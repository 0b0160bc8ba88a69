"""Storage for a tokenized corpus, with random access to any token or document.

A store is a folder of ``.dac`` files and their manifest. Each file holds a contiguous range of
documents. Its header consists of little-endian 64-bit words: a signature, the document count, the
document ids and their end offsets. The token ids follow, encoded with ``dac``.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from martsmith import storage
from martsmith.llm import dac, task_files
from martsmith.llm.arrays import batch_slices
from martsmith.llm.corpus import deduplicate_by_key
from martsmith.llm.tokenization import TOKEN_ID_DTYPE, Encoding
from martsmith.operators.running import sum_before, with_running_aggregates
from martsmith.workers import map_batches

_SIGNATURE = b"TOKDAC\x00\x01"
_INT_DTYPE = np.dtype("<i8")
_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_TOKENS = 1 << 18
_MANIFEST_SCHEMA = (
    "name string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


class _EncodedBatch(NamedTuple):
    doc_ids: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray


class TokenFile:
    """Reader for one token store file. ``tokens[index]`` decodes only the requested token id."""

    def __init__(self, file: pa.NativeFile) -> None:
        header = file.read_at(16, 0)
        if header[:8] != _SIGNATURE:
            raise ValueError("not a token file")
        num_docs = int.from_bytes(header[8:], "little")
        self.doc_ids, ends = np.frombuffer(
            file.read_at(16 * num_docs, 16), _INT_DTYPE
        ).reshape(2, num_docs)
        self.offsets = np.concatenate([[0], ends])
        self.tokens = dac.Reader(file.read_at, 16 + 16 * num_docs)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, including the end-of-document token."""
        index = int(self.doc_ids.searchsorted(doc_id))
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        start, end = self.offsets[index : index + 2].tolist()
        return self.tokens.read(start, end - start)


def write_token_store(
    docs: DataFrame, folder: str, encoding: Encoding, file_tokens: int = 1 << 22
) -> DataFrame:
    """Tokenize the full texts into a new store in ``folder``, sorted by ``doc_id``, and return
    its manifest. Each file rolls over after the first batch that brings it to ``file_tokens``.

    Null and empty texts produce only the end-of-document token. Rows with a null ``doc_id`` are
    dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored. Empty input
    produces a store with no data files.
    """
    folder = storage.qualify_path(docs.sparkSession, folder)
    text = make_valid_utf8(coalesce("text", lit("")))
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_partition = partial(
        _write_files, folder=folder, encoding=encoding, file_tokens=file_tokens
    )
    files = map_batches(
        sorted_texts.withColumn("text", text), write_partition, _MANIFEST_SCHEMA
    )
    return task_files.commit_manifest(files, folder)


def read_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add each file's global token offset as ``start``."""
    manifest = task_files.read_manifest(spark, folder)
    return with_running_aggregates(
        manifest, [], ["first_doc_id"], start=sum_before(col("n_tokens"))
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset),
    ``n_tokens``, and ``token_ids`` packed as little-endian unsigned 32-bit integers."""
    files = task_files.spread(
        read_token_manifest(spark, folder).select("path", "start")
    )
    return map_batches(files, _read_files, _DOCUMENTS_SCHEMA)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, encoding: Encoding, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    pending: list[_EncodedBatch] = []
    for batch in batches:
        for batch_slice in batch_slices(
            pc.binary_length(batch["text"]), min(_ENCODE_BATCH_BYTES, file_tokens)
        ):
            chunk = batch[batch_slice]
            pending.append(
                _EncodedBatch(
                    np.array(chunk["doc_id"]), *encoding.encode(chunk["text"])
                )
            )
            if sum(len(encoded.tokens) for encoded in pending) >= file_tokens:
                yield _write_file(folder, pending)
                pending = []
    if pending:
        yield _write_file(folder, pending)


def _write_file(
    folder: str, encoded_batches: Iterable[_EncodedBatch]
) -> pa.RecordBatch:
    doc_ids, tokens, counts = map(np.concatenate, zip(*encoded_batches))
    name, file = task_files.create_file(folder, ".dac")
    with file:
        file.write(_SIGNATURE)
        file.write(
            np.concatenate([[len(doc_ids)], doc_ids, counts.cumsum()], dtype=_INT_DTYPE)
        )
        file.writelines(dac.encode(tokens))
    return pa.record_batch(
        {
            "name": [name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_docs": [len(doc_ids)],
            "n_tokens": [len(tokens)],
        }
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with task_files.open_file(entry["path"]) as handle:
            file = TokenFile(handle)
            counts = np.diff(file.offsets)
            for batch_slice in batch_slices(counts, _DECODE_BATCH_TOKENS):
                start, ends = (
                    int(file.offsets[batch_slice.start]),
                    counts[batch_slice].cumsum(),
                )
                tokens = file.tokens.read(start, int(ends[-1])).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[batch_slice],
                        "start": entry["start"] + file.offsets[batch_slice],
                        "n_tokens": counts[batch_slice],
                        "token_ids": [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(tokens, ends[:-1])
                        ],
                    }
                )
