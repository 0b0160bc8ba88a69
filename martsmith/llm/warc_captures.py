"""Read WARC archives into one nested row per capture.

A transaction's request, response and metadata records may appear in any order and in different
files, and crawlers differ in which record references which. A capture is therefore a connected
component of the undirected graph formed by ``WARC-Concurrent-To`` references.
"""

import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martsmith.llm import task_files
from martsmith.llm.corpus import deduplicate_by_key
from martsmith.llm.warc_records import CorruptArchiveError, WarcRecord, parse_records
from martsmith.operators.components import find_component_roots
from martsmith.operators.frames import union_by_name
from martsmith.operators.joins import skew_join
from martsmith.operators.sieve import split_by_bloom_filter
from martsmith.workers import map_batches
from martsmith.workspace import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_RECORD_TYPES_BY_PART = {
    "requests": ["request"],
    "responses": ["response", "revisit", "resource"],
    "metadata": ["metadata"],
}
_PAYLOAD_COLUMNS = ["payload", "payload_bytes", "payload_digest"]
_BATCH_BYTES = 8 << 20
_RECORD_BYTES = 1024


def read_records(files: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Read one row per ``WarcRecord`` from the plain or gzipped archives in ``files.path``.

    Archives are streamed, so they may be any size. A corrupt archive fails the job with an error
    that includes its path.
    """
    read_fn = partial(_read_files, keep_payloads=keep_payloads)
    return map_batches(
        task_files.spread(files.select("path")),
        read_fn,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def assemble_captures(records: DataFrame, part_records: int = 1000) -> DataFrame:
    """Group records into captures, each with a ``capture_id`` (its minimum record ID) and
    ``requests``, ``responses`` and ``metadata`` arrays sorted by record ID.

    A revisit gets the payload of the response it references, or nulls if that response is not in
    ``records``. An unlinked record forms its own capture, and records that reference the same
    missing record share one. Records are deduplicated by ID; those with no ID or of other types,
    such as ``warcinfo``, are dropped. To bound row size, a capture with more than
    ``part_records`` records is split across several rows, distinguished by ``part``.
    """
    record_types = [
        record_type
        for part_types in _RECORD_TYPES_BY_PART.values()
        for record_type in part_types
    ]
    records = materialize(
        records.select(*_RECORD_SCHEMA.names).where(
            col("record_type").isin(record_types)
        )
    )
    records = deduplicate_by_key(records, "record_id", *_RECORD_SCHEMA.names)
    roots = find_component_roots(records.select("record_id", explode("concurrent_to")))
    oversized_captures = (
        roots.groupBy("root").count().where(col("count") >= part_records)
    )
    part = pmod(xxhash64("node"), floor(col("count") / part_records) + 1)
    assignments = skew_join(roots, oversized_captures, "root", "left").select(
        col("node").alias("record_id"), "root", part.alias("part")
    )

    assigned_records = skew_join(
        _resolve_revisits(records), assignments, "record_id", "left"
    )
    record = struct(*_RECORD_SCHEMA.names)
    record_arrays = (
        sort_array(
            collect_list(when(col("record_type").isin(part_types), record))
        ).alias(name)
        for name, part_types in _RECORD_TYPES_BY_PART.items()
    )
    capture_id = coalesce("root", "record_id").alias("capture_id")
    return assigned_records.groupBy(capture_id, zeroifnull("part").alias("part")).agg(
        *record_arrays
    )


def get_field_value(record: Column, name: str) -> Column:
    """Return the first value of an HTTP header or metadata field in ``record``, or null if absent."""
    pattern = rf"(?im)^\Q{name}\E[ \t]*:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(record["head"], lit(pattern), 1), 0)


def _resolve_revisits(records: DataFrame) -> DataFrame:
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop(*_PAYLOAD_COLUMNS)
    payload_records = records.where("record_type IN ('response', 'resource')")
    originals, _ = split_by_bloom_filter(
        payload_records.select(col("record_id").alias("refers_to"), *_PAYLOAD_COLUMNS),
        revisits,
        "refers_to",
    )
    resolved = skew_join(revisits, originals, "refers_to", "left")
    return union_by_name(records.where(~is_revisit), resolved)


def _read_files(
    batches: Iterator[pa.RecordBatch], keep_payloads: bool
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_archive(path, keep_payloads):
            buffer.append(record)
            buffer_bytes += (
                _RECORD_BYTES + len(record.head or "") + len(record.payload or b"")
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)


def _read_archive(path: str, keep_payloads: bool) -> Iterator[WarcRecord]:
    with io.BufferedReader(task_files.open_stream(path), 1 << 20) as stream:
        try:
            yield from parse_records(stream, keep_payloads)
        except (CorruptArchiveError, OSError) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error
