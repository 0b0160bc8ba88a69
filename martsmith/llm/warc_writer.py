"""Write web pages to WARC archives, deduplicating identical payloads."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    unhex,
)

from martsmith import storage
from martsmith.llm import task_files
from martsmith.llm.corpus import deduplicate_by_key, utf8_bytes
from martsmith.llm.warc_records import compute_digest, format_record
from martsmith.operators.joins import skew_join
from martsmith.operators.sieve import bloom_filter_join
from martsmith.workers import map_batches
from martsmith.workspace import materialize, scratch_scope

PAGE_ID_FIELD = "page-id"

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONVERTED_ROWS = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 28,
    capture_time: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` to new ``.warc.gz`` files of about ``file_bytes``; return their manifest.

    Each page becomes one transaction: a response with its UTF-8 ``html``, plus a concurrent
    request for its ``url`` and a metadata record with its ``page_id``. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the lowest ID gets the response and the others get
    a revisit record that references it. ``capture_time`` defaults to the current time.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid
    URI characters are percent-encoded. Rows are deduplicated by ``page_id``, rows without one are
    dropped, and other columns are ignored. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    timestamp = (
        f"{(capture_time or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    writer = _WarcWriter(storage.qualify_path(spark, folder), timestamp, file_bytes)
    url = coalesce(nullif("url", lit("")), lit("about:blank")).cast("binary")
    encoded_pages = pages.select(
        "page_id", url.alias("url"), utf8_bytes("html").alias("payload")
    )
    crawl_id = uuid.uuid4().hex
    with scratch_scope(spark):
        encoded_pages = deduplicate_by_key(encoded_pages, "page_id", "payload", "url")
        revisits = materialize(_find_revisits(encoded_pages, min_revisit_bytes))
        pages_with_ids = bloom_filter_join(
            encoded_pages, revisits, "page_id", "left"
        ).withColumns(
            {
                "id_stem": _build_record_id_prefix(crawl_id, "page_id"),
                "original": _build_record_id_prefix(crawl_id, "original"),
            }
        )
        files = map_batches(
            pages_with_ids, writer.write, "name string, n_pages long, n_bytes long"
        )
        return task_files.commit_manifest(files, folder)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``original`` for pages that duplicate a lower-ID page's payload."""
    eligible_pages = pages.filter(length("payload") >= min_bytes)
    digests = materialize(
        eligible_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    duplicates = skew_join(digests, originals.filter("pages > 1"), "digest")
    return duplicates.filter("page_id != original").select("page_id", "original")


def _build_record_id_prefix(crawl_id: str, page_id_column: str) -> Column:
    """Build a name-based UUID without its last digit, which indexes records in a transaction."""
    digest = md5(concat(lit(crawl_id), col(page_id_column).cast("string")))
    return regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{11}).", "$1-$2-3$3-8$4-$5"
    )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for offset in range(0, len(batch), _CONVERTED_ROWS)
            for page in batch.slice(offset, _CONVERTED_ROWS).to_pylist()
        )
        for first_page in pages:
            filename, file = task_files.create_file(self.folder, ".warc.gz")
            with file:
                n_pages, n_bytes = 0, file.write(self._introduction(filename))
                for page in chain([first_page], pages):
                    n_pages, n_bytes = n_pages + 1, n_bytes + file.write(
                        self._transaction(**page)
                    )
                    if n_bytes >= self.file_bytes:
                        break
            yield pa.record_batch(
                {"name": [filename], "n_pages": [n_pages], "n_bytes": [n_bytes]}
            )

    def _introduction(self, filename: str) -> bytes:
        fields = self._fields("warcinfo", str(uuid.uuid4()), "application/warc-fields")
        block = b"software: martsmith\r\nformat: WARC File Format 1.1\r\n"
        return format_record(fields | {"WARC-Filename": filename}, block)

    def _transaction(
        self,
        page_id: int,
        url: bytes,
        payload: bytes,
        id_stem: str,
        original: str | None,
    ) -> bytes:
        uri = quote(url, _URI_PUNCTUATION)
        record_type = "revisit" if original else "response"
        mime_prefix = "application/http; msgtype="
        response = self._fields(record_type, f"{id_stem}0", f"{mime_prefix}response")
        response |= {
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        }
        response_block = _RESPONSE_HEAD % len(payload)
        if original:
            response["WARC-Profile"] = _IDENTICAL_PAYLOAD
            response["WARC-Refers-To"] = f"<urn:uuid:{original}0>"
        else:
            response_block += payload

        host, _, path = uri.partition("#")[0].partition("//")[2].partition("/")
        request_block = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
        shared_fields = {
            "WARC-Target-URI": uri,
            "WARC-Concurrent-To": response["WARC-Record-ID"],
        }
        request = (
            self._fields("request", f"{id_stem}1", f"{mime_prefix}request")
            | shared_fields
        )
        metadata = (
            self._fields("metadata", f"{id_stem}2", "application/warc-fields")
            | shared_fields
        )
        return (
            format_record(request, request_block)
            + format_record(response, response_block)
            + format_record(metadata, f"{PAGE_ID_FIELD}: {page_id}\r\n".encode())
        )

    def _fields(
        self, record_type: str, record_id: str, content_type: str
    ) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:uuid:{record_id}>",
            "WARC-Date": self.date,
            "Content-Type": content_type,
        }
