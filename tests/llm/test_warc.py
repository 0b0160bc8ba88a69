"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import col

from martsmith.llm.queries import archived_pages
from martsmith.llm.warc_captures import assemble_captures, get_field_value, read_records
from martsmith.llm.warc_records import CorruptArchiveError, parse_records
from martsmith.llm.warc_writer import write_archives
from tests.llm.support import EDGE_CASE_TEXTS, read_parquet_rows, table, make_dirty_df
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_BOUNDARY = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"
)


def build_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: str = "",
    more: str = "",
) -> bytes:
    links = "".join(
        f"warc-concurrent-to:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}{more}"
    return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def read_archives(spark, folder, archives: dict[str, bytes]):
    for name, content in archives.items():
        (folder / name).write_bytes(content)
    return read_records(
        table(spark, "path string", [(f"{folder}/{name}",) for name in archives])
    )


def test_archived_pages_handles_sample_data_edge_cases_and_payload_skew(
    spark, tmp_path
):
    pages = [(row["url"], row["html"]) for row in read_parquet_rows("sf0.001", "pages")]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: x",
        "http://example.org/é#top",
    ]
    edge_cases = [*EDGE_CASE_TEXTS, FAKE_RECORD_BOUNDARY, "long " * 500_000] * 2 + [
        "hot"
    ] * 40
    pages += [(urls[n % 4], html) for n, html in enumerate(edge_cases)]
    rows = [(n - 5, *page) for n, page in enumerate(pages)]
    make_dirty_df(table(spark, PAGES_SCHEMA, rows), "page_id").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    expected, first_id_by_payload = [], {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_as = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(payload), digest, *stored_as))
    assert collect_sorted_rows(archived_pages(spark, str(tmp_path))) == expected


def test_payloads_and_headers_round_trip_across_multiple_files(spark, tmp_path):
    bodies = [FAKE_RECORD_BOUNDARY, "tiny", FAKE_RECORD_BOUNDARY, "tiny", "é" * 50]
    rows = [(n, f"http://example.org/{n}?q=1", html) for n, html in enumerate(bodies)]
    pages = table(spark, PAGES_SCHEMA, rows).coalesce(1)
    files = write_archives(pages, str(tmp_path), min_revisit_bytes=10, file_bytes=1500)
    assert 1 < files.count() < 5

    request = col("requests")[0]
    response = col("responses")[0]
    captures = assemble_captures(read_records(files)).select(
        get_field_value(col("metadata")[0], "page-id").cast("long"),
        response["target_uri"],
        response["payload"].cast("string"),
        response["record_type"],
        get_field_value(request, "host"),
    )
    record_types = ["response", "response", "revisit", "response", "response"]
    assert collect_sorted_rows(captures) == [
        (*row, record_type, "example.org")
        for row, record_type in zip(rows, record_types)
    ]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert content.count(FAKE_RECORD_BOUNDARY.encode()) == 1


def test_resolves_links_in_either_direction_across_files_with_orphans_and_duplicates(
    spark, tmp_path
):
    first_warc = (
        build_warc_record("warcinfo", "i")
        + build_warc_record("request", "a1")
        + build_warc_record("metadata", "a3", "a1")
    )
    first_warc += (
        build_warc_record("request", "b2", "b1")
        + build_warc_record("request", "c2", "c1") * 2
    )
    second_warc = build_warc_record("response", "a2", "a1") + build_warc_record(
        "metadata", "a4", "a1", "a2"
    )
    second_warc += build_warc_record(
        "response", "b1", block="body"
    ) + build_warc_record("metadata", "c3", "c1")
    second_warc += build_warc_record("revisit", "d1", more="WARC-Refers-To: <b1>\r\n")
    second_warc += build_warc_record("revisit", "e1", "e1")
    records = read_archives(
        spark, tmp_path, {"1.warc": first_warc, "2.warc.gz": gzip.compress(second_warc)}
    )
    id_columns = (
        f"{column}.record_id" for column in ("requests", "responses", "metadata")
    )
    captures = assemble_captures(records).select(
        "capture_id", *id_columns, "responses.payload"
    )
    assert collect_sorted_rows(captures) == [
        ("<a1>", ["<a1>"], ["<a2>"], ["<a3>", "<a4>"], [b""]),
        ("<b1>", ["<b2>"], ["<b1>"], [], [b"body"]),
        ("<c1>", ["<c2>"], [], ["<c3>"], []),
        ("<d1>", [], ["<d1>"], [], [b"body"]),
        ("<e1>", [], ["<e1>"], [], [None]),
    ]


def test_splits_large_capture_without_losing_records(spark, tmp_path):
    metadata_records = b"".join(
        build_warc_record("metadata", f"m{n}", "a") for n in range(200)
    )
    records = read_archives(
        spark,
        tmp_path,
        {"1.warc": build_warc_record("response", "a") + metadata_records},
    )
    parts = assemble_captures(records, part_records=20).collect()
    assert {part.capture_id for part in parts} == {"<a>"}
    sizes = [len(part.metadata) + len(part.responses) for part in parts]
    assert sum(sizes) == 201 and max(sizes) < 40


def test_archived_pages_handles_empty_input(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.0\r\n\r\n",
        build_warc_record("a", "a")[:30],
        build_warc_record("a", "a", block="body")[:-6],
    ],
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(io.BytesIO(content)))
