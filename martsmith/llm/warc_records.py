"""Serialize and parse individual WARC (ISO 28500) records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_FIELD_PATTERN = re.compile(r"^([^:\s]+)[ \t]*:[ \t]*([^\r\n]*)", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_LINE_ENDS = (b"\r\n", b"\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains a malformed record."""


class WarcRecord(NamedTuple):
    """A parsed record. ``head`` holds the HTTP start line and headers, or a block of WARC fields.
    ``payload`` is the raw remainder of the block; its size and digest are computed on read.
    """

    record_id: str
    record_type: str | None
    concurrent_to: list[str]
    refers_to: str | None
    target_uri: str | None
    date: str | None
    head: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str


def compute_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as it appears after ``sha1:`` in WARC fields."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to any record."""
    field_lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + b"\r\n\r\n", 1, _GZIP_WBITS)


def parse_records(stream: BinaryIO, keep_payloads: bool = True) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed archive. Blocks are delimited by ``Content-Length``,
    so a payload may contain arbitrary bytes, including text that looks like a record.
    """
    for line in stream:
        if line in _LINE_ENDS:
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
        header_pairs = _read_header(stream)
        fields = dict(header_pairs)
        length = fields.get("content-length", "")
        record_id = fields.get("warc-record-id")
        if not length.isdecimal() or not record_id:
            raise CorruptArchiveError("a record lacks its id or its length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise CorruptArchiveError(f"record {record_id} is cut short")
        head, payload = _split_block(block, fields.get("content-type", "").lower())
        yield WarcRecord(
            record_id,
            fields.get("warc-type"),
            [value for name, value in header_pairs if name == "warc-concurrent-to"],
            fields.get("warc-refers-to"),
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            head,
            payload if keep_payloads else None,
            len(payload),
            compute_digest(payload),
        )


def _read_header(stream: BinaryIO) -> list[tuple[str, str]]:
    lines = []
    for line in stream:
        if line in _LINE_ENDS:
            text = _LINE_FOLD_PATTERN.sub(" ", b"".join(lines).decode(errors="replace"))
            return [
                (name.lower(), value.rstrip())
                for name, value in _FIELD_PATTERN.findall(text)
            ]
        lines.append(line)
    raise CorruptArchiveError("a record's header is cut short")


def _split_block(block: bytes, content_type: str) -> tuple[str | None, bytes]:
    if content_type.startswith("application/warc-fields"):
        return block.decode(errors="replace"), b""
    if content_type.startswith("application/http"):
        head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
        return head.decode(errors="replace"), b"".join(body)
    return None, block
