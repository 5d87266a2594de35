"""Encode and decode WARC 1.1 records (ISO 28500). Output is deterministic: no system clock or randomness is used."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 6


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id (UUIDv5) derived from ``key_parts``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def encode_header_value(value: object) -> str:
    """Format a value as single-line ASCII, percent-encoding whitespace, control and non-ASCII characters."""
    return quote(str(value), safe=string.punctuation)


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP 200 status line and headers for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, adding the block digest and length. Null headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"".join(
            [VERSION, header_text.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]
        ),
        COMPRESSION_LEVEL,
        mtime=0,
    )


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in a gzipped archive, validating its length and digest."""
    with gzip.GzipFile(fileobj=stream, mode="rb") as archive:
        while version := archive.readline():
            lines = iter(lambda: archive.readline().rstrip(b"\r\n").decode(), "")
            headers = {
                name: value.strip()
                for name, _, value in (line.partition(":") for line in lines)
            }
            block = archive.read(int(headers.get("Content-Length", 0)))
            is_well_formed = (
                version == VERSION
                and archive.read(len(HEADER_TERMINATOR)) == HEADER_TERMINATOR
            )
            if not is_well_formed or headers.get(
                "WARC-Block-Digest"
            ) != format_sha1_digest(block):
                raise CorruptArchiveError(
                    f"The record {headers.get('WARC-Record-ID')} is damaged"
                )
            yield headers, block
