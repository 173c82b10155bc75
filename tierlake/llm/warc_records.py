"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 31


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record_id(name: str) -> str:
    """Return a deterministic record id (a UUIDv5 URN) derived from ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its content length and block digest. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
        wbits=_GZIP_WBITS,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in an uncompressed stream, raising on corrupt records."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip(" \t")
        block = stream.read(int(headers["Content-Length"]))
        terminator = stream.read(4)
        digest = f"sha1:{sha1_base32(block)}"
        if (
            terminator != b"\r\n\r\n"
            or headers.get("WARC-Block-Digest", digest) != digest
        ):
            raise ValueError(f"the record {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block
