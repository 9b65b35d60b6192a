"""WARC 1.1 record framing (ISO 28500): header fields and a content block, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3
GZIP_WBITS = 16 + zlib.MAX_WBITS


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Return a gzipped record, omitting fields that are None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE]),
        GZIP_LEVEL,
        GZIP_WBITS,
    )


def read_records(stream: BinaryIO, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lower-case name, and its block. Raise on a corrupt or truncated archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: expected a WARC record, found {line[:40]!r}")
        fields, field_name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[field_name] += " " + line.strip(" \t")
            else:
                field_name, _, value = line.partition(":")
                field_name = field_name.lower()
                fields[field_name] = value.strip(" \t")
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"{name}: record {fields.get('warc-record-id')} is cut off or has a wrong length"
            )
        yield fields, block
