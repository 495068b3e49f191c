"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

_HEADER_FOLD_PATTERN = re.compile(rb"\r\n[ \t]+")
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 14


def labelled_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def hex_digest(digest: str) -> str:
    """Convert a labelled SHA-1 digest to lowercase hex. Most crawlers write base32, some hex."""
    value = digest.partition(":")[2]
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode and gzip one record, omitting null headers and percent-encoding control characters.

    The result always ends in a zero byte, the most significant byte of the gzip size field. If the
    record is too large for that byte to be zero, an empty gzip member is appended.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_escape_control_characters(value)}"
        for name, value in headers.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    member = zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, 3, _GZIP_WBITS
    )
    return member if member[-1] == 0 else member + zlib.compress(b"", 3, _GZIP_WBITS)


def decode_records(
    archive: memoryview,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's archive offset, stored size, headers (with lowercase names) and block.

    Records in the same gzip member share its offset and size. Corrupt data raises ``ValueError``.
    """
    if bytes(archive[:2]) != _GZIP_MAGIC:
        yield from _parse_uncompressed_records(bytes(archive))
        return
    offset = 0
    while offset < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        end = offset
        while not decompressor.eof:
            if end == len(archive):
                raise ValueError(f"The gzip member at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(archive[end : end + _READ_BYTES]))
            except zlib.error as error:
                raise ValueError(
                    f"The gzip member at byte {offset} is damaged"
                ) from error
            end = min(end + _READ_BYTES, len(archive))
        end -= len(decompressor.unused_data)
        for _, _, headers, block in _parse_uncompressed_records(b"".join(chunks)):
            yield offset, end - offset, headers, block
        offset = end


def _parse_uncompressed_records(
    data: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    offset = 0
    while offset < len(data):
        start = data.find(BLANK_LINE, offset) + len(BLANK_LINE)
        if not data.startswith(b"WARC/", offset) or start < offset + len(BLANK_LINE):
            raise ValueError(f"No record starts at byte {offset}")
        lines = (
            _HEADER_FOLD_PATTERN.sub(b" ", data[offset:start])
            .decode(errors="replace")
            .split("\r\n")[1:-2]
        )
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        end = start + int(headers.get("content-length", "-1"))
        if end < start or not data.startswith(BLANK_LINE, end):
            raise ValueError(
                f"The record at byte {offset} does not have its stated length"
            )
        yield offset, end + len(BLANK_LINE) - offset, headers, data[start:end]
        offset = end + len(BLANK_LINE)


def _escape_control_characters(value: object) -> str:
    text = str(value)
    return (
        text
        if text.isprintable()
        else re.sub(r"[\x00-\x1f\x7f]", lambda m: quote(m[0]), text)
    )
