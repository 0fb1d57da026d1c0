"""Serialization and stream parsing of individual WARC (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"
RECORD_END = LINE_END * 2
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 of `payload` in uppercase Base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting `fields` whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + RECORD_END


def _raise_corrupt_archive(fault: str) -> None:
    raise CorruptArchiveError(fault)


def read_header(
    stream: BinaryIO, on_error: Callable[[str], object] = _raise_corrupt_archive
) -> tuple[bytes, dict[str, str]] | None:
    """Return the next complete header as raw bytes and fields with lowercase names, or None at EOF.

    Malformed input is reported to `on_error`, and skipped if the callback does not raise.
    """
    header, fields, name = bytearray(), {}, None
    while line := stream.readline(-1 if header else READ_BYTES):
        text = line.decode(errors="replace")
        if line.startswith(b"WARC/"):
            if header:
                on_error("A header has no end")
            header, fields, name = bytearray(), {}, None
        elif not header:
            if not line.isspace():
                on_error(f"A record starts with {line[:20]!r}")
            continue
        elif line in (LINE_END, b"\n") and fields.get("content-length", "").isdecimal():
            return bytes(header + line), fields
        elif name and text[0] in " \t":
            fields[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
        else:
            on_error("A header has no length, or a line that is no field")
            header.clear()
            continue
        header += line
    if header:
        on_error("A header has no end")
    return None


def iter_gzip_members(
    stream: BinaryIO,
    level: int,
    on_error: Callable[[str], object] = _raise_corrupt_archive,
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record of a decompressed stream as its header fields and a gzip member.

    Records are delimited by Content-Length, so a payload may itself look like a record. Only one
    compressed record is held in memory at a time. Errors go to `on_error`, as in `read_header`.
    """
    while parsed_header := read_header(stream, on_error):
        header, fields = parsed_header
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        chunks = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (data := stream.read(min(remaining_bytes, READ_BYTES))):
                on_error("The last record is cut off")
                return
            chunks.append(compressor.compress(data))
            remaining_bytes -= len(data)
        yield fields, b"".join(
            [*chunks, compressor.compress(RECORD_END), compressor.flush()]
        )


def read_payload(stream: BinaryIO, fields: Mapping[str, str]) -> bytes:
    """Read the content block after a WARC header, stripping the HTTP header if present."""
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(RECORD_END)[2] if is_http else block
