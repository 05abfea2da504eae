"""Web archive record formats: ARC versions 1 and 2, and WARC 1.1."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

# ARC header line fields, keyed by format version.
ARC_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "result",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
_PRINTABLE = bytes(range(0x21, 0x7F))
_EARLIEST_DATE = "00010101000000"
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n")
_READ_BYTES = 1 << 24


class ArchiveError(ValueError):
    """Raised when a file does not match the expected archive format."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record with its header ``fields`` and its byte ``offset`` in the uncompressed file."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def describes_file(self) -> bool:
        return self.fields["url"].startswith("filedesc:")

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.fields["length"])


class ArcReader:
    """Iterates over the records of an ARC file, or concatenated ARC files, using their declared lengths.

    After a corrupt record, lines are skipped until the next valid header line and counted in ``skipped_bytes``.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, offset = None, 0
        while line := self._stream.readline():
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            if line.startswith(b"filedesc:"):
                fields = _arc_fields(line, 2) or _arc_fields(line, 1)
            else:
                fields = version and _arc_fields(line, version)
            if not fields and version is None:
                raise ArchiveError("the file does not begin with an ARC version block")
            if not fields:
                self.skipped_bytes += len(line)
                continue
            record = ArcRecord(
                start, fields, _read_at_most(self._stream, int(fields["length"]))
            )
            offset += len(record.block)
            if record.describes_file:
                version = _arc_version(record.block)
            yield record


def _arc_version(block: bytes) -> int:
    version_match = re.match(rb"\s*(\d{1,3})\s", block)
    if not version_match or int(version_match[1]) not in ARC_FIELDS:
        raise ArchiveError(f"unknown ARC version in {block[:20]!r}")
    return int(version_match[1])


def _arc_fields(line: bytes, version: int) -> dict[str, str] | None:
    """Parse an ARC header line, converting its date to ISO 8601. Return None if it is not a valid header."""
    names = ARC_FIELDS[version]
    # Old crawlers left spaces and raw bytes in URLs, so split from the right and percent-encode the values.
    values = line.rstrip(b"\r\n ").rsplit(b" ", len(names) - 1)
    if (
        len(values) < len(names)
        or b":" not in values[0]
        or not re.fullmatch(rb"\d{1,18}", values[-1])
    ):
        return None
    fields = {name: quote(value, _PRINTABLE) for name, value in zip(names, values)}
    if not re.fullmatch(r"\d{4,17}", fields["date"]):
        return None
    digits = fields["date"][:14] + _EARLIEST_DATE[len(fields["date"]) :]
    try:
        return fields | {
            "date": f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]}').isoformat()}Z"
        }
    except ValueError:
        return None


def _read_at_most(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so memory is bounded by the file size even if the length is corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the trailing blank line) and payload. Other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEAD.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header into a dict keyed by lowercase name."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty ``fields`` and adding the block's digest and length."""
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a WARC file."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"expected a WARC record, not {line[:40]!r}")
        header_lines = [line]
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = header_fields(b"".join(header_lines))
        if not fields.get("content-length", "").isdecimal():
            raise ArchiveError("a WARC record has no valid length")
        block = _read_at_most(stream, int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ArchiveError("the file ends inside a WARC record")
        yield fields, block
