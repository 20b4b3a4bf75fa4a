"""Executor-side reader for ARC, the web archive format that preceded WARC.

A record consists of a header line followed by the number of bytes it declares. Each file starts with a `filedesc://`
record whose content specifies the format version, which determines the fields of subsequent header lines.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from lotlens.sources.files import open_file

# Header line patterns by version. Old crawlers left spaces in URLs and content types, so matching anchors on the date.
# Version 2 adds a result code, a checksum, a location, an offset and a file name, none of which WARC needs.
_COMMON_HEADER_PATTERN = (
    rb"(?P<url>\S.*?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
HEADER_PATTERNS = {
    1: re.compile(_COMMON_HEADER_PATTERN + rb" (?P<length>\d{1,18})"),
    2: re.compile(
        _COMMON_HEADER_PATTERN + rb" \S+ \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,18})"
    ),
}
FILE_DESCRIPTION = b"filedesc://"

STREAM_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)
MAX_LINE_BYTES = 1 << 24

_READ_BYTES = 1 << 22
_UNPRINTABLE = re.compile(rb"[^ -~]")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


class ArcRecord(NamedTuple):
    url: str
    address: str
    date: str
    content_type: str
    content: bytes


class CorruptSegment(NamedTuple):
    """A section of a file that could not be parsed as a record."""

    reason: str


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped file as an uncompressed byte stream."""
    with open_file(location) as file:
        stream = io.BufferedReader(file, _READ_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


def read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes in chunks, so a corrupt length cannot allocate more memory than the file's data needs."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_BYTES))):
            raise EOFError
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's headers, with the blank line, and its payload. Any other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    headers_end = (
        match.end() if (match := _END_OF_HEADERS.search(content)) else len(content)
    )
    return content[:headers_end], content[headers_end:]


def read_records(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield records from one or more concatenated ARC files, resuming at the next valid header after corrupt data."""
    version, in_corrupt_segment = 1, False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            if not (line := line.strip()):
                continue
            is_file_header = line.startswith(FILE_DESCRIPTION)
            header = HEADER_PATTERNS[1 if is_file_header else version].fullmatch(line)
            if not header or not (date := _to_warc_timestamp(header["date"].decode())):
                if not in_corrupt_segment:
                    yield CorruptSegment("unreadable header line")
                in_corrupt_segment = True
                continue
            in_corrupt_segment, content = False, read_in_chunks(
                stream, int(header["length"])
            )
            if is_file_header:
                version = 2 if content.startswith(b"2 ") else 1
            url, address, content_type = (
                _escape_unprintable(header[name])
                for name in ("url", "address", "content_type")
            )
            yield ArcRecord(
                url.replace(" ", "%20"), address, date, content_type, content
            )
    except STREAM_ERRORS:
        yield CorruptSegment("cut off")


def _to_warc_timestamp(arc_timestamp: str) -> str | None:
    """Convert a GMT `YYYYMMDDhhmmss` timestamp to WARC format, zero-padding time digits that old files omit."""
    try:
        return (
            datetime.fromisoformat(
                f"{arc_timestamp[:8]}T{arc_timestamp[8:14]:0<6}"
            ).isoformat()
            + "Z"
        )
    except ValueError:
        return None


def _escape_unprintable(field: bytes) -> str:
    return _UNPRINTABLE.sub(lambda match: b"%%%02X" % ord(match[0]), field).decode()
