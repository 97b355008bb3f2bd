"""Serialization and parsing of single WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

# Magic bytes at the start of a record in uncompressed and compressed archives.
PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAX_MAGIC_BYTES = 10

BLANK_LINE = b"\r\n\r\n"

_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_CHUNK_BYTES = 2**14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def serialize_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting fields that are None and percent-encoding control characters in the header."""
    header = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in header.items() if value is not None)
    escaped_lines = (
        re.sub(r"[\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    record = b"".join(
        [
            "\r\n".join(["WARC/1.1", *escaped_lines]).encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_record_at(
    file: io.BufferedReader,
    file_size: int,
    offset: int,
    compressed: bool,
    with_block: bool,
) -> WarcRecord | None:
    """Parse the record at ``offset``, or return None if it is malformed. The block is kept only if ``with_block``."""
    file.seek(offset)
    stream = io.BufferedReader(_GzipMemberReader(file)) if compressed else file
    try:
        fields = _read_header_fields(stream)
        if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
            return None
        length, block = int(fields["content-length"]), b""
        if with_block:
            block = stream.read(length)
        elif compressed:
            while skipped := stream.read(min(length, _CHUNK_BYTES)):
                length -= len(skipped)
        else:
            stream.seek(min(stream.tell() + length, file_size))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or (
            compressed and stream.read(1)
        ):
            return None
    except (zlib.error, EOFError):
        return None
    return WarcRecord(fields, block, stream.raw.end if compressed else file.tell())


def _read_header_fields(stream: io.BufferedReader) -> dict[str, str]:
    """Parse the header at the current position, or return {} if invalid. Duplicate fields keep their last value."""
    fields, name = {}, None
    if not PLAIN_MAGIC.fullmatch(stream.readline(MAX_MAGIC_BYTES)):
        return {}
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].lower()
            fields[name] = match[2].strip(" \t")
        elif name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        else:
            return {}
    return fields


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses the single gzip member starting at the file's current position."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def end(self) -> int:
        """The file offset just past the member. Only valid once the member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed_chunk = self._inflater.unconsumed_tail or self._file.read1(
                _CHUNK_BYTES
            )
            decompressed = self._inflater.decompress(compressed_chunk, len(buffer))
            if not compressed_chunk and not decompressed:
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
