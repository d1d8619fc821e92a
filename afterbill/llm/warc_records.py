"""The bytes of WARC records, plain or each in a gzip member of its own, for use inside tasks."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+")
_FIELD = re.compile(r"^([\w-]+):(.*)", re.MULTILINE)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_STEP_BYTES = 1 << 13


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """A record with those of the fields that are not None, compressed unless ``gzip_level`` is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    return record if gzip_level is None else gzip.compress(record, gzip_level, mtime=0)


class ArchiveRange:
    """The records that may start in a byte range of an archive. They can end anywhere beyond it."""

    def __init__(self, file: pa.NativeFile, begin: int, end: int):
        self._file = file
        self._size = file.size()
        self._begin = begin
        self._end = end
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._data = file.read_at(end - begin + _STEP_BYTES, begin)

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """The offset of everything that looks like a whole record, and that of its successor.

        Some may lie inside a payload. Only a chain of successors from the file's start can tell.
        """
        magic = re.compile(re.escape(_GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC))
        offsets = (self._begin + match.start() for match in magic.finditer(self._data))
        found = [
            (offset, end)
            for offset in offsets
            if offset < self._end and (end := self._successor(offset))
        ]
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)

    def records(self) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """The offset, lower-cased fields and payload of each record, given that one starts the range."""
        offset = self._begin
        while offset < self._end:
            if self._is_gzip:
                pieces, ends = zip(*self._inflate(offset))
                record, end = b"".join(pieces), ends[-1]
            else:
                end = self._successor(offset)
                record = self._read(offset, end - offset)
            yield offset, *_parse_record(record)
            offset = end

    def _successor(self, offset: int) -> int | None:
        return self._member_end(offset) if self._is_gzip else self._record_end(offset)

    def _record_end(self, offset: int) -> int | None:
        size = _STEP_BYTES
        while lines := _HEADER_LINES.match(head := self._read(offset, size)):
            if len(head) < size or b"\n" in head[lines.end() :]:
                length = _record_length(head, lines)
                return (
                    offset + length
                    if length and self._read(offset + length - 4, 4) == _BLANK_LINE
                    else None
                )
            size *= 8
        return None

    def _member_end(self, offset: int) -> int | None:
        head, end = b"", None
        try:
            for piece, end in self._inflate(offset):
                head += piece[: len(_PLAIN_MAGIC) - len(head)]
                if not _PLAIN_MAGIC.startswith(head):
                    return None
        except zlib.error:
            return None
        return end if head == _PLAIN_MAGIC else None

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """The content of a gzip member in bounded pieces, each with the offset that has been reached."""
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not (data := self._read(offset, _STEP_BYTES)):
                raise zlib.error("the file ends inside a member")
            piece = member.decompress(data)
            offset += len(data) - len(member.unused_data)
            yield piece, offset

    def _read(self, offset: int, length: int) -> bytes:
        length = max(min(length, self._size - offset), 0)
        start = offset - self._begin
        in_memory = not length or start + length <= len(self._data)
        return (
            self._data[start : start + length]
            if in_memory
            else self._file.read_at(length, offset)
        )


def _record_length(head: bytes, lines: re.Match) -> int | None:
    """The length of a whole record by its header, or None if the header is not complete."""
    stated = _CONTENT_LENGTH.search(lines[0])
    if not stated or not head.startswith(b"\r\n", lines.end()):
        return None
    return lines.end() + 2 + int(stated[1]) + len(_BLANK_LINE)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    lines = _HEADER_LINES.match(record)
    if not lines or _record_length(record, lines) != len(record):
        raise ValueError("a gzip member must hold exactly one WARC record")
    header = _HEADER_CONTINUATION.sub(" ", lines[0].decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t\r") for name, value in _FIELD.findall(header)
    }
    block = record[lines.end() + 2 : -len(_BLANK_LINE)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block
