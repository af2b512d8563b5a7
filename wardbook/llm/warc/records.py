"""Encoding and parsing of WARC records, uncompressed or with one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "WL", whose eight bytes give the size of the rest of the member.
# Other readers ignore the field. This one uses it to skip a record without decompressing it.
_SIZED_MEMBER_HEADER = _GZIP_MAGIC + struct.pack(
    "<BBIBBH2sH", 8, 4, 0, 0, 255, 12, b"WL", 8
)
_MEMBER_SIZE_STRUCT = struct.Struct("<Q")
_HEADER_READ_BYTES = 512
_MAX_HEADER_LINE_BYTES = 16 << 20


class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name. The content block is read lazily."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO) -> None:
        self.headers, self._stream = headers, stream
        if not re.fullmatch("[0-9]+", headers.get("content-length", "")):
            raise ValueError("a record has no Content-Length")
        self.unread = int(headers["content-length"])

    def read_content(self) -> tuple[str | None, bytes]:
        """Return the HTTP head (None if not HTTP) and the raw payload. Call before advancing to the next record."""
        block = self._stream.read(self.unread)
        if len(block) < self.unread:
            raise EOFError("the archive ends inside a record")
        self.unread = 0
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        http_head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        return http_head.decode("latin-1"), b"".join(payload)


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int = 1
) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"
    member_body = zlib.compress(record, compression_level)[2:-4] + struct.pack(
        "<II", zlib.crc32(record), len(record) % 2**32
    )
    return (
        _SIZED_MEMBER_HEADER + _MEMBER_SIZE_STRUCT.pack(len(member_body)) + member_body
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive, skipping content blocks that the caller does not read."""
    file_size = file.seek(0, io.SEEK_END)
    position = file.seek(0)
    while (prefix := file.read(len(_SIZED_MEMBER_HEADER) + _MEMBER_SIZE_STRUCT.size))[
        : -_MEMBER_SIZE_STRUCT.size
    ] == _SIZED_MEMBER_HEADER:
        (size,) = _MEMBER_SIZE_STRUCT.unpack(prefix[-_MEMBER_SIZE_STRUCT.size :])
        position += len(prefix) + size
        if position > file_size:
            raise EOFError("the archive ends inside a record")
        member = io.BufferedReader(
            _GzipMemberReader(file, prefix, size), _HEADER_READ_BYTES
        )
        yield Record(_read_headers(member) or {}, member)
        file.seek(position)

    file.seek(position)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )
    while (headers := _read_headers(stream)) is not None:
        yield (record := Record(headers, stream))
        if record.unread:
            stream.seek(record.unread - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise EOFError("the archive ends inside a record")


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at EOF.

    Folded lines are joined, and a duplicate header keeps its first value.
    """
    lines = iter(lambda: stream.readline(_MAX_HEADER_LINE_BYTES), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:20]!r}")
    fields: list[bytes] = []
    for line in lines:
        if not line.strip(b"\r\n"):
            pairs = (
                field.decode(errors="replace").partition(":")
                for field in reversed(fields)
            )
            return {
                name.strip().lower(): value.strip(" \t") for name, _, value in pairs
            }
        if fields and line.startswith((b" ", b"\t")):
            fields[-1] += b" " + line.strip()
        else:
            fields.append(line.strip())
    raise EOFError("the archive ends inside a record's headers")


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, start: bytes, size: int) -> None:
        self._file, self._left = file, size
        self._inflater = zlib.decompressobj(wbits=31)
        self._inflater.decompress(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._left, len(buffer)))
                self._left -= len(compressed)
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise EOFError("a gzip member is cut short")
        return 0
