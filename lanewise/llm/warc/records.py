"""Low-level WARC record encoding and streaming parsing.

A compressed archive has one gzip member per record. Like some crawlers, the writer stores each member's length in the
gzip extra field ``sl``, which lets the reader skip a record without decompressing it. If the field is absent, the
reader decompresses and discards the record in chunks. In an uncompressed archive it seeks past the record.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with no timestamp and one 8-byte extra field holding the member's compressed and uncompressed lengths.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_MEMBER_HEAD_BYTES = len(_MEMBER_START) + 8
_MEMBER_OVERHEAD = _MEMBER_HEAD_BYTES + 8

_HEADER_STEP, _BLOCK_STEP = 2**10, 2**16
MAX_HEADER_LINE = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(headers: Mapping[str, str], block: bytes, *, compress: bool) -> bytes:
    """Serialize a record. Control characters in headers are percent-encoded so they cannot break the header line."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), line) for line in lines
    )
    record = b"".join([header_text.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])
    if not compress:
        return record
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack("<II", len(compressed) + _MEMBER_OVERHEAD, len(record))
    return b"".join(
        [
            _MEMBER_START,
            lengths,
            compressed,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (status line and headers) and body."""
    separator = re.search(rb"\r?\n\r?\n", block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    return head.decode(errors="replace"), body


class RecordReader:
    """Iterates over record headers in a seekable file, keyed by lower-case name. Content blocks are read on demand."""

    def __init__(self, file: BinaryIO):
        self._size = file.seek(0, io.SEEK_END)
        file.seek(0)
        self._content = (
            _GzipStream(file, self._size)
            if file.read(2) == _GZIP_MAGIC
            else _UncompressedStream(file, self._size)
        )
        self._unread = 0
        file.seek(0)

    def __iter__(self) -> Iterator[dict[str, str]]:
        while line := self._content.read_line():
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
                headers = self._read_headers()
                if not re.fullmatch("[0-9]+", headers.get("content-length", "")):
                    raise CorruptArchiveError("a record has no length")
                self._unread = int(headers["content-length"])
                yield headers
                self._content.skip(self._unread)

    def read_block(self) -> bytes:
        """Read the content block of the current record."""
        length, self._unread = self._unread, 0
        block = self._content.read(length)
        if len(block) < length:
            raise CorruptArchiveError("the file ends inside a record")
        return block

    def _read_headers(self) -> dict[str, str]:
        headers, name = {}, None
        while line := self._content.read_line().decode(errors="replace"):
            if not line.rstrip("\r\n"):
                return headers
            if name and line[0] in " \t":
                headers[name] += " " + line.strip(" \t\r\n")
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                value = value.strip(" \t\r\n")
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        raise CorruptArchiveError("the file ends inside a record's headers")


class _UncompressedStream:
    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def read_line(self) -> bytes:
        return self._file.readline(MAX_HEADER_LINE)

    def read(self, length: int) -> bytes:
        return self._file.read(min(length, self._size))

    def skip(self, length: int) -> None:
        if self._file.tell() + length > self._size:
            raise CorruptArchiveError("the file ends inside a record")
        self._file.seek(length, io.SEEK_CUR)


class _GzipStream:
    """A stream over concatenated gzip members that decompresses lazily."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._inflater, self._ready = None, bytearray()
        # The current member's end offset and remaining uncompressed bytes, if its header records the lengths.
        self._member_end = self._member_left = None

    def read_line(self) -> bytes:
        search_offset = 0
        while (end := self._ready.find(b"\n", search_offset)) < 0:
            search_offset = len(self._ready)
            if search_offset >= MAX_HEADER_LINE or not self._inflate(_HEADER_STEP):
                return self._take(search_offset)
        return self._take(end + 1)

    def read(self, length: int) -> bytes:
        while len(self._ready) < length and self._inflate(_BLOCK_STEP):
            pass
        return self._take(length)

    def skip(self, length: int) -> None:
        if (
            self._inflater
            and self._member_left == length + len(b"\r\n\r\n") - len(self._ready)
            and length
        ):
            self._file.seek(self._member_end)
            self._inflater, length = None, 0
            self._ready.clear()
        while length := length - len(self._take(length)):
            if not self._inflate(_BLOCK_STEP):
                raise CorruptArchiveError("the file ends inside a record")

    def _take(self, length: int) -> bytes:
        chunk = bytes(self._ready[:length])
        del self._ready[:length]
        return chunk

    def _inflate(self, max_bytes: int) -> bool:
        """Decompress up to ``max_bytes`` more bytes into the buffer. Return False at end of file."""
        if self._inflater is None and not self._open_member():
            return False
        compressed = self._inflater.unconsumed_tail or self._file.read(max_bytes // 4)
        try:
            decompressed = self._inflater.decompress(compressed, max_bytes)
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error
        self._ready += decompressed
        if self._member_left is not None:
            self._member_left -= len(decompressed)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        elif not compressed and not decompressed:
            raise CorruptArchiveError("the file ends inside a gzip member")
        return True

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEAD_BYTES)
        self._file.seek(start)
        self._member_end = self._member_left = None
        if header[:4] == _MEMBER_START[:4] and header[10:-8] == _MEMBER_START[10:]:
            compressed_length, uncompressed_length = struct.unpack("<II", header[-8:])
            if _MEMBER_OVERHEAD < compressed_length <= self._size - start:
                self._member_end, self._member_left = (
                    start + compressed_length,
                    uncompressed_length,
                )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
