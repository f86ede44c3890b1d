"""Encode and parse WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(
    _VERSION_LINE_PATTERN.pattern + rb"(?:(?:[^\s:]++:|[ \t])[^\n]*+\n)*+\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_INITIAL_READ_BYTES = 4096
_MAX_HEADER_BYTES = 1 << 24


def encode_record(
    headers: Mapping[str, str | None], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting headers set to None. The output is uncompressed if `gzip_level` is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([head, _BLANK_LINE, block, _BLANK_LINE])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_WINDOW)
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers (names lowercased) and body. Duplicate headers keep the last value."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in _LINE_FOLDING_PATTERN.sub(" ", head.decode(errors="replace")).split(
            "\r\n"
        )[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


class ArchiveSplit:
    """A byte range of an archive. A record belongs to the split it starts in, even if it extends past the end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._file_size = file.size()
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._bytes = file.read_at(stop - start + _INITIAL_READ_BYTES, start)

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all well-formed records, including any embedded in a payload."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        spans = []
        pos = self._bytes.find(magic)
        while 0 <= pos < self._stop - self._start:
            offset = self._start + pos
            next_offset = (
                self._gzip_end(offset, None)
                if self._is_gzip
                else self._plain_end(offset)
            )
            if next_offset is not None:
                spans.append((offset, next_offset))
            pos = self._bytes.find(magic, pos + 1)
        offsets, next_offsets = np.array(spans, np.int64).reshape(-1, 2).T
        return offsets, next_offsets

    def records(self, offset: int) -> Iterator[tuple[int, bytes]]:
        """Yield each record's offset and bytes, from a known record boundary to the split's end or a corrupt record."""
        while offset < self._stop:
            chunks: list[bytes] = []
            next_offset = (
                self._gzip_end(offset, chunks)
                if self._is_gzip
                else self._plain_end(offset)
            )
            if next_offset is None:
                return
            record = (
                b"".join(chunks)
                if self._is_gzip
                else self._read(offset, next_offset - offset)
            )
            yield offset, record[: -len(_BLANK_LINE)]
            offset = next_offset

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._file_size - offset)
        pos = offset - self._start
        if size <= 0:
            return b""
        return (
            self._bytes[pos : pos + size]
            if pos + size <= len(self._bytes)
            else self._file.read_at(size, offset)
        )

    def _plain_end(self, offset: int) -> int | None:
        size = _INITIAL_READ_BYTES
        while _BLANK_LINE not in (head := self._read(offset, size)):
            if (
                len(head) < size
                or size >= _MAX_HEADER_BYTES
                or not _VERSION_LINE_PATTERN.match(head)
            ):
                return None
            size *= 4
        length = _parse_record_length(head)
        if (
            length is None
            or self._read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
            != _BLANK_LINE
        ):
            return None
        return offset + length

    def _gzip_end(self, offset: int, chunks: list[bytes] | None) -> int | None:
        """Return a gzip member's end offset if it holds exactly one record. Decompresses into `chunks` if given."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        head = b""
        n_bytes = 0
        while not decompressor.eof:
            compressed = self._read(offset, _INITIAL_READ_BYTES)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if len(head) < _MAX_HEADER_BYTES and _BLANK_LINE not in head:
                head += chunk
            if not compressed or not _PLAIN_MAGIC.startswith(head[: len(_PLAIN_MAGIC)]):
                return None
            if chunks is not None:
                chunks.append(chunk)
            offset = offset + len(compressed)
            n_bytes = n_bytes + len(chunk)
        return (
            offset - len(decompressor.unused_data)
            if _parse_record_length(head) == n_bytes
            else None
        )


def _parse_record_length(head: bytes) -> int | None:
    """Return the total record length, or None if `head` does not start with a complete, valid header."""
    header = _HEADER_PATTERN.match(head)
    length_match = header and _CONTENT_LENGTH_PATTERN.search(header[0])
    return length_match and header.end() + int(length_match[1]) + len(_BLANK_LINE)


def find_chain_exits(offsets: np.ndarray, next_offsets: np.ndarray) -> np.ndarray:
    """Follow each candidate's record chain to the first offset not in `offsets`, which must be sorted ascending."""
    exits = next_offsets.copy()
    while True:
        next_indices = np.minimum(np.searchsorted(offsets, exits), len(offsets) - 1)
        has_next = offsets[next_indices] == exits
        if not has_next.any():
            return exits
        exits[has_next] = exits[next_indices[has_next]]
