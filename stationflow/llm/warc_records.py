"""WARC record serialization (ISO 28500): encode records as gzip members and decode record streams."""

import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains invalid WARC records."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member so that readers can seek to it. Null fields are omitted."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(header + block + 2 * _LINE_END, level=3, wbits=31)


def decode_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in a decompressed archive.

    ``chunks`` may be split at any byte and are consumed lazily. Blocks are read by their declared length, so they
    may contain arbitrary data, including other records.
    """
    stream = io.BufferedReader(_ChunkReader(chunks), 1 << 16)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {line[:40]!r}")
            fields = _read_fields(stream)
            length = int(fields["content-length"][0])
            if length < 0 or len(block := stream.read(length)) != length:
                raise ValueError("a block is cut off")
            yield fields, block
    except (KeyError, ValueError) as exc:
        raise CorruptArchiveError(repr(exc)) from exc


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded header and its payload."""
    header, _, payload = block.partition(2 * _LINE_END)
    return header.decode(errors="replace"), payload


class _ChunkReader(io.RawIOBase):
    """File-like reader over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    """Parse header fields. Fields may repeat, and a line starting with whitespace continues the previous one."""
    fields, values = {}, []
    while line := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
        if line[0] in " \t" and values:
            values[-1] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    return fields
