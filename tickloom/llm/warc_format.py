"""Encode and read plain or gzipped WARC records (ISO 28500). Headers are read first; blocks are decoded on demand."""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24

# A gzip header with the "sl" extra field suggested by the standard: the member's compressed and uncompressed lengths.
_MEMBER_START = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_TWO_INTS = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + len(_SKIP_FIELD) + _TWO_INTS.size


class WarcError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, adding a ``Content-Length`` header. Line breaks in header values are percent-encoded."""
    fields = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member that readers can seek past."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    lengths = _TWO_INTS.pack(
        _MEMBER_HEADER_BYTES + len(deflated) + _TWO_INTS.size, len(record)
    )
    return b"".join(
        [
            _MEMBER_START,
            _SKIP_FIELD,
            lengths,
            deflated,
            _TWO_INTS.pack(zlib.crc32(record), len(record)),
        ]
    )


def read_records(
    file: BinaryIO,
    header_filter: Callable[[dict[str, str]], bool],
    include_blocks: bool,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record that passes ``header_filter``, skipping the blocks of other records.

    Header names are lowercased. ``block`` is ``None`` unless ``include_blocks`` is set.
    """
    is_gzip = file.read(2) == _MEMBER_START[:2]
    file.seek(0)
    stream = _GzipReader(file) if is_gzip else _UncompressedReader(file)
    while (raw_headers := stream.read_head()) is not None:
        headers = parse_fields(raw_headers.decode(errors="replace"))
        if (
            not raw_headers.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise WarcError(
                f"expected the headers of a record, found {raw_headers[:40]!r}"
            )
        length = int(headers["content-length"]) + len(_BLANK_LINE)
        is_match = header_filter(headers)
        if is_match and include_blocks:
            yield headers, stream.read(length)[: -len(_BLANK_LINE)]
            continue
        stream.skip(length)
        if is_match:
            yield headers, None


def parse_fields(header_text: str) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the first line. Values of repeated fields are joined with commas."""
    fields = {}
    for line in (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _UncompressedReader:
    """Buffered byte reader for an uncompressed file."""

    def __init__(self, file: BinaryIO):
        self._file, self._ahead = file, b""
        self._size = file.seek(0, 2)
        file.seek(0)

    def read_head(self) -> bytes | None:
        """Read the raw headers up to the next blank line, or return ``None`` at EOF."""
        while _BLANK_LINE not in (buffer := self._ahead.lstrip(b"\r\n")):
            chunk = self._more(max(512, len(buffer)))
            if not chunk and not buffer:
                return None
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise WarcError("the headers of a record do not end")
            self._ahead = buffer + chunk
        raw_headers, _, self._ahead = buffer.partition(_BLANK_LINE)
        return raw_headers

    def read(self, length: int) -> bytes:
        return b"".join(self._take(length))

    def skip(self, length: int) -> None:
        self._jump_to(self._file.tell() + length - len(self._ahead))

    def _take(self, length: int) -> Iterator[bytes]:
        chunk, self._ahead = self._ahead[:length], self._ahead[length:]
        yield chunk
        while length := length - len(chunk):
            if not (chunk := self._more(min(length, 2**20))):
                raise WarcError("the file ends inside a record")
            yield chunk

    def _jump_to(self, position: int) -> None:
        if position > self._size:
            raise WarcError("the file ends inside a record")
        self._file.seek(position)
        self._ahead = b""

    def _more(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)


class _GzipReader(_UncompressedReader):
    """Byte reader for a multi-member gzip file that decompresses only as much as is requested."""

    def __init__(self, file: BinaryIO):
        super().__init__(file)
        self._member, self._input = None, b""
        self._member_end = self._left_in_member = -1

    def skip(self, length: int) -> None:
        if (
            self._left_in_member > 0
            and length == len(self._ahead) + self._left_in_member
        ):
            self._jump_to(self._member_end)
            self._member, self._input = None, b""
        else:
            for _ in self._take(length):
                pass

    def _more(self, max_bytes: int) -> bytes:
        output = b""
        while not output:
            if (self._member is None or self._member.eof) and not self._next_member():
                break
            compressed = self._input or self._file.read(2**13)
            output = self._member.decompress(compressed, max_bytes)
            self._input = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if not (compressed or output or self._member.eof):
                raise WarcError("the file ends inside a gzip member")
        self._left_in_member -= len(output)
        return output

    def _next_member(self) -> bool:
        start = self._file.tell() - len(self._input)
        self._input += self._file.read(max(0, _MEMBER_HEADER_BYTES - len(self._input)))
        self._member_end = self._left_in_member = -1
        header = self._input[:_MEMBER_HEADER_BYTES]
        if (
            header.startswith(_MEMBER_START[:4])
            and header[len(_MEMBER_START) : -_TWO_INTS.size] == _SKIP_FIELD
        ):
            compressed_size, self._left_in_member = _TWO_INTS.unpack(
                header[-_TWO_INTS.size :]
            )
            self._member_end = start + compressed_size
        self._member = zlib.decompressobj(zlib.MAX_WBITS | 16) if header else None
        return bool(header)
