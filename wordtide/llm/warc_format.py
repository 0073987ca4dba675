"""Serialize and parse WARC 1.1 records in the IIPC Zstandard (`.warc.zst`) container format.

An archive starts with a skippable frame containing its dictionary. Each record is then compressed
as a separate frame, which allows random access by offset.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Magic number and header layout of the dictionary frame, as defined by the specification.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Capture(NamedTuple):
    """A page to archive. A revisit has no `payload` and references the original page instead."""

    page_id: int
    url: str | None
    digest: str
    size: int
    payload: bytes | None
    first_id: int | None
    first_url: str | None


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        return self.block.partition(_BLANK_LINE)[2]


def build_capture_record(capture: Capture, date: str) -> bytes:
    """Build a `response` or `revisit` record, with the page ID in the `Page-ID` extension field."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, capture.page_id, capture.digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture.url, capture.page_id),
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if capture.payload is None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, capture.first_id, capture.digest),
            "WARC-Refers-To-Target-URI": _target_uri(
                capture.first_url, capture.first_id
            ),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.size,
    }
    return _serialize_record(
        fields,
        _serialize_header("HTTP/1.1 200 OK", http_headers) + (capture.payload or b""),
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record written at the start of an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: wordtide\r\nformat: WARC File Format 1.1\r\n"
    )


def train_dictionary(samples: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most `max_bytes`; return `b""` given too few samples."""
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, list(samples), k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading skippable frame, or return `b""` if there is no dictionary."""
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the size, checksum and dictionary ID required by the spec."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)


def open_archive(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the archive's dictionary, if any.

    Leaves `file` positioned at the first record.
    """
    magic, size = _FRAME_HEADER.unpack(
        file.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records, raising an error if it is corrupt or truncated."""
    reader = io.BufferedReader(_FrameReader(file))
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = reader.read(int(fields["content-length"]))
        if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not end where it should"
            )
        yield Record(fields, block)


class _FrameReader(io.RawIOBase):
    """Decompressed stream of all frames. Unlike Zstandard's reader, detects a truncated last frame."""

    def __init__(self, file: BinaryIO) -> None:
        self._parts = self._decompress(file)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(filter(None, self._parts), b""))
        n_bytes = min(len(buffer), len(unread))
        buffer[:n_bytes], self._unread = unread[:n_bytes], unread[n_bytes:]
        return n_bytes

    @staticmethod
    def _decompress(file: BinaryIO) -> Iterator[bytes]:
        decompressor = open_archive(file)
        frame = None
        compressed = b""
        while compressed := compressed or file.read(2**16):
            frame = frame or decompressor.decompressobj()
            yield frame.decompress(compressed)
            frame, compressed = (None, frame.unused_data) if frame.eof else (frame, b"")
        if frame:
            raise ValueError("the archive ends inside a record")


def _serialize_record(fields: dict, block: bytes) -> bytes:
    block_fields = {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    block_fields["Content-Length"] = len(block)
    return b"".join(
        [_serialize_header("WARC/1.1", fields | block_fields), block, _BLANK_LINE]
    )


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _target_uri(url: str | None, page_id: int) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else f"urn:page:{page_id}"
