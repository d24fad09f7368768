"""Encode and sequentially read WARC 1.1 records, stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20


class DamagedRecordError(ValueError):
    """Raised when a gzip member is not exactly one complete record with valid digests."""


@dataclass(frozen=True)
class Record:
    """A WARC record that starts at byte ``offset`` of its file. Field names are lowercased."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding block length and digest and omitting null fields."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, keeping only one in memory at a time.

    A corrupt region yields one record with a ``problem``; reading resumes at the next valid member.
    """
    lookahead, is_resyncing = b"", False
    while lookahead := lookahead or stream.read(_READ_CHUNK_BYTES):
        offset = stream.tell() - len(lookahead)
        member = _GzipMemberReader(stream, lookahead)
        try:
            record = _parse_record(member, offset)
        except (DamagedRecordError, zlib.error) as error:
            if member.ended or not is_resyncing:
                yield Record(offset, problem=str(error))
            is_resyncing = not member.ended
            lookahead = (
                _scan_to_next_member(stream, offset + 1)
                if is_resyncing
                else member.beyond
            )
        else:
            yield record
            lookahead, is_resyncing = member.beyond, False


class _GzipMemberReader:
    """Reader that lazily decompresses a single gzip member."""

    def __init__(self, stream: BinaryIO, lookahead: bytes):
        self._stream, self._ahead = stream, lookahead
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._content = bytearray()

    @property
    def ended(self) -> bool:
        return self._inflater.eof

    @property
    def beyond(self) -> bytes:
        return self._inflater.unused_data

    def read(self, size: int) -> bytes:
        while len(self._content) < size and not self.ended:
            self._inflate()
        data = bytes(self._content[:size])
        del self._content[:size]
        return data

    def read_header(self) -> bytes:
        while (end := self._content.find(_BLANK_LINE)) < 0:
            if self.ended or len(self._content) > _MAX_HEADER_BYTES:
                raise DamagedRecordError("the header does not end")
            self._inflate()
        return self.read(end + len(_BLANK_LINE))

    def _inflate(self) -> None:
        compressed = self._ahead or self._stream.read(_READ_CHUNK_BYTES)
        inflated = self._inflater.decompress(compressed, 4 * _READ_CHUNK_BYTES)
        if not (compressed or inflated or self.ended):
            raise DamagedRecordError("the file ends inside a record")
        self._content += inflated
        self._ahead = self._inflater.unconsumed_tail


def _parse_record(member: _GzipMemberReader, offset: int) -> Record:
    header = member.read_header()
    fields = _parse_header_fields(header)
    length = fields.get("content-length", "")
    if not (header.startswith(b"WARC/") and length.isdecimal()):
        raise DamagedRecordError("the header lacks a version or a content length")
    payload = block = member.read(int(length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise DamagedRecordError("the record does not end at its content length")
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, _parse_header_fields(http_header), payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify ``content`` against the hex or base32 digest in field ``name``, if present."""
    if name not in fields:
        return
    algorithm, _, expected = fields[name].lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise DamagedRecordError(f"{name} uses an unknown algorithm")
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    if expected != actual.hex() and expected.rstrip("=") != actual_base32.rstrip("="):
        raise DamagedRecordError(f"{name} does not match")


def _scan_to_next_member(stream: BinaryIO, position: int) -> bytes:
    """Scan from ``position`` to the next gzip magic number and return the bytes buffered from it."""
    stream.seek(position)
    window = b""
    while chunk := stream.read(_READ_CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""
