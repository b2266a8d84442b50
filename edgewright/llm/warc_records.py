"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

CHUNK_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A parsed gzip member. Header names are lowercase, and `status` is `ok` or an error code."""

    offset: int
    status: str = "ok"
    headers: dict[str, str] = field(default_factory=dict)
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when a gzip member is not a valid WARC record. The message is the record's status."""


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC header format: `sha1:<Base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting null headers and adding the block digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    raw_headers = "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode()
    return gzip.compress(raw_headers + block + _RECORD_END, compresslevel=6, mtime=0)


def read_records(source: io.BufferedReader, with_payload: bool) -> Iterator[Record]:
    """Read a seekable archive sequentially. Corruption affects only the gzip member it occurs in."""
    resyncing = False
    while source.read(1):
        record = Record(offset=source.seek(-1, io.SEEK_CUR))
        try:
            _read_member(
                io.BufferedReader(_GzipMemberReader(source)), record, with_payload
            )
        except (zlib.error, EOFError) as error:
            # False matches on the gzip magic bytes also fail, so report each corrupt region once.
            if not resyncing:
                status = "truncated" if isinstance(error, EOFError) else "bad_gzip"
                yield Record(record.offset, status, record.headers)
            resyncing = True
            _seek_member(source, record.offset + 1)
        else:
            resyncing = False
            yield record


class _GzipMemberReader(io.RawIOBase):
    """Streaming decompressor for one gzip member. At EOF, the source is at the next member."""

    def __init__(self, source: io.BufferedReader) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                CHUNK_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise EOFError
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _seek_member(source: io.BufferedReader, position: int) -> None:
    source.seek(position)
    while len(chunk := source.read(CHUNK_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            source.seek(magic_offset - len(chunk), io.SEEK_CUR)
            return
        source.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)


def _read_member(member: io.BufferedReader, record: Record, with_payload: bool) -> None:
    try:
        record.headers = _parse_headers(_read_headers(member, MAX_HEADER_BYTES))
        _read_block(member, record, with_payload)
    except _CorruptRecordError as error:
        record.status = str(error)
        while member.read(CHUNK_BYTES):
            pass


def _read_headers(member: io.BufferedReader, max_bytes: int) -> bytes:
    """Read header lines up to and including the terminating blank line."""
    raw_headers = bytearray()
    while line := member.readline(max_bytes - len(raw_headers)):
        raw_headers += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(raw_headers)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    if not (raw_headers.startswith(b"WARC/") and raw_headers.endswith(_RECORD_END)):
        raise _CorruptRecordError("bad_header")
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:-2])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _read_block(member: io.BufferedReader, record: Record, with_payload: bool) -> None:
    """Read exactly Content-Length bytes and verify them against the digests in the headers."""
    headers = record.headers
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise _CorruptRecordError("bad_header")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers = (
        _read_headers(member, min(int(length), MAX_HEADER_BYTES)) if is_http else b""
    )
    block_digest, payload_digest = (
        _DigestVerifier(headers.get(f"warc-{part}-digest"))
        for part in ("block", "payload")
    )
    block_digest.actual.update(http_headers)
    remaining = payload_size = int(length) - len(http_headers)
    payload = bytearray()
    while chunk := member.read(min(remaining, CHUNK_BYTES)):
        remaining -= len(chunk)
        block_digest.actual.update(chunk)
        payload_digest.actual.update(chunk)
        if with_payload:
            payload += chunk
    if member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise _CorruptRecordError("bad_length")
    block_digest.verify("bad_block_digest")
    if headers.get("warc-type") == "revisit":
        # A revisit's digest refers to a payload stored in another record.
        record.payload_digest = payload_digest.stated
        return
    payload_digest.verify("bad_payload_digest")
    record.payload_bytes, record.payload_digest = (
        payload_size,
        payload_digest.actual.hexdigest(),
    )
    record.payload = bytes(payload) if with_payload else None


class _DigestVerifier:
    """Compares a running hash with a header's hex or Base32 digest, normalized to hex."""

    def __init__(self, digest_header: str | None) -> None:
        algorithm, _, value = (
            (digest_header or "").lower().replace("-", "").partition(":")
        )
        is_supported = algorithm in _DIGEST_ALGORITHMS
        self.actual = hashlib.new(
            algorithm if is_supported else "sha1", usedforsecurity=False
        )
        self.stated = self._as_hex(value.rstrip("=")) if is_supported else None

    def _as_hex(self, value: str) -> str:
        if len(value) == 2 * self.actual.digest_size:
            return value
        try:
            return base64.b32decode(
                value + "=" * (-len(value) % 8), casefold=True
            ).hex()
        except ValueError as error:
            raise _CorruptRecordError("bad_header") from error

    def verify(self, error_status: str) -> None:
        if self.stated not in (None, self.actual.hexdigest()):
            raise _CorruptRecordError(error_status)
