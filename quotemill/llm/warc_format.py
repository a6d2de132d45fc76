"""Byte-level WARC (ISO 28500) support: encode records and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MARKER_BYTES = len("WARC/1.1\r\n")
_MANDATORY_FIELDS = frozenset(
    ("warc-type", "warc-record-id", "warc-date", "content-length")
)
_DIGESTS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
    "sha512": hashlib.sha512,
}


class Record(NamedTuple):
    """A validated record with lowercase field names. If compressed, ``offset`` points to its gzip member."""

    offset: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A corrupt byte range in the archive, with the first validation error found in it."""

    offset: int
    length: int
    reason: str


class _CorruptionError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode an uncompressed record, adding the block digest and length and omitting ``fields`` that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, BLANK_LINE])


def salvage_records(
    read_from: Callable[[int], Iterator[bytes]], max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield an archive's valid records and corrupt ranges. ``read_from`` streams its chunks from a given offset.

    Records may be uncompressed or in gzip members that hold one or more records. After a validation error, the scan
    for the next member or version line resumes one byte past the start of the failed read, so an incorrect length
    cannot cause later records to be skipped.
    """
    cursor = _Cursor(read_from(0))
    corrupt_range = None
    while cursor.peek(1):
        start = cursor.offset
        try:
            is_gzip = cursor.peek(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            records = (
                _read_member(cursor, max_record_bytes)
                if is_gzip
                else [_read_record(cursor, start, max_record_bytes)]
            )
            for record in records:
                if corrupt_range:
                    yield corrupt_range._replace(length=start - corrupt_range.offset)
                    corrupt_range = None
                yield record
        except _CorruptionError as error:
            corrupt_range = corrupt_range or CorruptRange(start, 0, str(error))
            if not cursor.return_to(start + 1):
                cursor = _Cursor(read_from(start + 1), start + 1)
            cursor.skip_to(_MEMBER_OR_VERSION_LINE)
    if corrupt_range:
        yield corrupt_range._replace(length=cursor.offset - corrupt_range.offset)


class _Cursor:
    """A buffered cursor over a stream of chunks. Consumed bytes are discarded as new chunks are read."""

    def __init__(self, chunks: Iterator[bytes], offset: int = 0) -> None:
        self.offset = offset
        self._chunks = chunks
        self._held = bytearray()
        self._held_from = offset

    def peek(self, size: int) -> bytes:
        """Return the next ``size`` bytes without advancing, or fewer at the end of the stream."""
        while self._held_from + len(self._held) < self.offset + size and (
            chunk := next(self._chunks, b"")
        ):
            del self._held[: self.offset - self._held_from]
            self._held += chunk
            self._held_from = self.offset
        start = self.offset - self._held_from
        return bytes(memoryview(self._held)[start : start + size])

    def return_to(self, offset: int) -> bool:
        """Seek to ``offset`` if it is still buffered, and return whether the seek succeeded."""
        if offset >= self._held_from:
            self.offset = offset
        return self.offset == offset

    def skip_to(self, marker: re.Pattern[bytes]) -> None:
        """Advance to the next match of ``marker``, or to the end of the stream."""
        while len(lookahead := self.peek(1 << 14)) > _MARKER_BYTES:
            if match := marker.search(lookahead):
                self.offset += match.start()
                return
            self.offset += len(lookahead) - _MARKER_BYTES
        self.offset += len(lookahead)


def _inflate(cursor: _Cursor) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the cursor, verifying its checksum before iteration ends."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        compressed = cursor.peek(1 << 13)
        content = decompressor.decompress(compressed, CHUNK_BYTES)
        cursor.offset += len(compressed) - len(
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        if content:
            yield content
        elif not compressed:
            raise zlib.error("cut off")


def _read_member(cursor: _Cursor, max_record_bytes: int) -> Iterator[Record]:
    """Yield the valid records in a gzip member, then raise if any part of it is corrupt."""
    start = cursor.offset
    member_cursor = _Cursor(_inflate(cursor))
    first_error = None
    try:
        while member_cursor.peek(1):
            try:
                record = _read_record(member_cursor, start, max_record_bytes)
            except _CorruptionError as record_error:
                first_error = first_error or record_error
                member_cursor.offset += 1
                member_cursor.skip_to(_VERSION_LINE)
            else:
                # Peek ahead so the gzip checksum is verified before the last record is yielded.
                member_cursor.peek(1)
                yield record
    except zlib.error as error:
        raise _CorruptionError("broken gzip member") from error
    if first_error:
        raise first_error


def _read_record(cursor: _Cursor, offset: int, max_record_bytes: int) -> Record:
    """Read and validate the record at the cursor. The cursor advances only if the record is valid."""
    fields, block_start = _parse_header(cursor)
    block_end = block_start + int(fields["content-length"])
    if block_end > max_record_bytes:
        raise _CorruptionError("record too large")
    raw_record = cursor.peek(block_end + len(BLANK_LINE))
    if raw_record[block_end:] != BLANK_LINE:
        raise _CorruptionError("wrong length")
    block = raw_record[block_start:block_end]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    cursor.offset += len(raw_record)
    return Record(offset, fields, http_head, payload)


def _parse_header(cursor: _Cursor) -> tuple[dict[str, str], int]:
    """Parse the header at the cursor and return its fields and byte length, including the trailing blank line."""
    lookahead = cursor.peek(1 << 11)
    if not _VERSION_LINE.match(lookahead):
        raise _CorruptionError("no version line")
    header, terminator, _ = (
        lookahead if BLANK_LINE in lookahead else cursor.peek(MAX_HEADER_BYTES)
    ).partition(BLANK_LINE)
    lines = (
        header.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
        .split("\r\n")[1:]
    )
    parts = [line.partition(":") for line in lines]
    fields = {name.lower(): value.strip() for name, _, value in parts}
    # A truncated header runs into the next record's header, which shows up as a duplicate WARC-Type field.
    is_well_formed = (
        terminator
        and header.lower().count(b"\r\nwarc-type:") == 1
        and all(colon for _, colon, _ in parts)
    )
    if not (
        is_well_formed
        and _MANDATORY_FIELDS <= fields.keys()
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _CorruptionError("malformed header")
    return fields, len(header) + len(BLANK_LINE)


def _check_digest(labelled_digest: str, data: bytes) -> None:
    """Verify ``data`` against a base32 or hex digest. Skip the check if the algorithm is unknown."""
    algorithm, _, expected = labelled_digest.partition(":")
    if hash_fn := _DIGESTS.get(algorithm.lower()):
        digest = hash_fn(data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise _CorruptionError("wrong digest")
