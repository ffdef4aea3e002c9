"""Serialize WARC records to bytes and recover intact records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_RECORD_BYTES = 1 << 30
MAX_GAP_BYTES = 4 << 20

_GZIP_START, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION = rb"WARC/1\.[01]\r\n"
_RECORD_START_PATTERN = re.compile(_GZIP_START + b"|" + _VERSION)
_HEADER_PATTERN = re.compile(
    _VERSION + rb"((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)*+)"
)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id"}
_CHUNK_SIZE = 1 << 14
_OVERLAP = len(b"WARC/1.1\r\n")


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not form a valid record."""


class Record(NamedTuple):
    """A record's header ``fields``, by lower-case name, and its payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


class ArchiveSegment(NamedTuple):
    """The byte range ``[start, end)`` of an archive, holding a ``record`` or an unparseable gap.

    For a gap, ``fault`` is the error message and ``skipped`` holds the unparsed bytes.
    """

    start: int
    end: int
    record: Record | None = None
    fault: str | None = None
    skipped: bytes = b""


class _ArchiveBuffer:
    """Reads archive chunks lazily and buffers them until they are explicitly dropped."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._first = 0

    def read(self, start: int, size: int) -> bytes:
        """Read ``size`` bytes from offset ``start``, or fewer at the end of the archive."""
        start -= self._first
        while (
            len(self._held) < start + size
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return bytes(memoryview(self._held)[start : start + size])

    def drop_before(self, place: int) -> None:
        del self._held[: place - self._first]
        self._first = place


def compute_digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest with the algorithm prefix used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def gzip_member(data: bytes, level: int = 3) -> bytes:
    """Compress ``data`` into a single gzip member."""
    return zlib.compress(data, level, _GZIP_FORMAT)


def _check_digest(expected: str | None, data: bytes, part_name: str) -> None:
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(digest).decode().lower()
        if value.rstrip("=") not in (digest.hex(), base32.rstrip("=")):
            raise CorruptRecordError(f"wrong {part_name} digest")


def _parse_header(
    buffer: _ArchiveBuffer, start: int, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Parse the record header at ``start`` and return its fields and the block's offset."""
    read_size = _CHUNK_SIZE
    while header := _HEADER_PATTERN.match(data := buffer.read(start, read_size)):
        if data.startswith(b"\r\n", header.end()):
            lines = re.sub(
                r"\r\n[ \t]+", " ", header[1].decode(errors="replace")
            ).split("\r\n")
            pairs = (line.split(":", 1) for line in lines[:-1])
            fields = {name.lower(): value.strip(" \t") for name, value in pairs}
            return fields, start + header.end() + 2
        is_incomplete = (
            len(data) == read_size < max_bytes and data.find(b"\n", header.end()) < 0
        )
        if not is_incomplete:
            break
        read_size *= 2
    raise CorruptRecordError("no record header")


def _parse_uncompressed_record(
    buffer: _ArchiveBuffer, start: int, max_bytes: int
) -> ArchiveSegment:
    fields, block_start = _parse_header(buffer, start, max_bytes)
    length = fields.get("content-length", "")
    if not (re.fullmatch("[0-9]{1,18}", length) and _REQUIRED_FIELDS <= fields.keys()):
        raise CorruptRecordError("missing or unreadable header field")
    end = block_start + int(length)
    if end - start > max_bytes:
        raise CorruptRecordError("oversized record")
    if buffer.read(end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong length")

    payload = block = buffer.read(block_start, int(length))
    _check_digest(fields.get("warc-block-digest"), block, "block")
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields.get("warc-payload-digest"), payload, "payload")
    return ArchiveSegment(start, end + len(_BLANK_LINE), Record(fields, payload))


def _decompress_member(
    buffer: _ArchiveBuffer, start: int, max_bytes: int
) -> tuple[_ArchiveBuffer, int]:
    """Decompress the gzip member at ``start`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    offset = start
    size = 0
    while not decompressor.eof:
        chunk = buffer.read(offset, _CHUNK_SIZE)
        if not chunk:
            raise CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise CorruptRecordError("oversized gzip member")
    return _ArchiveBuffer(parts), offset - len(decompressor.unused_data)


def _find_next_record_start(buffer: _ArchiveBuffer, start: int, stop: int) -> int:
    """Return the offset of the next gzip header, WARC version line or EOF, capped at ``stop``."""
    for offset in range(start, stop, _CHUNK_SIZE):
        window = buffer.read(offset, _CHUNK_SIZE + _OVERLAP)
        match = _RECORD_START_PATTERN.search(window)
        if match or len(window) < _CHUNK_SIZE:
            return min(offset + (match.start() if match else len(window)), stop)
    return stop


def _stretches(
    buffer: _ArchiveBuffer, max_bytes: int, may_be_compressed: bool
) -> Iterator[ArchiveSegment]:
    def finalize_gap(gap: ArchiveSegment, end: int) -> ArchiveSegment:
        return gap._replace(end=end, skipped=buffer.read(gap.start, end - gap.start))

    offset, gap = 0, None
    while magic_bytes := buffer.read(offset, len(_GZIP_START)):
        if gap and offset - gap.start == MAX_GAP_BYTES:
            yield finalize_gap(gap, offset)
            gap = gap._replace(start=offset)
        buffer.drop_before(gap.start if gap else offset)
        try:
            if may_be_compressed and magic_bytes == _GZIP_START:
                content, end = _decompress_member(buffer, offset, max_bytes)
                member_segments = _stretches(
                    content, max_bytes, may_be_compressed=False
                )
                segments = (
                    segment._replace(start=offset, end=end)
                    for segment in member_segments
                )
            else:
                segments = [_parse_uncompressed_record(buffer, offset, max_bytes)]
                end = segments[0].end
        except CorruptRecordError as error:
            gap = gap or ArchiveSegment(offset, offset, fault=str(error))
            offset = _find_next_record_start(
                buffer, offset + 1, gap.start + MAX_GAP_BYTES
            )
            continue
        if gap and gap.start < offset:
            yield finalize_gap(gap, offset)
        yield from segments
        offset, gap = end, None
    if gap:
        yield finalize_gap(gap, offset)


def scan_archive(
    chunks: Iterable[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[ArchiveSegment]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, in order.

    When validation fails, the scan resumes at the next byte and looks for a gzip member or a
    version line. The gap ends at the first candidate that passes every check. Segments inside a
    gzip member are returned decompressed, with the start and end offsets of that member.

    ``chunks`` may be split at any byte, and only the current record is buffered. To keep corrupt
    input from exhausting memory, gaps are split into segments of at most ``MAX_GAP_BYTES``, and
    a record or member larger than ``max_record_bytes`` is treated as a gap.
    """
    return _stretches(_ArchiveBuffer(chunks), max_record_bytes, may_be_compressed=True)
