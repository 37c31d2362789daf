"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from netlapse.errors import InputError

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_START_OF_HEADER = b"WARC/"
_END_OF_HEADER = b"\r\n\r\n"
_READ_BYTES = 2**13

# A block is followed by two CRLFs, but some writers add more.
_MAX_PADDING_BYTES = 2**16

# Maximum size of a deflate stored block, the longest run of payload bytes copied verbatim.
_LONGEST_VERBATIM_RUN = 2**16 - 1


class DamagedArchiveError(InputError):
    """Raised when there is no valid record at an expected record offset."""


class Record(NamedTuple):
    """A WARC record spanning the byte range `[offset, end)`. Header names are lower case."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers (empty if the block is not an HTTP message) and the payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        raw_header, _, payload = self.block.partition(_END_OF_HEADER)
        return _parse_header_fields(raw_header), payload


def payload_digest(payload: bytes) -> str:
    """Return the upper-case base32 SHA-1 digest, as written after `sha1:` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header, including the terminating blank line."""
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _END_OF_HEADER


def encode_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    record = (
        encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _END_OF_HEADER
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records_in_range(
    archive: BinaryIO, size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield the records that start in `[start, end)`. The last record may extend past `end`.

    If the archive is corrupt, reading at least one of the ranges that cover it raises an error.
    """
    offset = 0 if start == 0 else _find_first_record_offset(archive, size, start, end)
    if offset is None:
        return
    while offset < end:
        record = _read_record_at(archive, offset)
        yield record
        offset = record.end
    # Validate past the end of the range: the next reader would treat corruption near its first
    # record as a false match on the gzip magic bytes and skip it.
    _validate_record_chain(archive, size, offset)


def _find_first_record_offset(
    archive: BinaryIO, size: int, start: int, end: int
) -> int | None:
    for candidate in _find_gzip_magic_offsets(archive, start, end):
        try:
            _validate_record_chain(archive, size, candidate)
        except DamagedArchiveError:
            continue
        return candidate
    return None


def _find_gzip_magic_offsets(archive: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(min(_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
            yield chunk_start + match_index


def _validate_record_chain(archive: BinaryIO, size: int, start: int) -> None:
    """Validate enough consecutive records to rule out an archive embedded in a payload."""
    offset = start
    while offset < size and offset - start <= _LONGEST_VERBATIM_RUN:
        offset = _read_record_at(archive, offset).end


def _read_record_at(archive: BinaryIO, offset: int) -> Record:
    """Decode one gzip member, validating its checksum, WARC version line and content length.

    The header is validated first, and decompression stops shortly after the declared length. This
    keeps non-WARC data and archives compressed as a single member from exhausting memory.
    """
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)

    def decompress(bytes_needed: int) -> bytes:
        parts = []
        try:
            while (
                bytes_needed > 0
                and not decompressor.eof
                and (chunk := archive.read(_READ_BYTES))
            ):
                parts.append(decompressor.decompress(chunk))
                bytes_needed -= len(parts[-1])
        except zlib.error as error:
            raise DamagedArchiveError(
                f"no gzip member at byte {offset}: {error}"
            ) from error
        return b"".join(parts)

    buffer = decompress(len(_START_OF_HEADER))
    is_warc = buffer.startswith(_START_OF_HEADER)
    while (
        is_warc
        and _END_OF_HEADER not in buffer
        and (next_chunk := decompress(len(buffer)))
    ):
        buffer += next_chunk
    raw_header, separator, body = buffer.partition(_END_OF_HEADER)
    headers = _parse_header_fields(raw_header) if is_warc and separator else {}
    if not headers.get("content-length", "").isdecimal():
        raise DamagedArchiveError(f"no WARC header with a length at byte {offset}")
    length = int(headers["content-length"])
    body += decompress(length + _MAX_PADDING_BYTES - len(body))
    if not decompressor.eof or len(body) < length or body[length:].strip(b"\r\n"):
        raise DamagedArchiveError(
            f"the member at byte {offset} is not one record of its length"
        )
    return Record(
        offset, archive.tell() - len(decompressor.unused_data), headers, body[:length]
    )


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Unfold and parse the fields after the first line. Repeated fields keep their last value."""
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}
