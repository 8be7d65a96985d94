"""Locate the members of a ZIP or ZIP64 file from its central directory, so they can be read without extraction.

Record layouts follow the public ZIP specification (APPNOTE.TXT, sections 4.3 and 4.5.3).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (signature, struct format) for each record type. The formats skip fields that aren't needed here.
_END_RECORD = b"PK\x05\x06", "<H6xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<12xI20xQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800

_READ_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    data = file.read_at(length, offset)
    if len(data) != length:
        raise ValueError(f"The file ends inside the {length} bytes at offset {offset}.")
    return data


def members(file: pa.NativeFile) -> list[ZipMember]:
    """Return the central directory entries. Raises ``ValueError`` for a corrupt, encrypted or multi-disk file."""
    directory = read_range(file, *_find_central_directory(file))
    entries, pos = [], 0
    while pos < len(directory):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            offset,
        ) = _fields(_DIRECTORY_ENTRY, directory, pos)
        pos += _size(_DIRECTORY_ENTRY)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        _, compressed_size, offset = _resolve_zip64_values(
            [file_size, compressed_size, offset],
            directory[pos + name_len : pos + name_len + extra_len],
        )
        entries.append(ZipMember(name, method, compressed_size, offset))
        pos += name_len + extra_len + comment_len
    return entries


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset from its local header, whose extra fields may differ from the central directory's."""
    name_len, extra_len = _fields(
        _LOCAL_HEADER, read_range(file, member.header_offset, _size(_LOCAL_HEADER))
    )
    return member.header_offset + _size(_LOCAL_HEADER) + name_len + extra_len


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member. Members ending in ``.gz`` are also gunzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} has the unknown compression method {member.method}."
        )
    start = read_data_offset(file, member)
    stop = start + member.stored_bytes
    chunks = (
        read_range(file, pos, min(_READ_CHUNK_BYTES, stop - pos))
        for pos in range(start, stop, _READ_CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise ValueError("A compressed member is cut short.")


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the offset and length of the central directory."""
    tail_bytes = min(
        file.size(), _size(_ZIP64_LOCATOR) + _size(_END_RECORD) + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_bytes, tail_bytes)
    end_record_pos = _find_end_record(tail)
    disk_number, length, offset, _ = _fields(_END_RECORD, tail, end_record_pos)
    locator_pos = end_record_pos - _size(_ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (end_offset,) = _fields(_ZIP64_LOCATOR, tail, locator_pos)
        disk_number, length, offset = _fields(
            _ZIP64_END_RECORD, read_range(file, end_offset, _size(_ZIP64_END_RECORD))
        )
    if disk_number:
        raise ValueError("The ZIP file spans several disks.")
    return offset, length


def _find_end_record(tail: bytes) -> int:
    """Find the end record whose comment ends exactly at EOF, since the signature may also appear inside the comment."""
    pos = len(tail)
    while (pos := tail.rfind(_END_RECORD[0], 0, pos)) >= 0:
        trailing_bytes = len(tail) - pos - _size(_END_RECORD)
        if (
            trailing_bytes >= 0
            and _fields(_END_RECORD, tail, pos)[-1] == trailing_bytes
        ):
            return pos
    raise ValueError("The file has no ZIP directory.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Return a member's sizes and offset, reading values that overflow 32 bits from its ZIP64 extra field in order."""
    pos = 0
    while _ZIP64_SENTINEL in values and pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + length
    return values


def _size(record_spec: tuple[bytes, str]) -> int:
    return len(record_spec[0]) + struct.calcsize(record_spec[1])


def _fields(record_spec: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, struct_format = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _size(
        record_spec
    ):
        raise ValueError(
            f"The ZIP file is damaged: a record {signature!r} is missing or cut short."
        )
    return struct.unpack_from(struct_format, data, offset + len(signature))
