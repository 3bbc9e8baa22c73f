"""Locate ZIP members from the central directory, using a few range reads and no extraction."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """The signature and `struct` field format of a ZIP record type."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def parse(self, data: bytes) -> tuple:
        if len(data) < self.size or not data.startswith(self.signature):
            raise ValueError(f"The ZIP record {self.signature!r} is damaged")
        return struct.unpack_from(self.fields, data, len(self.signature))

    def read(self, source: pa.NativeFile, offset: int) -> tuple:
        return self.parse(source.read_at(self.size, offset))


# Signatures and layouts from the ZIP specification. Unused fields are skipped.
_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x05\x06", "<H4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x06\x06", "<12xI12xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")
_ZIP64_EXTRA = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11

_CHUNK_BYTES = 1 << 16


class Member(NamedTuple):
    name: str
    method: int
    # Byte range of the member's raw (possibly compressed) data in the ZIP file.
    offset: int
    size: int


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path or unescaped Hadoop-style URI to a filesystem and a path within it."""
    return (
        FileSystem.from_uri(quote(path, "/:@"))
        if ":/" in path
        else (LocalFileSystem(), path)
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def list_members(source: pa.NativeFile) -> Iterator[Member]:
    """Yield members in central directory order. Raise ValueError if the file is corrupt."""
    n_entries, size, offset = _find_central_directory(source)
    directory = io.BytesIO(source.read_at(size, offset))
    for _ in range(n_entries):
        entry = _DIRECTORY_ENTRY.parse(directory.read(_DIRECTORY_ENTRY.size))
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            entry
        )
        name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name!r} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header repeats the name, and its extra field may have a different length.
        data_offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(source, header_offset))
        )
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        yield Member(name.decode(encoding), method, data_offset, compressed_size)


def iter_member_chunks(
    source: pa.NativeFile, member: Member, skip_bytes: int = 0
) -> Iterator[bytes]:
    """Stream a member's content in chunks. `skip_bytes` is only valid for STORED members."""
    end = member.offset + member.size
    starts = range(member.offset + skip_bytes, end, _CHUNK_BYTES)
    chunks = (source.read_at(min(_CHUNK_BYTES, end - start), start) for start in starts)
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    return (
        chunks
        if member.method == STORED
        else map(zlib.decompressobj(-15).decompress, chunks)
    )


def _find_central_directory(source: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_start = max(0, source.size() - _END_OF_CENTRAL_DIR.size - _MAX_COMMENT)
    tail = source.read_at(source.size() - tail_start, tail_start)
    # The signature may also occur in the comment. The real record's comment ends exactly at EOF.
    pos = max(0, len(tail) - _END_OF_CENTRAL_DIR.size + 1)
    while (
        pos := tail.rfind(
            _END_OF_CENTRAL_DIR.signature,
            0,
            pos + len(_END_OF_CENTRAL_DIR.signature) - 1,
        )
    ) >= 0:
        disk, *directory, comment_size = _END_OF_CENTRAL_DIR.parse(tail[pos:])
        if pos + _END_OF_CENTRAL_DIR.size + comment_size == len(tail):
            break
    else:
        raise ValueError("No ZIP directory was found")
    locator_offset = tail_start + pos - _ZIP64_LOCATOR.size
    if (
        locator_offset >= 0
        and source.read_at(4, locator_offset) == _ZIP64_LOCATOR.signature
    ):
        disk, *directory = _ZIP64_END_OF_CENTRAL_DIR.read(
            source, *_ZIP64_LOCATOR.read(source, locator_offset)
        )
    if disk or sum(directory[1:]) > source.size():
        raise ValueError("The ZIP directory lies outside this file")
    return tuple(directory)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA and size >= 8 * values.count(_SEE_ZIP64):
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values
