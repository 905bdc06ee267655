"""Locate the members of a ZIP file with a few range reads, following PKWARE's APPNOTE specification."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


@dataclass(frozen=True)
class _RecordLayout:
    """The signature and ``struct`` format of a ZIP record type. The format skips unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def is_at(self, data: bytes, offset: int) -> bool:
        return 0 <= offset <= len(data) - self.size and data.startswith(
            self.signature, offset
        )

    def unpack(self, data: bytes, offset: int) -> tuple[int, ...]:
        if not self.is_at(data, offset):
            raise ArchiveError("the ZIP directory points to a damaged record")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset), 0)


_END = _RecordLayout(b"PK\x05\x06", "<4xH4xHLLH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<16xL12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xLLLHHH8xL")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


@dataclass(frozen=True)
class Member:
    """A ZIP entry whose ``size`` bytes of data follow the local header at ``header_offset``."""

    name: str
    method: int
    crc: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Compute the data offset from the local header, whose extra field may differ from the central directory's."""
        return (
            self.header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, self.header_offset))
        )

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the decompressed content in chunks, then verify its CRC."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        start = self.data_offset(file)
        crc = 0
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for bytes_read in range(0, self.size, _READ_BYTES):
            chunk = file.read_at(
                min(_READ_BYTES, self.size - bytes_read), start + bytes_read
            )
            chunk = decompressor.decompress(chunk) if self.method == DEFLATED else chunk
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ArchiveError(f"{self.name} does not match its checksum")


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members in the central directory, using ZIP64 fields for sizes and offsets beyond 4 GB."""
    n_entries, length, start = _locate_directory(file)
    directory = file.read_at(length, start)
    position = 0
    members = []
    for _ in range(n_entries):
        flags, method, crc, size, uncompressed_size, *lengths, offset = (
            _CENTRAL_HEADER.unpack(directory, position)
        )
        name_start = position + _CENTRAL_HEADER.size
        extra_start = name_start + lengths[0]
        position = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, size, offset = _resolve_zip64_values(
            [uncompressed_size, size, offset],
            directory[extra_start : extra_start + lengths[1]],
        )
        members.append(Member(name, method, crc, size, offset))
    return members


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, length and offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = tail_size
    # The archive comment may also contain the end of central directory (EOCD) signature.
    # The real record is the one whose comment ends at EOF.
    while (eocd_offset := tail.rfind(_END.signature, 0, eocd_offset)) >= 0:
        if (
            _END.is_at(tail, eocd_offset)
            and eocd_offset + _END.size + _END.unpack(tail, eocd_offset)[-1]
            == tail_size
        ):
            break
    else:
        raise ArchiveError("there is no ZIP directory at the end of the file")
    disk, *directory_info, _ = _END.unpack(tail, eocd_offset)
    if _ZIP64_LOCATOR.is_at(tail, eocd_offset - _ZIP64_LOCATOR.size):
        disk, *directory_info = _ZIP64_END.read(
            file, *_ZIP64_LOCATOR.unpack(tail, eocd_offset - _ZIP64_LOCATOR.size)
        )
    if disk:
        raise ArchiveError("the ZIP file is one of several volumes")
    return directory_info


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Resolve sentinels from the ZIP64 extra field, which stores, in order, only the values that overflow 32 bits."""
    while _IN_ZIP64_EXTRA in values and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_EXTRA)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
