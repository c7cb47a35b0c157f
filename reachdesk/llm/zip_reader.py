"""Members of a ZIP archive located by its central directory, without extraction.

Only the directory is read.  Stored (uncompressed) members are plain byte
ranges of the archive, so any part of them can be read directly.  ZIP64
archives and members are understood.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import pyarrow as pa

_END = b"PK\x05\x06"
_END64 = b"PK\x06\x06"
_LOCATOR64 = b"PK\x06\x07"
_ENTRY = b"PK\x01\x02"
_LOCAL = b"PK\x03\x04"
_LONGEST_END = 22 + 0xFFFF
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A member: its name, compression method, sizes and the place of its local header."""

    name: str
    method: int
    packed_size: int
    size: int
    header: int


def members(source: pa.NativeFile) -> list[Member]:
    """All members that the archive's central directory lists."""
    total = source.size()
    tail_at = max(0, total - _LONGEST_END)
    tail = source.read_at(total - tail_at, tail_at)
    end = tail.rfind(_END)
    while end >= 0 and len(tail) - end >= 22:
        if end + 22 + struct.unpack_from("<H", tail, end + 20)[0] == len(tail):
            break
        end = tail.rfind(_END, 0, end)
    if end < 0 or len(tail) - end < 22:
        raise ValueError("not a ZIP archive: it has no end record")
    count, size, place = struct.unpack_from("<HII", tail, end + 10)
    if count == _FULL16 or size == _FULL32 or place == _FULL32:
        locator = source.read_at(20, tail_at + end - 20)
        if locator[:4] != _LOCATOR64:
            raise ValueError("the ZIP64 locator is missing")
        record = source.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        if record[:4] != _END64:
            raise ValueError("the ZIP64 end record is missing")
        count, size, place = struct.unpack_from("<QQQ", record, 32)
    directory, found, at = source.read_at(size, place), [], 0
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("the central directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed_size, size, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name]
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        size, packed_size, header = _wide(extra, size, packed_size, header)
        found.append(
            Member(name.decode("utf-8" if flags & 0x800 else "cp437"), method, packed_size, size, header)
        )
        at += 46 + n_name + n_extra + n_comment
    return found


def _wide(extra: bytes, *values: int) -> list[int]:
    """Replace each value that is full by the next one of the ZIP64 extra field."""
    wide, at = iter(()), 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return [next(wide) if value == _FULL32 else value for value in values]


def data_place(source: pa.NativeFile, member: Member) -> int:
    """Where a stored member's first byte lies in the archive."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed; only stored members can be read in place")
    header = source.read_at(30, member.header)
    if header[:4] != _LOCAL:
        raise ValueError(f"{member.name} has no local header")
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))
