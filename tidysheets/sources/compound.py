"""Stream reader for compound files ([MS-CFB]), the container format of binary `.xls` workbooks.

The file is divided into sectors, and a file allocation table (FAT) maps each sector to the next one in its chain. Small
streams use the same scheme with mini sectors and a mini FAT, stored inside one regular stream.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
MINI_SECTOR_SIZE = 64

# Larger IDs are sentinels that mark the end of a chain or a missing entry.
MAX_REGULAR_ID = 0xFFFFFFFA


class DirectoryEntry(NamedTuple):
    """A storage (folder) or a stream. A storage's entries form a binary tree rooted at its `child`."""

    name: str
    left: int
    right: int
    child: int
    first_sector: int
    length: int


class SectorReader(NamedTuple):
    data: bytes
    size: int
    successors: list[int]

    def sector(self, sector_id: int) -> bytes:
        if sector_id * self.size >= len(self.data):
            raise ValueError(f"sector {sector_id} lies beyond the end of the file")
        return self.data[sector_id * self.size : (sector_id + 1) * self.size]

    def chain(self, sector_id: int) -> bytes:
        chunks = []
        while sector_id <= MAX_REGULAR_ID:
            if len(chunks) > len(self.successors):
                raise ValueError("a chain of sectors loops")
            chunks.append(self.sector(sector_id))
            sector_id = self.successors[sector_id]
        return b"".join(chunks)


def read_folder_streams(content: bytes, folder: str) -> dict[str, bytes]:
    """Return the streams of a top-level folder keyed by name, or an empty dict if the folder does not exist."""
    directory_start, mini_cutoff, mini_fat_start = struct.unpack_from(
        "<I4xII", content, 48
    )
    reader = _build_sector_reader(content)
    entries = [
        DirectoryEntry(name[: max(name_length - 2, 0)].decode("utf-16-le"), *fields)
        for name, name_length, *fields in struct.iter_unpack(
            "<64sH2x3I36xII4x", reader.chain(directory_start)
        )
    ]
    root = entries[0]
    mini_reader = SectorReader(
        reader.chain(root.first_sector),
        MINI_SECTOR_SIZE,
        _ids(reader.chain(mini_fat_start)),
    )

    def read_stream(stream: DirectoryEntry) -> bytes:
        return (mini_reader if stream.length < mini_cutoff else reader).chain(
            stream.first_sector
        )[: stream.length]

    return {
        stream.name: read_stream(stream)
        for entry in _iter_children(entries, root)
        if entry.name == folder
        for stream in _iter_children(entries, entry)
    }


def _build_sector_reader(content: bytes) -> SectorReader:
    """Build a reader from the FAT. The header lists the first FAT sectors; large files list the rest in a DIFAT chain."""
    sector_size = 1 << struct.unpack_from("<H", content, 30)[0]
    reader, fat_sector_ids = SectorReader(content[sector_size:], sector_size, []), _ids(
        content[76:512]
    )
    next_difat_id, num_difat_sectors = struct.unpack_from("<II", content, 68)
    for _ in range(min(num_difat_sectors, len(content) // sector_size)):
        *difat_entries, next_difat_id = _ids(reader.sector(next_difat_id))
        fat_sector_ids += difat_entries
    fat = b"".join(
        reader.sector(sector_id)
        for sector_id in fat_sector_ids
        if sector_id <= MAX_REGULAR_ID
    )
    return reader._replace(successors=_ids(fat))


def _iter_children(
    entries: list[DirectoryEntry], parent: DirectoryEntry
) -> Iterator[DirectoryEntry]:
    stack, visited = [parent.child], set()
    while stack:
        entry_id = stack.pop()
        if entry_id <= MAX_REGULAR_ID and entry_id not in visited:
            visited.add(entry_id)
            stack += [entries[entry_id].left, entries[entry_id].right]
            yield entries[entry_id]


def _ids(data: bytes) -> list[int]:
    return [sector_id for (sector_id,) in struct.iter_unpack("<I", data)]
