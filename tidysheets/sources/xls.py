"""Read pivot caches from a binary `.xls` workbook ([MS-XLS]). Each cache is a separate stream, so no worksheet is read."""

import struct
from collections.abc import Collection, Iterator

from tidysheets.sources.caches import Cache, Cells, OtherCellPolicy
from tidysheets.sources.compound import read_folder_streams

CACHE_FOLDER = "_SX_DB_CUR"

# Record types in a pivot cache stream.
END = 0x0A
CONTINUATION = 0x3C
CACHE = 0xC6
FIELD = 0xC7
INDEXES = 0xC8
NUMBER = 0xC9
BOOLEAN = 0xCA
ERROR = 0xCB
INTEGER = 0xCC
TEXT = 0xCD
DATE = 0xCE
MISSING = 0xCF

# Field flags: values are stored as shared items; the field is grouped into ranges; indexes are two bytes wide.
SHARED = 0x0001
RANGE_GROUPED = 0x0010
WIDE_INDEXES = 0x0200

# Spreadsheet error codes mapped to their display text.
ERROR_CODES = {
    0x00: "#NULL!",
    0x07: "#DIV/0!",
    0x0F: "#VALUE!",
    0x17: "#REF!",
    0x1D: "#NAME?",
    0x24: "#NUM!",
    0x2A: "#N/A",
}


def read_xls_caches(
    content: bytes,
    other_cells: OtherCellPolicy = OtherCellPolicy.EMPTY,
    text_headers: Collection[str] = (),
) -> Iterator[Cache]:
    """Yield each pivot cache in stream order, raising when a corrupt one is reached.

    Cells in this format are typed. Numbers in a `text_headers` column are read as None unless `other_cells` is `TEXT`.
    """
    streams = read_folder_streams(content, CACHE_FOLDER)
    for name in sorted(streams, key=lambda name: int(name, 16)):
        yield _read_cache(streams[name], other_cells, text_headers)


def _read_cache(
    stream: bytes, other_cells: OtherCellPolicy, text_headers: Collection[str]
) -> Cache:
    """Parse one cache stream. Each row stores its shared item indexes first, followed by the other fields' values."""
    records = _iter_records(stream)

    def read_record(expected_type: int) -> bytes:
        record_type, body = next(records)
        if record_type != expected_type:
            raise ValueError(
                f"found record {record_type:#x} in place of {expected_type:#x}"
            )
        return body

    def read_cell(header: str) -> str | None:
        record_type, body = next(records)
        is_unexpected_type = record_type in (BOOLEAN, DATE, ERROR) or (
            record_type in (NUMBER, INTEGER) and header in text_headers
        )
        return (
            None
            if is_unexpected_type and other_cells is not OtherCellPolicy.TEXT
            else _parse_value(record_type, body)
        )

    record_count, source_field_count, total_field_count = struct.unpack_from(
        "<I6xHH", read_record(CACHE)
    )
    headers, shared_items, index_format = [], [], "<"
    for field_index in range(total_field_count):
        body = read_record(FIELD)
        flags, group_item_count, source_item_count = struct.unpack_from(
            "<H6xH2xH", body
        )
        # Skip a grouped field's leading group items and, if it is grouped by range, the three range parameters.
        skip_count = group_item_count + (3 if flags & RANGE_GROUPED else 0)
        header = _decode_text(body[14:])
        items = [read_cell(header) for _ in range(skip_count + source_item_count)][
            skip_count:
        ]
        if field_index < source_field_count:
            headers.append(header)
            shared_items.append(items if flags & SHARED else None)
            if flags & SHARED:
                index_format += "H" if flags & WIDE_INDEXES else "B"
    if not headers:
        raise ValueError("a cache has no fields")

    def iter_rows() -> Iterator[Cells]:
        for _ in range(record_count):
            indexes = iter(
                struct.unpack(index_format, read_record(INDEXES))
                if index_format != "<"
                else ()
            )
            yield [
                read_cell(name) if items is None else items[next(indexes)]
                for name, items in zip(headers, shared_items)
            ]
        read_record(END)

    return Cache(headers, iter_rows())


def _iter_records(stream: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the type and body of field and value records, skipping formula and grouping records."""
    offset = 0
    while True:
        record_type, length = struct.unpack_from("<HH", stream, offset)
        offset += 4 + length
        if record_type in (END, CONTINUATION) or CACHE <= record_type <= MISSING:
            yield record_type, stream[offset - length : offset]


def _parse_value(record_type: int, body: bytes) -> str | None:
    if record_type == NUMBER:
        return repr(struct.unpack("<d", body)[0]).removesuffix(".0")
    if record_type == TEXT:
        return _decode_text(body)
    if record_type == MISSING:
        return None
    if record_type == INTEGER:
        return str(struct.unpack("<h", body)[0])
    if record_type == BOOLEAN:
        return "TRUE" if body[0] else "FALSE"
    if record_type == ERROR:
        return ERROR_CODES[body[0]]
    if record_type == DATE:
        return "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}".format(
            *struct.unpack("<HH4B", body)
        )
    raise ValueError(f"found record {record_type:#x} in place of a value")


def _decode_text(body: bytes) -> str | None:
    (length,) = struct.unpack_from("<H", body)
    if length in (0, 0xFFFF):
        return None if length else ""
    bytes_per_char, encoding = (2, "utf-16-le") if body[2] & 1 else (1, "latin-1")
    return struct.unpack_from(f"{length * bytes_per_char}s", body, 3)[0].decode(
        encoding
    )
