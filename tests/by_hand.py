"""Reference implementation of the workbook jobs, computing expected results file by file with independent parsers."""

import io
import math
import re
import struct
import zipfile
from datetime import date
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from tidysheets.model import DATASETS, HEADERS

DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def number(text: str | float | None) -> float | None:
    if isinstance(text, float):
        return text
    return (
        float(text)
        if text and DECIMAL.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def _read_caches(content: bytes) -> list[tuple[list, list]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part_name: str, tag: str) -> list:
        return minidom.parseString(archive.read(part_name)).getElementsByTagNameNS(
            "*", tag
        )

    def get_value(cell) -> str | None:
        return None if cell.localName == "m" else cell.getAttribute("v")

    caches = []
    for cache_id in sorted(
        map(
            int,
            re.findall(
                r"pivotCache/pivotCacheDefinition(\d+)\.xml",
                " ".join(archive.namelist()),
            ),
        )
    ):
        fields = find_elements(
            f"xl/pivotCache/pivotCacheDefinition{cache_id}.xml", "cacheField"
        )
        relationships = find_elements(
            f"xl/pivotCache/_rels/pivotCacheDefinition{cache_id}.xml.rels",
            "Relationship",
        )
        target = relationships[0].getAttribute("Target")
        rows = [
            [
                get_value(
                    field.firstChild.childNodes[int(get_value(cell))]
                    if cell.localName == "x"
                    else cell
                )
                for field, cell in zip(fields, row.childNodes, strict=True)
            ]
            for row in find_elements(
                target[1:] if target.startswith("/") else f"xl/pivotCache/{target}", "r"
            )
        ]
        caches.append(([field.getAttribute("name") for field in fields], rows))
    return caches


def _read_xls_caches(content: bytes) -> list[tuple[list, list]]:
    """Read the pivot caches from an XLS compound file.

    Scans all directory entries instead of traversing the tree, which is sufficient for files that hold little else.
    """

    def unpack_ints(data: bytes) -> tuple[int, ...]:
        return struct.unpack(f"<{len(data) // 4}i", data)

    def read_chain(sectors: list[bytes], fat: tuple[int, ...], sector_id: int) -> bytes:
        data = b""
        while sector_id >= 0:
            data = data + sectors[sector_id]
            sector_id = fat[sector_id]
        return data

    def split_chunks(data: bytes, size: int) -> list[bytes]:
        return [
            data[start : start + size] for start in range(0, len(data) - size + 1, size)
        ]

    header = unpack_ints(content[:512])
    sectors = split_chunks(content, 2 ** content[30])[1:]
    fat = unpack_ints(
        b"".join(sectors[sector_id] for sector_id in header[19:] if sector_id >= 0)
    )
    entries = split_chunks(read_chain(sectors, fat, header[12]), 128)
    mini_stream = split_chunks(
        read_chain(sectors, fat, unpack_ints(entries[0])[29]), 64
    ), unpack_ints(read_chain(sectors, fat, header[15]))
    streams = {}
    for entry in entries:
        if re.fullmatch(
            "[0-9A-Fa-f]{4}\0", name := entry[: entry[64]].decode("utf-16-le")
        ):
            start_sector, size = unpack_ints(entry)[29:31]
            streams[int(name[:4], 16)] = read_chain(
                *(mini_stream if size < 4096 else (sectors, fat)), start_sector
            )[:size]
    return [_parse_xls_cache(streams[cache_id]) for cache_id in sorted(streams)]


def _parse_xls_cache(stream: bytes) -> tuple[list, list]:
    def decode_string(payload: bytes) -> str:
        return payload[3:].decode("utf-16-le" if payload[2:3] == b"\1" else "latin-1")

    def read_cell() -> str | float | None:
        record_type, payload = biff_records.pop(0)
        return (
            struct.unpack("<d", payload)[0]
            if record_type == 0xC9
            else decode_string(payload) if record_type == 0xCD else None
        )

    biff_records, offset, record_type = [], 0, None
    while record_type != 0x0A:
        record_type, size = struct.unpack_from("<HH", stream, offset)
        biff_records += (
            [(record_type, stream[offset + 4 : offset + 4 + size])]
            if 0xC6 <= record_type <= 0xCF
            else []
        )
        offset += 4 + size
    (row_count,), headers, fields, rows = (
        struct.unpack_from("<I", biff_records.pop(0)[1]),
        [],
        [],
        [],
    )
    while biff_records and biff_records[0][0] == 0xC7:
        payload = biff_records.pop(0)[1]
        flags, item_count = struct.unpack_from("<H10xH", payload)
        headers.append(decode_string(payload[14:]))
        fields.append(
            (
                (flags & 1) * (2 if flags & 0x200 else 1),
                [read_cell() for _ in range(item_count)],
            )
        )
    for _ in range(row_count):
        indexes = io.BytesIO(
            biff_records.pop(0)[1] if any(width for width, _ in fields) else b""
        )
        rows.append(
            [
                (
                    items[int.from_bytes(indexes.read(width), "little")]
                    if width
                    else read_cell()
                )
                for width, items in fields
            ]
        )
    return headers, rows


@cache
def workbooks(data_dir: str, table: str = "workbooks") -> list[dict]:
    """Read a workbook table and add the parsed `caches` to each row, using an empty list for unreadable files."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    for row in rows:
        try:
            row["caches"] = (
                _read_caches if table == "workbooks" else _read_xls_caches
            )(row["content"] or b"")
        except (zipfile.BadZipFile, ExpatError, LookupError, ValueError, struct.error):
            row["caches"] = []
    return rows


def unreadable(data_dir: str, table: str = "workbooks") -> list[tuple]:
    return [
        (row["workbook_id"], row["file_name"])
        for row in workbooks(data_dir, table)
        if not row["caches"]
    ]


def expected_bronze_rows(
    data_dir: str, repair: bool = True, table: str = "workbooks"
) -> list[tuple]:
    """Return the position (workbook ID, dataset, row index) and sheet columns of every oil and diesel record."""
    rows = []
    for workbook in workbooks(data_dir, table):
        shift = 0
        for dataset, (headers, records) in zip(DATASETS, workbook["caches"]):
            for row_idx, record in enumerate(records):
                label, year, region, state, *cells = map(
                    dict(zip(headers, record)).get, HEADERS
                )
                label, region, state = (
                    cell if isinstance(cell, str) else None
                    for cell in (label, region, state)
                )
                shift = (shift + 1) % 13 if repair else 0
                measures = map(number, cells[shift:] + cells[:shift])
                rows.append(
                    (
                        workbook["workbook_id"],
                        dataset.name,
                        row_idx,
                        label,
                        number(year),
                        region,
                        state,
                        *measures,
                    )
                )
    return rows


def gold_rows(
    data_dir: str, table: str = "workbooks", repair: bool = True
) -> list[tuple]:
    """Return the position, `month`, `product`, `unit`, `uf`, `volume`, `year_month` and `year` of every monthly row."""
    rows = []
    for (
        workbook_id,
        dataset,
        row_idx,
        label,
        raw_year,
        _,
        state,
        *measures,
    ) in expected_bronze_rows(data_dir, repair, table):
        year = (
            int(raw_year)
            if raw_year is not None and -(2**31) <= int(raw_year) < 2**31
            else None
        )
        product, unit = (None, None) if label is None else (label[:-5], label[-3:-1])
        for month, volume in enumerate(measures[:12], start=1):
            year_month = date(year, month, 1) if year and 1000 <= year <= 9999 else None
            rows.append(
                (
                    workbook_id,
                    dataset,
                    row_idx,
                    month,
                    product,
                    unit,
                    state,
                    volume,
                    year_month,
                    year,
                )
            )
    return rows
