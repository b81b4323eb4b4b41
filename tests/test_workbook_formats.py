"""Tests for the XLSX and XLS readers. All files, including the corrupt ones, are synthetic."""

import io
import struct
import tracemalloc
import zipfile

import pytest

from tests.builders import (
    VALID_MEASURES,
    make_cache_parts,
    make_df,
    records,
    make_workbook,
    xlsx,
    zip_parts,
)
from tests.compare import assert_same_rows, to_records, to_tuples
from tidysheets.model import DIESEL, MEASURES, OIL
from tidysheets.operators.caches import (
    extract_cache_records,
    repair_cache,
    get_workbook_statuses,
)
from tidysheets.sources import workbooks
from tidysheets.sources import xlsx as xlsx_reader
from tidysheets.sources.caches import OtherCellPolicy
from tidysheets.sources.workbooks import (
    decode_workbooks,
    iter_decoded_rows,
    read_caches,
)

DEFINITION_PATH = "xl/pivotCache/pivotCacheDefinition1.xml"
RELS_PATH = "xl/pivotCache/_rels/pivotCacheDefinition1.xml.rels"
RECORDS_PATH = "xl/pivotCache/records1.xml"
END_OF_CHAIN, FREE = 0xFFFFFFFE, 0xFFFFFFFF


def make_small_xlsx(overrides: dict[str, str | None]) -> bytes:
    parts = make_cache_parts(1, [["a", "1"]], ["x", "y"]) | overrides
    return zip_parts({name: text for name, text in parts.items() if text is not None})


def read_all_caches(content: bytes, *args) -> list[tuple]:
    return [
        (headers, list(records)) for headers, records in read_caches(content, *args)
    ]


def test_xlsx_cell_text_is_preserved_verbatim():
    rows = [["MAR & <RIO>", " 1,5 "], [None, ""], ["", None]]
    assert read_all_caches(zip_parts(make_cache_parts(1, rows, ["x", "Ã"]))) == [
        (["x", "Ã"], rows)
    ]


def test_large_non_cache_part_is_validated_in_bounded_memory():
    buffer = io.BytesIO(xlsx([["a"] * 17]))
    with zipfile.ZipFile(buffer, "a", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("xl/media/image1.bmp", bytes(200 * 2**20))
    tracemalloc.start()
    caches = read_all_caches(buffer.getvalue())
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert caches[0][1] == [["a"] * 17] and peak_bytes < 20 * 2**20


def test_xlsx_caches_are_read_in_numeric_order():
    content = zip_parts(
        make_cache_parts(10, [["ten"]], ["x"]) | make_cache_parts(9, [], ["y"])
    )
    assert read_all_caches(content) == [(["y"], []), (["x"], [["ten"]])]


@pytest.mark.parametrize(
    "target",
    ["records1.xml", "../pivotCache/records1.xml", f"/{RECORDS_PATH}", RECORDS_PATH],
)
def test_xlsx_resolves_relative_and_absolute_relationship_targets(target):
    external_rel = '<Relationship Type="externalLink" Target="x"/>'
    rels_xml = f'<Rs>{external_rel}<Relationship Type="a/pivotCacheRecords" Target="{target}"/></Rs>'
    assert read_all_caches(make_small_xlsx({RELS_PATH: rels_xml})) == [
        (["x", "y"], [["a", "1"]])
    ]


def test_xlsx_ignores_namespace_prefixes():
    records_xml = (
        '<p:rs xmlns:p="urn:other"><p:r><p:x v="0"/><p:n v="2E3"/></p:r></p:rs>'
    )
    assert read_all_caches(make_small_xlsx({RECORDS_PATH: records_xml})) == [
        (["x", "y"], [["a", "2E3"]])
    ]


def test_xlsx_ignores_extension_elements():
    records_xml = '<rs><r><x v="0"/><n v="1"><tpls><tpl/></tpls></n></r><extLst><ext><r/></ext></extLst></rs>'
    assert read_all_caches(make_small_xlsx({RECORDS_PATH: records_xml})) == [
        (["x", "y"], [["a", "1"]])
    ]


def record(record_type: int, body: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(body)) + body


def make_field_records(
    name: str, flags: int, items: int = 0, group_items: int = 0
) -> bytes:
    header = struct.pack(
        "<7HHB", flags, 0, 0, items, group_items, 0, items, len(name), 0
    ) + name.encode("latin-1")
    return record(0xC7, header) + record(0x1BB, bytes(2))


def number(value: float) -> bytes:
    return record(0xC9, struct.pack("<d", value))


def make_cache_stream(
    record_count: int, source_field_count: int, total_field_count: int, body: bytes
) -> bytes:
    header = struct.pack(
        "<I8H",
        record_count,
        1,
        0,
        0,
        source_field_count,
        total_field_count,
        0,
        1,
        0xFFFF,
    )
    return record(0xC6, header) + record(0x122, bytes(12)) + body + record(0x0A)


# Four fields: a label with shared items, a range-grouped year with 16-bit indexes, a volume with inline
# values, and a grouping-only field.
SMALL_CACHE = make_cache_stream(
    3,
    3,
    4,
    b"".join(
        [
            make_field_records("COMBUSTÍVEL", 0x0001, items=3),
            record(0xCD, b"\x03\x00\x00G\xc1S")
            + record(0xCD, b"\x02\x00\x01" + "🛢".encode("utf-16-le"))
            + record(0xCF),
            make_field_records("ANO", 0x0211, items=1, group_items=1),
            record(0xCD, b"\x01\x00\x00<")
            + record(0xD8, bytes(2))
            + number(0)
            + number(9)
            + number(1)
            + number(2020),
            make_field_records("Jan", 0x0002),
            make_field_records("GRUPO", 0x0001, group_items=1)
            + record(0xCD, b"\x01\x00\x00g")
            + record(0xD9, bytes(6)),
            record(0xC8, b"\x00\x00\x00") + number(0.1 + 0.2),
            record(0xC8, b"\x01\x00\x00") + record(0xCB, b"\x17\x00"),
            record(0xC8, b"\x02\x00\x00") + record(0xCF),
        ]
    ),
)
LARGE_CACHE = make_cache_stream(
    400, 1, 1, make_field_records("N", 0x0002) + b"".join(map(number, range(400)))
)


def xls(small_cache: bytes = SMALL_CACHE, folder: str = "_SX_DB_CUR") -> bytes:
    """Build an XLS compound file with sectors in this order: FAT, directory, mini FAT, small cache, large cache.

    The large cache's sectors are stored in reverse, so a reader must follow the FAT chain to get the correct bytes.
    """

    def pack_dir_entry(
        name: str,
        left: int = FREE,
        child: int = FREE,
        start_sector: int = 0,
        size: int = 0,
    ) -> bytes:
        return struct.pack(
            "<64sH2x3I36xIQ",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            left,
            FREE,
            child,
            start_sector,
            size,
        )

    def pack_fat(sector_ids: list[int]) -> bytes:
        return struct.pack(f"<{len(sector_ids)}I", *sector_ids).ljust(512, b"\xff")

    large_sectors = [
        LARGE_CACHE[start : start + 512].ljust(512, b"\0")
        for start in range(0, len(LARGE_CACHE), 512)
    ]
    header = (
        bytes.fromhex("d0cf11e0a1b11ae1")
        + bytes(16)
        + struct.pack("<5H6x", 0x3E, 3, 0xFFFE, 9, 6)
    )
    header += struct.pack("<10I", 0, 1, 1, 0, 4096, 2, 1, END_OF_CHAIN, 0, 0)
    directory = [
        pack_dir_entry("Root Entry", child=1, start_sector=3, size=512),
        pack_dir_entry(folder, child=2),
        pack_dir_entry(
            "000A", left=3, start_sector=3 + len(large_sectors), size=len(LARGE_CACHE)
        ),
        pack_dir_entry("0009", start_sector=0, size=len(small_cache)),
    ]
    return b"".join(
        [
            header.ljust(512, b"\xff"),
            pack_fat(
                [0xFFFFFFFD, *[END_OF_CHAIN] * 4, *range(4, 3 + len(large_sectors))]
            ),
            *directory,
            pack_fat([*range(1, 8), END_OF_CHAIN]),
            small_cache.ljust(512, b"\0"),
            *reversed(large_sectors),
        ]
    )


def test_xls_caches_are_read_from_mini_and_regular_streams():
    small_cache, large_cache = read_all_caches(xls(), OtherCellPolicy.TEXT)
    assert small_cache == (
        ["COMBUSTÍVEL", "ANO", "Jan"],
        [
            ["GÁS", "2020", "0.30000000000000004"],
            ["🛢", "2020", "#REF!"],
            [None, "2020", None],
        ],
    )
    assert large_cache == (["N"], [[str(value)] for value in range(400)])


def test_xls_cells_of_unexpected_type_are_null_under_empty_policy():
    (_, rows), _ = read_all_caches(xls(), OtherCellPolicy.EMPTY, {"ANO"})
    assert rows == [
        ["GÁS", None, "0.30000000000000004"],
        ["🛢", None, None],
        [None, None, None],
    ]


@pytest.mark.parametrize(
    "other_cells, expected",
    [(OtherCellPolicy.TEXT, ["1", "#N/A"]), (OtherCellPolicy.EMPTY, [None, None])],
)
def test_xlsx_boolean_and_error_cells_follow_cell_policy(other_cells, expected):
    content = make_small_xlsx({RECORDS_PATH: '<rs><r><b v="1"/><e v="#N/A"/></r></rs>'})
    assert read_all_caches(content, other_cells) == [(["x", "y"], [expected])]


def flip_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


UNREADABLE_FILES = {
    "null": None,
    "empty": b"",
    "error page": b"<html>502</html>",
    "cut off": make_small_xlsx({})[:-20],
    "wrong checksum": flip_byte(make_small_xlsx({}), 90),
    "no cache": zip_parts({"xl/workbook.xml": "<w/>"}),
    "no links": make_small_xlsx({RELS_PATH: None}),
    "empty links": make_small_xlsx({RELS_PATH: "<Relationships/>"}),
    "no records": make_small_xlsx({RECORDS_PATH: None}),
    "broken definition": make_small_xlsx({DEFINITION_PATH: "<d>"}),
    "broken records": make_small_xlsx({RECORDS_PATH: "<rs><r><m/><m/></r>"}),
    "short record": make_small_xlsx({RECORDS_PATH: "<rs><r><m/></r></rs>"}),
    "long record": make_small_xlsx({RECORDS_PATH: "<rs><r><m/><m/><m/></r></rs>"}),
    "index too large": make_small_xlsx(
        {RECORDS_PATH: '<rs><r><x v="1"/><m/></r></rs>'}
    ),
    "negative index": make_small_xlsx(
        {RECORDS_PATH: '<rs><r><x v="-1"/><m/></r></rs>'}
    ),
    "no value": make_small_xlsx({RECORDS_PATH: "<rs><r><n/><m/></r></rs>"}),
    "unknown cell": make_small_xlsx({RECORDS_PATH: '<rs><r><z v="1"/><m/></r></rs>'}),
    "later cache broken": make_small_xlsx(
        {"xl/pivotCache/pivotCacheDefinition3.xml": "<d/>"}
    ),
    "xls signature only": xls()[:8],
    "xls cut off": xls()[:-600],
    "xls without caches": xls(folder="Workbook"),
    "xls short of records": xls(SMALL_CACHE[:-40]),
    "xls with a loop": xls()[:516] + struct.pack("<I", 1) + xls()[520:],
}


def test_corrupt_workbooks_yield_error_and_no_caches(spark):
    contents = UNREADABLE_FILES | {
        "sound xlsx": make_small_xlsx({}),
        "sound xls": xls(),
    }
    rows = [
        make_workbook(i, content, file_name=name)
        for i, (name, content) in enumerate(contents.items())
    ]
    decoded_rows = to_records(decode_workbooks(make_df(spark, "workbooks", rows)))
    assert {
        row["file_name"]
        for row in decoded_rows
        if row["error"] and row["caches"] is None
    } == set(UNREADABLE_FILES)
    assert {row["file_name"] for row in decoded_rows if row["error"] is None} == {
        "sound xlsx",
        "sound xls",
    }


def test_single_byte_corruption_does_not_fail_task(spark):
    contents = [
        flip_byte(valid_content, offset)
        for valid_content, end in ((make_small_xlsx({}), None), (xls(), 2600))
        for offset in range(end or len(valid_content))
    ]
    rows = [make_workbook(i, content) for i, content in enumerate(contents)]
    assert decode_workbooks(
        make_df(spark, "workbooks", rows), with_records=False
    ).count() == len(rows)


def test_bounded_output_batches_keep_records_with_their_workbook(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "BATCH_BYTES", 400)
    rows = [make_workbook(i, xlsx([[str(i)] * 17] * (i % 4))) for i in range(60)]
    assert_same_rows(
        extract_cache_records(
            decode_workbooks(make_df(spark, "workbooks", rows))
        ).select("workbook_id", "row_idx", "cells"),
        [(i, row_idx, [str(i)] * 17) for i in range(60) for row_idx in range(i % 4)],
    )


def test_repair_spans_chunks_and_late_decode_error_rejects_whole_workbook(
    spark, monkeypatch
):
    monkeypatch.setattr(xlsx_reader, "PIECE_BYTES", 100)
    monkeypatch.setattr(workbooks, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(workbooks, "BATCH_BYTES", 3000)
    valid_xlsx = xlsx(records(100), records(41, 100))
    malformed_xlsx = xlsx(records(100), [*records(40, 100), ["short"]])
    decoded_df = decode_workbooks(
        make_df(
            spark,
            "workbooks",
            [make_workbook(1, valid_xlsx), make_workbook(2, malformed_xlsx)],
        )
    )
    assert to_tuples(decoded_df.selectExpr("max(size(records))")) == [(5,)]
    assert_same_rows(
        get_workbook_statuses(decoded_df).select("workbook_id", "file_format"),
        [(1, "xlsx"), (2, None)],
    )
    for dataset, count in ((OIL, 100), (DIESEL, 41)):
        repaired_df = repair_cache(decoded_df, dataset).select(
            "workbook_id", "row_idx", *MEASURES
        )
        assert_same_rows(
            repaired_df, [(1, row_idx, *VALID_MEASURES) for row_idx in range(count)]
        )


def test_large_cache_is_decoded_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(workbooks, "BATCH_BYTES", 2 * workbooks.CHUNK_BYTES)
    content = make_small_xlsx(
        {
            RECORDS_PATH: "<rs>"
            + f'<r><x v="0"/><s v="{"7" * 1000}"/></r>' * 60_000
            + "</rs>"
        }
    )
    tracemalloc.start()
    count = sum(len(row.get("records", ())) for row in iter_decoded_rows(content))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 60_000 and peak_bytes < 6 * 2**20


def test_decode_workbooks_accepts_custom_decoder(spark):
    workbooks_df = make_df(spark, "workbooks", [make_workbook(1, b"a;b")])
    decoded_df = decode_workbooks(
        workbooks_df,
        decoder=lambda content: [(content.decode().split(";"), [["1", "2"]])],
    )
    assert to_tuples(extract_cache_records(decoded_df)) == [
        (1, 0, 0, ["a", "b"], ["1", "2"])
    ]
