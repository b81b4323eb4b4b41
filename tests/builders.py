"""Builders for small test input tables and workbooks. All data, including the corruption, is synthetic."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidysheets.model import HEADERS, MEASURES, MONTH_MEASURES, OIL
from tidysheets.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONTHLY_VOLUMES = [float(month) for month in range(1, 13)]
VALID_MEASURES = [*MONTHLY_VOLUMES, 78.0]
BASE_TIMESTAMP = datetime(2025, 7, 1, 12)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`, filling missing columns with nulls."""
    fields = [
        (column, ARROW_TYPES[dtype])
        for column, dtype in (field.split() for field in SCHEMAS[name].split(", "))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def write_inputs(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` and return its path. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_bronze_row(
    months: Sequence[float | None] = MONTHLY_VOLUMES, **columns
) -> dict:
    """Build a bronze row whose `vol_total` defaults to the sum of its monthly volumes."""
    identifiers = {
        "source_id": 1,
        "combustivel": "GÁS (m3)",
        "ano": 2020.0,
        "regiao": "SUL",
        "estado": "ARUVÉ",
    }
    total = sum(volume or 0.0 for volume in months)
    return (
        identifiers
        | dict(zip(MONTH_MEASURES, months, strict=True))
        | {"vol_total": total}
        | columns
    )


def row(*volumes: float | None, year: int = 2020, **columns) -> dict:
    """Build a bronze row with the given volumes starting in January and nulls for the remaining months."""
    return make_bronze_row(
        [*volumes, *[None] * (12 - len(volumes))], ano=float(year), **columns
    )


def make_revision(
    revision_id: int,
    months: Sequence[float | None] = MONTHLY_VOLUMES,
    published_at: datetime = BASE_TIMESTAMP,
    **columns,
) -> dict:
    return (
        make_bronze_row(
            months,
            revision_id=revision_id,
            published_at=published_at,
            received_at=published_at,
        )
        | columns
    )


def shift_measures(measures: Sequence, ordinal: int) -> list:
    """Simulate the conversion defect by rotating the measures right, one more position for each successive row."""
    shift = (ordinal + 1) % 13
    return [*measures[13 - shift :], *measures[: 13 - shift]]


def make_sheet_row(
    row_idx: int, cells: Sequence, sheet: str = OIL.sheet, **columns
) -> dict:
    cell_strings = [None if cell is None else str(cell) for cell in cells]
    metadata = {
        "workbook_id": 1,
        "source_id": 1,
        "published_at": BASE_TIMESTAMP,
        "received_at": BASE_TIMESTAMP,
    }
    identifiers = {
        "combustivel": "GÁS (m3)",
        "ano": "2020",
        "regiao": "SUL",
        "estado": "ARUVÉ",
    }
    position = {"sheet_name": sheet, "row_idx": row_idx}
    return (
        metadata
        | position
        | identifiers
        | dict(zip(MEASURES, cell_strings, strict=True))
        | columns
    )


def sheet(name: str, num_rows: int, first_ordinal: int = 0, **columns) -> list[dict]:
    """Build sheet rows with shifted measures that equal `VALID_MEASURES` once repaired."""
    return [
        make_sheet_row(
            index,
            shift_measures(VALID_MEASURES, first_ordinal + index),
            name,
            **columns,
        )
        for index in range(num_rows)
    ]


def records(count: int, first_ordinal: int = 0, year: int = 2020) -> list[list[str]]:
    """Build pivot cache records with shifted measures that equal `VALID_MEASURES` once repaired."""
    return [
        [
            "GÁS (m3)",
            str(year),
            "SUL",
            "ARUVÉ",
            *map(str, shift_measures(VALID_MEASURES, first_ordinal + index)),
        ]
        for index in range(count)
    ]


def make_cache_parts(
    cache_id: int,
    rows: Sequence[Sequence[str | None]],
    headers: Sequence[str] = HEADERS,
) -> dict[str, str]:
    """Build the three XML parts of a pivot cache. The first field uses shared items; the rest store values inline."""

    def render_cell(value: str | None) -> str:
        return "<m/>" if value is None else f"<s v={quoteattr(value)}/>"

    def render_field(header: str, items: Sequence[str | None]) -> str:
        items_xml = "".join(map(render_cell, items))
        return f"<cacheField name={quoteattr(header)}><sharedItems>{items_xml}</sharedItems></cacheField>"

    shared_items = list(dict.fromkeys(row[0] for row in rows))
    fields_xml = render_field(headers[0], shared_items) + "".join(
        render_field(header, []) for header in headers[1:]
    )
    records_xml = "".join(
        f'<r><x v="{shared_items.index(row[0])}"/>{"".join(map(render_cell, row[1:]))}</r>'
        for row in rows
    )
    return {
        f"xl/pivotCache/pivotCacheDefinition{cache_id}.xml": f'<d xmlns="urn:test">{fields_xml}</d>',
        f"xl/pivotCache/_rels/pivotCacheDefinition{cache_id}.xml.rels": (
            f'<Relationships><Relationship Type="pivotCacheRecords" Target="records{cache_id}.xml"/></Relationships>'
        ),
        f"xl/pivotCache/records{cache_id}.xml": f'<records xmlns="urn:test">{records_xml}</records>',
    }


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def xlsx(*caches: Sequence[Sequence[str | None]]) -> bytes:
    return zip_parts(
        {
            name: text
            for cache_id, rows in enumerate(caches, 1)
            for name, text in make_cache_parts(cache_id, rows).items()
        }
    )


def make_workbook(workbook_id: int, content: bytes | None, **columns) -> dict:
    metadata = {
        "workbook_id": workbook_id,
        "source_id": 1,
        "published_at": BASE_TIMESTAMP,
        "received_at": BASE_TIMESTAMP,
    }
    return (
        metadata
        | {"file_name": f"boletim {workbook_id}.xlsx", "content": content}
        | columns
    )
