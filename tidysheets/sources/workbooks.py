"""Decode workbooks in parallel.

Python only decodes each file's bytes into chunks of text records. Field mapping, record numbering, numeric parsing and
repair all run in Spark. A raw file must fit in task memory, but its decoded records, which may be far larger, need not.
"""

import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple
from xml.etree.ElementTree import ParseError
from xml.parsers.expat import ExpatError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tidysheets.model import MONTHLY
from tidysheets.sources.caches import Cache, Cells, OtherCellPolicy
from tidysheets.sources.compound import SIGNATURE
from tidysheets.sources.xls import read_xls_caches
from tidysheets.sources.xlsx import read_xlsx_caches

Decoder = Callable[[bytes], Iterable[Cache]]

# Approximate text size per output row and per Arrow batch, and the fixed overhead counted for each cell.
CHUNK_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
CELL_BYTES = 8

_STRING_LIST_TYPE = pa.list_(pa.string())
_DECODED_SCHEMA = pa.schema(
    {
        "file_format": pa.string(),
        "error": pa.string(),
        "caches": pa.list_(
            pa.struct({"headers": _STRING_LIST_TYPE, "record_count": pa.int64()})
        ),
        "cache_idx": pa.int32(),
        "first_row": pa.int64(),
        "records": pa.list_(_STRING_LIST_TYPE),
    }
)

# Exceptions that the standard library raises for corrupt archives, XML and binary records.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ParseError,
    ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _Chunk(NamedTuple):
    cache_idx: int
    headers: list[str]
    first_row: int
    records: list[Cells]
    size: int


def read_caches(
    content: bytes,
    other_cells: OtherCellPolicy = OtherCellPolicy.REFUSED,
    text_headers: Collection[str] = MONTHLY.text_headers,
) -> Iterator[Cache]:
    """Read the pivot caches of an `.xls` or `.xlsx` workbook, detecting the format from its content, not its name."""
    if _detect_file_format(content) == "xls":
        return read_xls_caches(content, other_cells, text_headers)
    return read_xlsx_caches(content, other_cells)


def decode_workbooks(
    workbooks: DataFrame, with_records: bool = True, decoder: Decoder = read_caches
) -> DataFrame:
    """Replace each workbook by a verdict row and by rows with chunks of its records. All keep its other columns.

    A workbook is readable only as a whole. If any part is damaged, however late, or if it has no cache, it gives just
    its verdict, with an `error`. Otherwise all its rows have the `file_format`, and in `caches` the `headers` and
    `record_count` of every cache. A chunk has the `records` of cache `cache_idx` from `first_row` on; in the verdict
    these are null. Without `with_records`, records are checked and counted, and only verdicts come back.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch = batch.drop_columns("content")
            buffered_rows = []
            buffered_bytes = 0
            for index, content in enumerate(batch["content"]):
                for row in iter_decoded_rows(content.as_py(), decoder, with_records):
                    buffered_rows.append(row | {"place": index})
                    buffered_bytes += row.get("size", 0)
                    if buffered_bytes >= BATCH_BYTES:
                        yield _attach_passthrough_columns(
                            passthrough_batch, buffered_rows
                        )
                        buffered_rows, buffered_bytes = [], 0
            yield _attach_passthrough_columns(passthrough_batch, buffered_rows)

    schema = StructType(
        [
            *workbooks.drop("content").schema.toNullable(),
            *from_arrow_schema(_DECODED_SCHEMA),
        ]
    )
    return repartition_if_small(workbooks).mapInArrow(decode_partition, schema)


def iter_decoded_rows(
    content: bytes | None, decoder: Decoder = read_caches, with_records: bool = True
) -> Iterator[dict]:
    """Yield a workbook's status row, followed by its record chunks.

    The status requires a full pass over the records, and none are emitted until the whole file is known to be valid.
    Records are buffered during that pass if they fit in `BATCH_BYTES`; larger workbooks are parsed a second time.
    """
    cache_summaries, buffered_chunks, total_bytes = {}, [], 0
    try:
        for chunk in _iter_chunks(decoder(content) if content else ()):
            cache_summaries[chunk.cache_idx] = (
                chunk.headers,
                chunk.first_row + len(chunk.records),
            )
            total_bytes += chunk.size
            buffered_chunks = (
                [*buffered_chunks, chunk]
                if with_records and total_bytes <= BATCH_BYTES
                else []
            )
    except _CORRUPT_FILE_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    if not cache_summaries:
        yield {"error": "no pivot cache" if content else "no content"}
        return
    status_row = {
        "file_format": _detect_file_format(content),
        "caches": list(cache_summaries.values()),
    }
    yield status_row
    if with_records:
        yield from (
            status_row | chunk._asdict()
            for chunk in buffered_chunks or _iter_chunks(decoder(content))
        )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has at most one partition per core. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, "workbook_id")
    )


def _detect_file_format(content: bytes) -> str:
    return "xls" if content.startswith(SIGNATURE) else "xlsx"


def _iter_chunks(caches: Iterable[Cache]) -> Iterator[_Chunk]:
    """Split each cache into chunks of about `CHUNK_BYTES`. An empty cache still yields one chunk."""
    for cache_idx, (headers, records) in enumerate(caches):
        first_row, chunk_records, chunk_bytes = 0, [], 0
        for record in records:
            if chunk_bytes >= CHUNK_BYTES:
                yield _Chunk(cache_idx, headers, first_row, chunk_records, chunk_bytes)
                first_row = first_row + len(chunk_records)
                chunk_records = []
                chunk_bytes = 0
            chunk_records.append(record)
            chunk_bytes += CELL_BYTES * (len(record) + 1) + sum(
                map(len, filter(None, record))
            )
        yield _Chunk(cache_idx, headers, first_row, chunk_records, chunk_bytes)


def _attach_passthrough_columns(
    kept: pa.RecordBatch, rows: list[dict]
) -> pa.RecordBatch:
    """Build a batch of decoded rows, prepending to each the passthrough columns at index `place` in `kept`."""
    passthrough_batch = kept.take(pa.array([row["place"] for row in rows], pa.int64()))
    decoded_batch = pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)
    return pa.record_batch(
        passthrough_batch.columns + decoded_batch.columns,
        passthrough_batch.schema.names + _DECODED_SCHEMA.names,
    )
