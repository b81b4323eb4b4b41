"""Extract statuses, pivot cache records and repaired rows from decoded workbooks, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidysheets.functions.text import array_of, quote
from tidysheets.model import MONTHLY, OIL, Dataset, Layout
from tidysheets.operators.repair import ORDINAL, parse_numeric_cells, unrotate_measures

_HEADERS = "get(caches, cache_idx).headers"


def get_workbook_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per workbook: `workbook_id`, `file_name`, `file_stamp` if known, and `file_format` or `error`."""
    stamp_expr = (
        "file_stamp"
        if "file_stamp" in decoded.columns
        else "CAST(NULL AS BIGINT) AS file_stamp"
    )
    return decoded.filter("cache_idx IS NULL").selectExpr(
        "workbook_id", "file_name", stamp_expr, "file_format", "error"
    )


def unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return `workbook_id`, `file_name` and `error` for the workbooks that failed to decode."""
    return decoded.filter("error IS NOT NULL").select(
        "workbook_id", "file_name", "error"
    )


def _explode_records(chunks: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    records = chunks.selectExpr(
        *keep_columns, "first_row", "posexplode(records) AS (place, cells)"
    )
    return records.selectExpr(*keep_columns, "first_row + place AS row_idx", "cells")


def extract_cache_records(decoded: DataFrame) -> DataFrame:
    """Return the raw records of every cache as `workbook_id`, `cache_idx`, `row_idx`, `headers` and `cells`."""
    records = _explode_records(
        decoded.selectExpr("*", f"{_HEADERS} AS headers"),
        ["workbook_id", "cache_idx", "headers"],
    )
    return records.select("workbook_id", "cache_idx", "row_idx", "headers", "cells")


def _extract_layout_columns(
    chunks: DataFrame, keep_columns: Sequence[str], layout: Layout = MONTHLY
) -> DataFrame:
    """Explode each chunk into records with `keep_columns`, `row_idx` and the layout's columns as strings.

    Fields are resolved by exact header match, once per chunk. A missing field is null in every record.
    """
    field_indices = array_of(
        f"CAST(array_position({_HEADERS}, {quote(header)}) AS INT) - 1"
        for header in layout.headers
    )
    return _explode_records(
        chunks.selectExpr("*", f"{field_indices} AS places"), [*keep_columns, "places"]
    ).selectExpr(
        *keep_columns,
        "row_idx",
        *(
            f"get(cells, places[{i}]) AS {column}"
            for i, column in enumerate(layout.columns)
        ),
    )


def to_sheet_rows(decoded: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return every cache as unrepaired sheet rows, with the sheet name a spreadsheet program assigns on conversion."""
    sheet_name = f"concat({quote(OIL.sheet)}, if(cache_idx = 0, '', concat('_', cache_idx + 1))) AS sheet_name"
    return _extract_layout_columns(
        decoded.selectExpr("*", sheet_name), [*keep_columns, "sheet_name"]
    )


def cache_rows_with_ordinal(
    decoded: DataFrame,
    dataset: Dataset,
    keep_columns: Sequence[str] = (),
    layout: Layout = MONTHLY,
) -> DataFrame:
    """Return a dataset's records as the layout's columns with numeric cells parsed, plus position and `ordinal`."""
    chunks = decoded.filter(f"cache_idx = {dataset.cache_idx}").selectExpr(
        "*",
        f"{quote(dataset.name)} AS dataset",
        f"get(caches, {OIL.cache_idx}).record_count AS oil_rows",
    )
    df = parse_numeric_cells(
        _extract_layout_columns(
            chunks, [*keep_columns, "workbook_id", "dataset", "oil_rows"], layout
        ),
        layout,
    )
    return df.selectExpr("*", f"{ORDINAL} AS ordinal").drop("oil_rows")


def repair_cache(
    decoded: DataFrame,
    dataset: Dataset,
    repair: bool = True,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return a dataset's records as bronze rows. Disable `repair` for workbooks whose measures are not rotated."""
    df = cache_rows_with_ordinal(decoded, dataset, keep_columns)
    return (unrotate_measures(df) if repair else df).drop("ordinal")
