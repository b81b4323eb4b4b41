"""Reverse the rotation of the measure columns.

Workbook conversion rotates each row's 13 measures by one position more than the previous row's. The offset
carries over from the oil sheet to the diesel sheet, so the row with ordinal `n` must be rotated left by
`n mod 13 + 1` positions. The repair is not idempotent: apply it once, and count the oil rows before
filtering. Sheets with a different `Layout` are rotated the same way over their own measures.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidysheets.functions.cells import parse_number
from tidysheets.functions.measures import cyclic_shift, rotate_left
from tidysheets.functions.text import array_of, comma_join, quote
from tidysheets.model import DATASETS, DIESEL, MONTHLY, OIL, Dataset, Layout
from tidysheets.operators.combining import aggregate, join_lookup, union_all

IS_DIESEL = f"dataset = {quote(DIESEL.name)}"
ORDINAL = f"row_idx + if({IS_DIESEL}, coalesce(oil_rows, 0), 0)"


def select_sheets(
    sheet_rows_df: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    keep: Sequence[str] = (),
    layout: Layout = MONTHLY,
) -> DataFrame:
    """Select the position, text cells and `keep` columns of the rows in `datasets`, without deduplicating."""
    when_clauses = " ".join(
        f"WHEN {quote(dataset.sheet)} THEN {quote(dataset.name)}"
        for dataset in datasets
    )
    filtered_df = sheet_rows_df.filter(
        f"sheet_name IN ({comma_join(quote(dataset.sheet) for dataset in datasets)})"
    )
    position_exprs = (
        "workbook_id",
        f"CASE sheet_name {when_clauses} END AS dataset",
        "row_idx",
    )
    return filtered_df.selectExpr(*position_exprs, *layout.columns, *keep)


def parse_numeric_cells(df: DataFrame, layout: Layout = MONTHLY) -> DataFrame:
    """Parse the year and measure columns as numbers; non-numeric values become null."""
    return df.selectExpr(
        *(
            f"{parse_number(name)} AS {name}" if name in layout.numbers else name
            for name in df.columns
        )
    )


def deduplicate_sheet_rows(
    sheet_rows_df: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    layout: Layout = MONTHLY,
) -> DataFrame:
    """Return the parsed, deduplicated rows of `datasets`. Measures are still rotated."""
    return parse_numeric_cells(
        select_sheets(sheet_rows_df, datasets, layout=layout), layout
    ).distinct()


def summarize_workbooks(
    sheet_rows_df: DataFrame, describe: Sequence[str] = ("source_id", "published_at")
) -> DataFrame:
    """Return the maximum of each `describe` column and the distinct count `oil_rows` for each workbook.

    Row positions are counted with a bitmap of 64-bit words. This is exact, ignores duplicates and allows partial
    aggregation, so only a small fraction of the rows is shuffled regardless of workbook size.
    """
    bits_df = sheet_rows_df.selectExpr(
        "workbook_id",
        *describe,
        "row_idx DIV 64 AS word",
        f"if(sheet_name = {quote(OIL.sheet)}, shiftleft(1L, CAST(row_idx % 64 AS INT)), 0L) AS bits",
    )
    max_exprs = [f"max({name}) AS {name}" for name in describe]
    bitmap_df = aggregate(
        bits_df, ["workbook_id", "word"], *max_exprs, "bit_or(bits) AS bits"
    )
    return aggregate(
        bitmap_df, ["workbook_id"], *max_exprs, "sum(bit_count(bits)) AS oil_rows"
    )


def count_oil_rows(sheet_rows_df: DataFrame) -> DataFrame:
    """Return `workbook_id` and `oil_rows` for each workbook that has oil rows."""
    return summarize_workbooks(
        sheet_rows_df.filter(f"sheet_name = {quote(OIL.sheet)}"), describe=()
    )


def with_ordinal(df: DataFrame, oil_counts_df: DataFrame) -> DataFrame:
    """Add `ordinal`: the row's position in its workbook, with diesel rows numbered after oil rows."""
    joined_df = join_lookup(df, oil_counts_df, ["workbook_id"], "left")
    return joined_df.selectExpr(*df.columns, f"{ORDINAL} AS ordinal")


def map_measures(
    df: DataFrame, transform_fn: Callable[[str], str], layout: Layout = MONTHLY
) -> DataFrame:
    """Pack the measures into an array, apply `transform_fn` and unpack the result into the original columns."""
    measures = layout.measures
    packed_df = df.selectExpr("*", f"{transform_fn(array_of(measures))} AS _measures")
    return packed_df.selectExpr(
        *(
            f"_measures[{measures.index(name)}] AS {name}" if name in measures else name
            for name in df.columns
        )
    )


def rotate_measures(
    df: DataFrame, shift_expr: str, layout: Layout = MONTHLY
) -> DataFrame:
    """Rotate each row's measures left by `shift_expr` positions; a multiple of the measure count is a no-op."""
    return map_measures(
        df,
        lambda measures: rotate_left(measures, shift_expr, len(layout.measures)),
        layout,
    )


def unrotate_measures(
    df: DataFrame, ordinal_expr: str = "ordinal", layout: Layout = MONTHLY
) -> DataFrame:
    """Repair rows using their ordinal. Every row is rotated, regardless of its contents."""
    return rotate_measures(df, cyclic_shift(ordinal_expr, len(layout.measures)), layout)


def sheet_rows_with_ordinal(
    sheet_rows_df: DataFrame,
    dataset: Dataset,
    carry: bool = True,
    layout: Layout = MONTHLY,
) -> DataFrame:
    """Return one dataset's parsed, deduplicated rows with `ordinal` added. Measures are still rotated.

    If `carry` is false, numbering restarts at the top of the diesel sheet. Oil rows never need the row count join.
    """
    df = deduplicate_sheet_rows(sheet_rows_df, [dataset], layout)
    if carry and dataset == DIESEL:
        return with_ordinal(df, count_oil_rows(sheet_rows_df))
    return df.selectExpr("*", "row_idx AS ordinal")


def all_rows_with_ordinal(sheet_rows_df: DataFrame, carry: bool = True) -> DataFrame:
    """Return the result of `sheet_rows_with_ordinal` for both datasets."""
    if not carry:
        return deduplicate_sheet_rows(sheet_rows_df).selectExpr(
            "*", "row_idx AS ordinal"
        )
    return union_all(
        sheet_rows_with_ordinal(sheet_rows_df, dataset) for dataset in DATASETS
    )


def to_bronze(
    sheet_rows_df: DataFrame, dataset: Dataset, carry: bool = True
) -> DataFrame:
    """Return one dataset's repaired, deduplicated rows with their position and sheet columns."""
    return unrotate_measures(
        sheet_rows_with_ordinal(sheet_rows_df, dataset, carry)
    ).drop("ordinal")


def repair_workbooks(
    sheet_rows_df: DataFrame,
    workbooks_df: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    match_on: Sequence[str] = (),
) -> DataFrame:
    """Return the repaired rows of the selected workbooks, with each workbook's metadata columns.

    `workbooks_df` is a subset of the `summarize_workbooks` output, so one join both filters the rows and supplies
    the oil row count. To select parts of workbooks, pass additional join keys in `match_on`.
    """
    selected_df = join_lookup(
        select_sheets(sheet_rows_df, datasets, match_on),
        workbooks_df,
        ["workbook_id", *match_on],
    )
    return unrotate_measures(parse_numeric_cells(selected_df).distinct(), ORDINAL).drop(
        "oil_rows"
    )
