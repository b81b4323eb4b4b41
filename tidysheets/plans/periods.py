"""Load sheets of any declared layout, such as quarterly or weekly, into tables with one row per period."""

from pyspark.sql import DataFrame

from tidysheets.functions.measures import cyclic_shift
from tidysheets.functions.periods import month_start
from tidysheets.functions.text import array_of
from tidysheets.model import MARKET_KEY, Dataset, Layout
from tidysheets.operators.caches import cache_rows_with_ordinal, unreadable_workbooks
from tidysheets.operators.combining import rebalance_by_year
from tidysheets.operators.layers import key_column_exprs, unpivot_periods
from tidysheets.operators.repair import sheet_rows_with_ordinal, unrotate_measures
from tidysheets.plans.extract import decode_downloads
from tidysheets.session import for_each_dataset
from tidysheets.sources.lake import YEAR_PARTITION_COLUMNS, Lake
from tidysheets.sources.table import Table


def to_periods(ordinal_df: DataFrame, layout: Layout) -> DataFrame:
    """Repair rows using their `ordinal` and unpivot them to one row per 1-based `period`, including empty periods.

    The output has the repaired `volume` and `total`, the original cell at that position (`delivered`) and the
    row's `shift`. Rows are clustered by year before the unpivot, while still in wide format.
    """
    wide_df = unrotate_measures(
        ordinal_df.selectExpr("*", f"{array_of(layout.periods)} AS _cells"),
        layout=layout,
    ).selectExpr(
        "workbook_id",
        "row_idx",
        f"{cyclic_shift('ordinal', len(layout.measures))} AS shift",
        *key_column_exprs(layout),
        f"{layout.total} AS total",
        "_cells",
        *layout.periods,
    )
    id_columns = [name for name in wide_df.columns if name not in layout.periods]
    first_month_expr = f"get(CAST({array_of(map(str, layout.first_months))} AS ARRAY<INT>), period - 1)"
    return unpivot_periods(
        rebalance_by_year(wide_df), id_columns, layout.periods
    ).selectExpr(
        "workbook_id",
        "row_idx",
        "period",
        "shift",
        *MARKET_KEY,
        "year",
        f"{month_start('year', first_month_expr)} AS period_start",
        "_cells[period - 1] AS delivered",
        "volume",
        "total",
    )


def periods_table(lake: Lake, dataset: Dataset) -> Table:
    return lake.table("periods", dataset.name, YEAR_PARTITION_COLUMNS)


def load_periods(
    source_df: DataFrame, lake: Lake, layout: Layout, all_cell_kinds: bool = False
) -> None:
    """Overwrite both period tables from workbooks, or from sheet rows that have the layout's columns.

    Assumes the rotation applies to the layout's own measures and continues from the oil sheet into the diesel sheet.
    """
    decoded_df = (
        decode_downloads(source_df, all_cell_kinds, layout)
        if "content" in source_df.columns
        else None
    )

    def load_dataset(dataset: Dataset) -> None:
        if decoded_df is None:
            ordinal_df = sheet_rows_with_ordinal(source_df, dataset, layout=layout)
        else:
            ordinal_df = cache_rows_with_ordinal(decoded_df, dataset, layout=layout)
        periods_table(lake, dataset).replace(to_periods(ordinal_df, layout))

    if decoded_df is not None:
        lake.table("rejected", "unreadable_period_workbooks").replace(
            unreadable_workbooks(decoded_df)
        )
    for_each_dataset(lake.spark, load_dataset)
