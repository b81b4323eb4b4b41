"""Dataset definitions, sheet layouts and column names shared by all layers."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """One of the two tables contained in a workbook."""

    name: str
    sheet: str
    cache_idx: int
    bronze_table: str


# Oil derivatives and diesel by type, with their table names, post-conversion sheet names and pivot cache indices.
OIL = Dataset(
    name="sales_oil_fuels", sheet="DPCache_m3", cache_idx=0, bronze_table="bronze_oil"
)
DIESEL = Dataset(
    name="sales_diesel", sheet="DPCache_m3_2", cache_idx=1, bronze_table="bronze_diesel"
)
DATASETS = (OIL, DIESEL)

# Portuguese month abbreviations, January to December, used as the month columns of a silver table.
MONTHS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

# Sheet and bronze columns: four identifiers, then twelve months and the reported total.
IDENTIFIERS = ("combustivel", "ano", "regiao", "estado")
MONTH_MEASURES = tuple(f"vol_{month}" for month in MONTHS)
MEASURES = (*MONTH_MEASURES, "vol_total")
SHEET_COLUMNS = (*IDENTIFIERS, *MEASURES)
NUMBER_COLUMNS = ("ano", *MEASURES)

# Workbook headers for the columns above.
IDENTIFIER_HEADERS = ("COMBUSTÍVEL", "ANO", "REGIÃO", "ESTADO")
MEASURE_HEADERS = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
    "TOTAL",
)
HEADERS = (*IDENTIFIER_HEADERS, *MEASURE_HEADERS)


@dataclass(frozen=True)
class Layout:
    """Sheet schema: identifier columns, then any number of period columns for one year, then their total.

    `label`, `year` and `state` name the identifier column used for each role. `headers` lists the workbook headers of
    all columns, if they differ from the column names. `first_months` gives the start month of each period. By default
    the periods divide the year evenly, and are undated if their count does not divide twelve.
    """

    identifiers: Sequence[str]
    periods: Sequence[str]
    total: str
    label: str = "combustivel"
    year: str = "ano"
    state: str = "estado"
    headers: Sequence[str] = ()
    first_months: Sequence[int] = ()

    def __post_init__(self):
        if not self.periods or len({name.lower() for name in self.columns}) < len(
            self.columns
        ):
            raise ValueError(
                "A layout needs at least one period, and columns with different names"
            )
        if not all(name.isascii() and name.isidentifier() for name in self.columns):
            raise ValueError(
                "Column names must be plain words; give the sheet's own as headers"
            )
        if not {self.label, self.year, self.state} <= set(self.identifiers):
            raise ValueError("label, year and state must be among the identifiers")
        if len(self.headers) not in (0, len(self.columns)) or len(
            self.first_months
        ) not in (0, len(self.periods)):
            raise ValueError(
                "There must be one header for each column, and one first month for each period"
            )
        default_first_months = (
            range(1, 13, 12 // len(self.periods)) if 12 % len(self.periods) == 0 else ()
        )
        object.__setattr__(self, "headers", tuple(self.headers or self.columns))
        object.__setattr__(
            self, "first_months", tuple(self.first_months or default_first_months)
        )

    @property
    def measures(self) -> tuple[str, ...]:
        """The period and total columns, whose values are rotated by the workbook conversion."""
        return (*self.periods, self.total)

    @property
    def numbers(self) -> tuple[str, ...]:
        return (self.year, *self.measures)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.identifiers, *self.measures)

    @property
    def text_headers(self) -> frozenset[str]:
        return frozenset(
            header
            for name, header in zip(self.columns, self.headers)
            if name not in self.numbers
        )


MONTHLY = Layout(IDENTIFIERS, MONTH_MEASURES, "vol_total", headers=HEADERS)

SILVER_COLUMNS = (*MONTHS, "total", "product", "unit", "year", "uf", "regiao")
GOLD_COLUMNS = ("product", "unit", "uf", "volume", "year_month", "created_at", "year")

# Lineage columns of stored silver and gold tables, with their SQL types. Each is null when unknown.
LINEAGE = {
    "source_id": "BIGINT",
    "workbook_id": "BIGINT",
    "file_format": "STRING",
    "row_idx": "BIGINT",
    "revision_id": "BIGINT",
    "published_at": "TIMESTAMP_NTZ",
}

# A market is one product in one state, a series is one source's sales in a market, and a record is one year of a series.
MARKET_KEY = ("product", "unit", "uf")
SERIES_KEY = ("source_id", *MARKET_KEY)
RECORD_KEY = (*SERIES_KEY, "year")

# Columns that locate a row in the source workbooks.
POSITION_COLUMNS = ("workbook_id", "dataset", "row_idx")

# The expected volume unit, and the oil product that aggregates all diesel types.
CUBIC_METRES = "m3"
DIESEL_AGGREGATE = "DIESEL AGREGADO"
