"""Synthetic input tables with a high proportion of edge cases.

Keys have low cardinality to force duplicates and collisions. Volumes are multiples of 1/8, so floating-point sums and
ties are exact. Text values are deliberately corrupted.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    make_bronze_row,
    make_cache_parts,
    shift_measures,
    records,
    make_revision,
    make_sheet_row,
    make_workbook,
    write_inputs,
    xlsx,
    zip_parts,
)
from tidysheets.model import DIESEL, HEADERS, MEASURES, OIL

PRODUCT_LABELS = ["DIESEL AGREGADO (m3)", "GÁS (m3)", "ÓLEO (TIPO B) (m3)"]
EDGE_CASE_LABELS = [
    None,
    "",
    "G",
    "GA",
    " (m3)",
    "gás  (m3)",
    "GA\u0301S (m3)",
    "GÁZ (m3)",
    "GAZO (m3)",
    "GÁS 🛢 (m3)",
    "GÁS (kg/l)",
]
STATES = ["ARUVÉ", "D'ALVORA"]
EDGE_CASE_STATES = [None, "", "aruve ", "AV", "DA", "NENHUM"]
YEARS = [2020.0, 2021.0, 2022.0, 2023.0, 2024.0, 2025.0]
EDGE_CASE_YEARS = [
    None,
    0.5,
    -2020.7,
    20.0,
    999.9,
    1000.0,
    1500.0,
    2024.7,
    9999.0,
    20240.0,
    2147483647.5,
    2.024e10,
]
EDGE_CASE_VOLUMES = [None, None, None, 0.0, -0.0, -2.5, 20_000.0]
EDGE_CASE_CELLS = [
    "",
    " ",
    "-",
    "1,5",
    "1,000,5",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "1d",
    "\t2",
    "٣",
    " 2.5 ",
    ".5",
    "5.",
    "+2E1",
]


def write_awkward_inputs(folder: Path) -> str:
    rng = random.Random(7)

    def pick(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.2 else typical_values)

    def random_volumes() -> list:
        draw = rng.random()
        if draw < 0.15:
            return rng.choice(
                [
                    [None] * 12,
                    [0.0] * 12,
                    [4.0] * 12,
                    [None] * 11 + [2.0],
                    [1.0, -1.0] * 6,
                ]
            )
        edge_case_rate = 0.0 if draw < 0.6 else 0.35
        return [
            (
                rng.choice(EDGE_CASE_VOLUMES)
                if rng.random() < edge_case_rate
                else rng.randint(80, 240) / 8
            )
            for _ in range(12)
        ]

    def random_row() -> dict:
        bronze_row = make_bronze_row(
            random_volumes(),
            source_id=rng.choice([1, 1, 2, 3, -4, 5, 6]),
            combustivel=pick(PRODUCT_LABELS, EDGE_CASE_LABELS),
            ano=pick(YEARS, EDGE_CASE_YEARS),
            regiao=rng.choice(["SUL", "sul ", "NORTE", None]),
            estado=pick(STATES, EDGE_CASE_STATES),
        )
        offset = pick([0.0], [None, 0.001, 0.0010004, 0.0010006, -0.002, 0.0625, 64.0])
        return bronze_row | {
            "vol_total": None if offset is None else bronze_row["vol_total"] + offset
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return rng.sample(all_rows, len(all_rows))

    def random_timestamp() -> datetime:
        return datetime(2025, 7, 31, 23) + timedelta(
            days=rng.choice([0, 0, 1, 40, 160]), minutes=rng.choice([0, 20, 40, 60])
        )

    revisions = []
    for revision_id in rng.sample(range(1000), 400):
        published_at = random_timestamp()
        delay = timedelta(hours=rng.choice([0, 1, 48, 49, 900]))
        revisions.append(
            make_revision(
                revision_id, published_at=published_at, received_at=published_at + delay
            )
            | random_row()
        )

    sheet_rows = []
    for workbook_id in range(1, 25):
        metadata = {
            "workbook_id": workbook_id,
            "source_id": workbook_id % 5,
            "published_at": random_timestamp(),
        }
        ordinal = 0
        for sheet_name in (OIL.sheet, DIESEL.sheet, "Plan1"):
            ordinal = pick([ordinal], [0, 5, None])
            for row_idx in pick(
                [range(13), range(7), range(20)], [[], [], [3, 64, 65, 2**40]]
            ):
                base_row = random_row()
                cells = (
                    [base_row[measure] for measure in MEASURES]
                    if workbook_id % 4
                    else [*[1.0] * 12, 12.0]
                )
                if workbook_id % 3 == 0:
                    cells = [pick([cell], EDGE_CASE_CELLS) for cell in cells]
                identifiers = {
                    key: base_row[key] for key in ("combustivel", "regiao", "estado")
                }
                identifiers["ano"] = pick(
                    [None if base_row["ano"] is None else str(base_row["ano"])],
                    ["2020*", " 2021 ", "2e3"],
                )
                overrides = pick(
                    [{}],
                    [{}, {}, {"source_id": 0}, {"published_at": random_timestamp()}],
                )
                cells = cells if ordinal is None else shift_measures(cells, ordinal)
                sheet_rows.append(
                    make_sheet_row(
                        row_idx,
                        cells,
                        sheet_name,
                        received_at=random_timestamp(),
                        **identifiers,
                        **metadata | overrides,
                    )
                )
                ordinal = None if ordinal is None else ordinal + 1

    swapped_headers = [HEADERS[1], HEADERS[0], *HEADERS[2:16], "Total", "OBS"]
    contents = [
        xlsx(records(15), records(3, 15), records(2)),
        xlsx(records(15), records(3, 15), records(2)),
        xlsx([], records(2, year=20)),
        xlsx([[None] * 17, ["", *EDGE_CASE_CELLS]]),
        zip_parts(
            make_cache_parts(10, records(1, 2))
            | make_cache_parts(
                9, [[*record, "<&>"] for record in records(2)], swapped_headers
            )
        ),
        xlsx(records(40))[:-30],
        zip_parts({"xl/workbook.xml": "<workbook/>"}),
        b"<html>Not found</html>",
        b"",
        b"",
        None,
        None,
    ]
    return write_inputs(
        folder,
        workbooks=[
            make_workbook(workbook_id, content, received_at=random_timestamp())
            for workbook_id, content in enumerate(contents)
        ],
        sheet_rows=add_duplicates(sheet_rows),
        bronze_oil=add_duplicates([random_row() for _ in range(500)]),
        bronze_diesel=add_duplicates([random_row() for _ in range(250)]),
        oil_revisions=add_duplicates(revisions),
        reviewed_rows=[
            random_row() | {"review_id": n, "faulty": rng.choice([True, False, None])}
            for n in range(80)
        ],
        states=[
            {"estado": "ARUVÉ", "sigla": "AV", "regiao": "SUL", "population": 1000},
            {"estado": "D'ALVORA", "sigla": "DA", "regiao": "NORTE", "population": 0},
            {"estado": "DA", "sigla": "XX", "regiao": "SUL", "population": 500},
        ],
        fuels=[
            *({"product": label[:-5], "dataset": OIL.name} for label in PRODUCT_LABELS),
            {"product": "GAZE", "dataset": DIESEL.name},
            {"product": "GASE", "dataset": DIESEL.name},
        ],
    )
