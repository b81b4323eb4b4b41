import random
from collections import defaultdict
from importlib.resources import files

import duckdb

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents
from tidysheets.llm.lines import drop_repeated_lines, strip_repeated_lines
from tidysheets.llm.queries import line_dedup_report

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_report(data_dir: str):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        statement = (
            files("tidysheets.llm")
            .joinpath("sql/line_dedup_report.sql")
            .read_text(encoding="utf-8")
        )
        return connection.sql(statement).to_arrow_table()


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    report_df = line_dedup_report(spark, sample_dir)
    assert_same_rows(report_df, reference_report(sample_dir))
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_duplicated_edge_case_texts_match_reference_sql(spark, tmp_path):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "\n".join(f"line number {number}" for number in range(50_000)),
            ]
            * 2
        )
    )
    documents(spark, rows).toPandas().to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(
        line_dedup_report(spark, str(tmp_path)), reference_report(str(tmp_path))
    )


def test_line_dedup_matches_python_reference_on_random_documents(spark):
    rng = random.Random(8)
    doc_ids_by_line = defaultdict(set)

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\r"))

    def random_line() -> str:
        return (
            rng.choice(["", " "])
            + rng.choice(["Line no", "line no", "Éine no"])
            + f" {rng.randrange(200)}\r"
        )

    lines_by_doc = {
        doc_id: [random_line() for _ in range(rng.randint(1, 9))]
        for doc_id in rng.sample(range(-50, 500), 80)
    }
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    expected = []
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or doc_id == min(doc_ids_by_line[normalize(line)])
        ]
        expected.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    input_df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    assert_same_rows(drop_repeated_lines(input_df).select(RESULT_COLUMNS), expected)


def test_duplicate_line_is_kept_only_in_lowest_doc_id(spark):
    rows = [
        (3, "own line of three\n \tALL RIGHTS RESERVED\r\nshort\n\nÉCOLE NORMALE"),
        (1, "All rights reserved\nshort\nall rights reserved"),
        (2, "all rights reserved"),
        (2, "all rights reserved"),
        (4, "école normale\nown line of four"),
        (4, "own line of four"),
        (None, "all rights reserved\nown line of three"),
        (5, None),
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows, clashing=True)).select(
            RESULT_COLUMNS
        ),
        [
            (3, "own line of three\nshort\n\nÉCOLE NORMALE", 5, 1),
            (1, rows[1][1], 3, 0),
            *[(2, "", 1, 1)] * 2,
            (4, rows[4][1], 2, 0),
            (4, rows[5][1], 1, 0),
            (None, "own line of three", 2, 1),
            (5, "", 1, 0),
        ],
    )


def test_drops_all_occurrences_at_min_documents_without_keep_first(spark):
    rows = [
        (1, "in all three\nin only two"),
        (2, "in only two\nin all three"),
        (3, "in all three"),
    ]
    cleaned_df = drop_repeated_lines(
        documents(spark, rows), min_documents=3, keep_first=False
    )
    assert_same_rows(
        cleaned_df.select(RESULT_COLUMNS),
        [(1, "in only two", 2, 1), (2, "in only two", 2, 1), (3, "", 1, 1)],
    )


def test_strip_repeated_lines_preserves_schema_on_empty_input(spark):
    input_df = documents(spark, [], clashing=True).selectExpr("*", "'mine' AS n_lines")
    cleaned_df = strip_repeated_lines(input_df)
    assert (cleaned_df.dtypes, cleaned_df.collect()) == (input_df.dtypes, [])
