import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tidysheets.llm.frames import persist_table


def run_all_stages(spark, docs_df) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(persist_table(stage(spark, results[-1], "")))
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    return results[1:]


def test_each_stage_removes_its_target_defect_and_clean_documents_are_packed(spark):
    clean_rows = [
        (seed, generate_text(seed, lang=lang), lang)
        for seed, lang in enumerate(["en", "fr"] * 25)
    ]
    # One synthetic defect per stage: junk, text with no letters, a shared footer, and a duplicate with different line breaks.
    footer = "\nall rights reserved by the authors"
    dirty_rows = [
        (100, generate_text(100).replace(" ", "### "), "en"),
        (101, " ".join(map(str, range(12))), "en"),
        (102, generate_text(102) + footer, "en"),
        (103, generate_text(103) + footer, "en"),
        (104, generate_text(0).replace("\n", " "), "en"),
    ]
    *filtered_dfs, pieces_df = run_all_stages(
        spark, documents(spark, clean_rows + dirty_rows, clashing=True)
    )
    ids_by_stage = [
        {doc_id for (doc_id,) in to_tuples(result_df.select("doc_id"))}
        for result_df in [*filtered_dfs, pieces_df]
    ]
    assert [ids - set(range(50)) for ids in ids_by_stage] == [
        {101, 102, 103, 104},
        *[{102, 103, 104}] * 2,
        *[{102, 103}] * 2,
    ]
    assert ids_by_stage[-1] >= set(range(50))
    assert to_tuples(
        filtered_dfs[2].filter("doc_id = 103").select("text", "n_chars")
    ) == [(generate_text(103), len(generate_text(103)))]


def test_each_stage_returns_expected_output_for_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    shared_line = "a line that is shared"
    text = generate_text(2).replace("\n", " ")
    duplicate_row = (4, f"{generate_text(3)}\n{shared_line}")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34"),
        duplicate_row,
        duplicate_row,
        (5, long_text),
        (6, f"{text}\n{shared_line}"),
        (None, shared_line),
    ]
    input_df = documents(spark, rows, clashing=True)
    stages = dict(corpus_pipeline.STAGES)
    expected = {
        "quality_rules": rows[3:7],
        "language_id": rows[3:],
        "line_dedup": [(1, ""), *rows[1:6], (6, text), (None, "")],
        "simhash_near_dedup": [rows[0], rows[2], *rows[4:]],
    }
    for name, expected_rows in expected.items():
        result_df = stages[name](spark, input_df, "")
        assert result_df.dtypes == input_df.dtypes
        assert_same_rows(result_df.select("doc_id", "text"), expected_rows)
    first_pieces_df = (
        stages["packing"](spark, input_df, "")
        .filter("start = 0")
        .selectExpr("doc_id", "doc_tokens = 1")
    )
    assert_same_rows(first_pieces_df, [(doc_id, not text) for doc_id, text in rows])


def test_no_stage_fails_on_edge_case_texts(spark):
    input_df = documents(spark, make_edge_case_rows(), clashing=True)
    for _, stage in corpus_pipeline.STAGES:
        assert len(stage(spark, input_df, "").collect()) > 0


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_corpus_produces_no_pieces(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
