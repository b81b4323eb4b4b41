import pytest
from pyspark.errors import PySparkException

from tests.compare import to_tuples
from tests.llm.corpus import documents
from tidysheets.llm.stages import resume_stages

EVEN_IDS_STAGE = (
    "even",
    lambda spark, docs_df, data_dir: docs_df.filter("doc_id % 2 = 0"),
)
UPPERCASE_STAGE = (
    "shout",
    lambda spark, docs_df, data_dir: docs_df.selectExpr(
        "doc_id", "upper(text) AS text"
    ),
)
FAILING_UPPERCASE_STAGE = (
    "shout",
    lambda spark, docs_df, data_dir: docs_df.selectExpr(
        "doc_id", "raise_error(text) || '' AS text"
    ),
)


@pytest.fixture
def deliver(spark, tmp_path):
    def append_documents(*doc_ids: int) -> None:
        docs_df = documents(spark, [(doc_id, "a") for doc_id in doc_ids])
        docs_df.write.mode("append").parquet(str(tmp_path / "documents.parquet"))

    return append_documents


@pytest.fixture
def run(spark, tmp_path):
    return lambda *stages: list(
        resume_stages(spark, stages, str(tmp_path), str(tmp_path / "out"))
    )


def test_rerun_resumes_from_failed_stage(deliver, run):
    deliver(1, 2, 4)
    with pytest.raises(PySparkException):
        run(EVEN_IDS_STAGE, FAILING_UPPERCASE_STAGE)
    results = run(EVEN_IDS_STAGE, UPPERCASE_STAGE)
    assert [(stage.n_rows, stage.reused) for stage in results] == [
        (2, True),
        (2, False),
    ]
    assert sorted(to_tuples(results[-1].rows)) == [(2, "A"), (4, "A")]
    assert [
        (stage.path, stage.reused) for stage in run(EVEN_IDS_STAGE, UPPERCASE_STAGE)
    ] == [(stage.path, True) for stage in results]


def test_changed_input_or_upstream_stages_invalidate_checkpoints(deliver, run):
    deliver()
    assert [stage.n_rows for stage in run(EVEN_IDS_STAGE, UPPERCASE_STAGE)] == [0, 0]
    deliver(1, 2)
    assert [
        (stage.n_rows, stage.reused) for stage in run(EVEN_IDS_STAGE, UPPERCASE_STAGE)
    ] == [(1, False), (1, False)]
    deliver(4)
    assert [
        (stage.n_rows, stage.reused) for stage in run(EVEN_IDS_STAGE, UPPERCASE_STAGE)
    ] == [(2, False), (2, False)]
    assert [(stage.n_rows, stage.reused) for stage in run(UPPERCASE_STAGE)] == [
        (3, False)
    ]
