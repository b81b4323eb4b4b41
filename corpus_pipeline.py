"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is written to Parquet and read back as the next stage's
input, so losing an executor recomputes at most part of one stage. All stages but the last preserve their input columns,
including extra columns of any name. Texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS OUT

checkpoints each stage's output under OUT. Rerunning after a failure resumes from the first incomplete stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysheets.llm.frames import read_table, persist_table
from tidysheets.llm.language import fit_language_model, filter_by_language_score
from tidysheets.llm.lines import strip_repeated_lines
from tidysheets.llm.packing import pack_documents
from tidysheets.llm.quality import drop_low_quality
from tidysheets.llm.simhash import drop_near_duplicates
from tidysheets.llm.stages import resume_stages
from tidysheets.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or do not resemble any language in the corpus.

    Null and empty texts count as too short. A null ID or language does not cause a row to be dropped, and duplicate
    rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 for every language in the corpus.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` are excluded from training but still
    scored; if no row has a language, all texts containing a letter are kept. `lang` is never modified, and duplicate
    rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs), min_score=0.5)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that has it, and recompute `n_chars`.

    All rows are kept, even if their text ends up empty. Null texts become empty strings, rows with the same ID count as
    one document, and a row with a null ID is never chosen as the first document.
    """
    deduped_df = strip_repeated_lines(docs, min_documents=2, min_length=10)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash fingerprints connected by a Hamming distance of at most 4.

    Null and blank texts form a single cluster, and duplicate rows are reduced to one. Null IDs sort last within a
    cluster, and ties on ID are broken by the smallest text hash.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each segment with its token IDs and their CRC32 checksum.

    Every row is packed, including duplicates and rows with a null ID. A null or empty text yields only the end token.
    """
    return pack_documents(docs, end_id=1).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = persist_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, printing each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out", help="a folder for the results, which every executor can reach"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for stage in resume_stages(spark, STAGES, args.corpus, args.out):
        print(
            stage.name,
            stage.n_rows,
            "reused" if stage.reused else "computed",
            stage.path,
            sep="\t",
            flush=True,
        )


if __name__ == "__main__":
    main()
