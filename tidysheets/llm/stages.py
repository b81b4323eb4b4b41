"""Run pipeline stages with checkpointing, so that an interrupted run can resume even after a driver failure.

    <out>/<stage>-<attempt>/      Parquet output of one stage attempt
    <out>/<stage>-<version>.json  completion marker, written last: the successful attempt, its schema and row count

The version is a hash of the input file metadata and the stage names so far, so changing the input invalidates the
checkpoints. It does not cover code or configuration: after changing either, rename the stage or use a new output
directory. Old output is never deleted.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidysheets.llm.frames import read_table, persist_table
from tidysheets.sources.files import qualify_path, read_text, write_text

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """The output of one stage, stored at `path`. `reused` is true if it came from an earlier run's checkpoint."""

    name: str
    path: str
    rows: DataFrame
    n_rows: int
    reused: bool


def resume_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> Iterator[StageResult]:
    """Run the stages on the `documents` table in `data_dir`, skipping those already completed under `output_dir`."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = qualify_path(spark, output_dir)
    version = _fingerprint_input_files(docs)
    for name, stage in stages:
        version = hashlib.sha256(f"{version}/{name}".encode()).hexdigest()[:16]
        marker_path = f"{output_dir}/{name}-{version}.json"
        marker = _read_completion_marker(spark, marker_path)
        reused = bool(marker)
        if not reused:
            attempt = f"{name}-{uuid.uuid4().hex}"
            output_df = persist_table(
                stage(spark, docs, data_dir), f"{output_dir}/{attempt}"
            )
            marker = {
                "attempt": attempt,
                "schema": output_df.schema.jsonValue(),
                "n_rows": output_df.count(),
            }
            write_text(spark, marker_path, json.dumps(marker))
        path = f"{output_dir}/{marker['attempt']}"
        docs = spark.read.schema(StructType.fromJson(marker["schema"])).parquet(path)
        yield StageResult(name, path, docs, marker["n_rows"], reused)


def _fingerprint_input_files(df: DataFrame) -> str:
    """Hash the path, size and modification time of each non-empty input file, without reading any data columns."""
    files = df.select(df.metadataColumn("_metadata").alias("file"))
    hashes = files.selectExpr(
        "xxhash64(file.file_path, file.file_size, file.file_modification_time) AS hash"
    )
    return str(hashes.distinct().selectExpr("bit_xor(hash)").first()[0])


def _read_completion_marker(spark: SparkSession, path: str) -> dict:
    """Return the parsed completion marker, or an empty dict if it is missing or was truncated by a crash."""
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return {}
