"""Store a tokenized corpus as shards that support reads, token counts and search without a separate index.

    <path>/shards/     one compressed Parquet file per shard: its wavelet matrix, document ids and document lengths
    <path>/manifest/   each write task's shards and their start offsets in the global token stream; written last

Parquet is only the container format. It lets Spark commit the files, so a failed or retried task leaves no partial
shard on any file system that Spark supports.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysheets.llm.frames import TEXT, releasing_shuffles
from tidysheets.llm.texts import lengths_to_offsets, pack_binary_array, rebatch
from tidysheets.llm.tokens import BroadcastEncoder
from tidysheets.llm.wavelet import WaveletMatrix
from tidysheets.operators.combining import aggregate

SHARD_TEXT_BYTES = 16 * 2**20
DOCUMENTS_PER_BATCH = 512

# Range queries spanning more shards than this fall back to a full scan, to avoid listing them all on the driver.
MAX_NAMED_SHARDS = 10_000

SHARD_SCHEMA = "start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes binary"
MANIFEST_SCHEMA = "part int, part_start bigint, shards array<struct<file_name string, start_in_part bigint, n_tokens bigint>>"


class Shard(NamedTuple):
    """A loaded shard. `start` is its offset in the global token stream; `offsets` are shard-local document offsets."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to a global `position`, a `doc_id` and an `offset` within that document."""
        doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        offsets = positions - self.offsets[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
        }


@dataclass(frozen=True)
class TokenShards:
    """Reader for the shards under `path`. Queries are distributed, with each task processing a few files."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its global `start` offset, `n_tokens`, and `ids` packed as little-endian uint32."""

        def read_documents(shard: Shard) -> Iterator[dict]:
            token_ids = shard.matrix.decode()
            for batch_start in range(0, len(shard.doc_ids), DOCUMENTS_PER_BATCH):
                offsets = shard.offsets[
                    batch_start : batch_start + DOCUMENTS_PER_BATCH + 1
                ]
                yield {
                    "doc_id": shard.doc_ids.slice(batch_start, DOCUMENTS_PER_BATCH),
                    "start": shard.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_binary_array(
                        token_ids[offsets[0] : offsets[-1]].astype("<u4"),
                        offsets - offsets[0],
                    ),
                }

        return _map_shards(
            self._files(),
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token_id`, `doc_id` and document `offset` for each `position` in `[start, stop)`."""

        def read_tokens(shard: Shard) -> Iterator[dict]:
            end = min(stop - shard.start, shard.matrix.size)
            for batch_start in range(max(start - shard.start, 0), end, 2**16):
                positions = np.arange(batch_start, min(batch_start + 2**16, end))
                yield shard.locate(positions) | {
                    "token_id": shard.matrix.access(positions)
                }

        in_range = f"part_start + start_in_part < {stop:d} AND part_start + start_in_part + n_tokens > {start:d}"
        entries = (
            self._manifest()
            .selectExpr("part_start", "inline(shards)")
            .filter(in_range)
            .take(MAX_NAMED_SHARDS + 1)
        )
        file_names = (
            [shard.file_name for shard in entries]
            if len(entries) <= MAX_NAMED_SHARDS
            else None
        )
        matching_files = self._files(file_names).filter(in_range)
        return _map_shards(
            matching_files,
            read_tokens,
            "position bigint, doc_id bigint, offset bigint, token_id bigint",
        )

    def counts(self, token_ids: list[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id`, using two rank queries per bit plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            token_counts = [shard.matrix.count(token_id) for token_id in unique_ids]
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "occurrences": np.array(token_counts, np.int64),
            }

        shard_counts = _map_shards(
            self._files(), count_tokens, "token_id bigint, occurrences bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the global `position`, `doc_id` and document `offset` of every occurrence of a token."""

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            yield shard.locate(shard.matrix.occurrences(token_id))

        return _map_shards(
            self._files(),
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def _files(self, file_names: list[str] | None = None) -> DataFrame:
        files = _read_shard_files(self.spark, self.path, file_names).join(
            self._manifest(), "part"
        )
        return files.withColumn("start", F.expr("part_start + start_in_part"))


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenShards:
    """Tokenize the documents, append `end_id` to each, and write them to a new `path` in `doc_id` order.

    Each shard holds whole documents totaling about `shard_text_bytes` of text; an oversized document produces a larger
    shard. A null or empty text is encoded as just `end_id`. Rows with duplicate ids are all written, ordered by text
    hash, and null ids sort last. An existing `path` is never overwritten.
    """
    spark = documents.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in rebatch(batches, shard_text_bytes):
            token_ids, lengths = encoder.encode(batch["text"], end_id)
            doc_ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"])
            shard = {
                "start_in_part": [start],
                "n_tokens": [len(token_ids)],
                "doc_ids": doc_ids,
                "lengths": [lengths],
            }
            yield pa.record_batch(shard | {"planes": [WaveletMatrix.build(token_ids)]})
            start += len(token_ids)

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    partitioned = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "text"
    ).repartitionByRange(*sort_keys)
    texts = partitioned.sortWithinPartitions(*sort_keys).selectExpr(
        "doc_id", f"{TEXT} AS text"
    )
    shards = texts.mapInArrow(build_shards, SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    with releasing_shuffles(spark):
        shards.write.option("maxRecordsPerFile", 1).parquet(
            f"{path}/shards", compression="zstd"
        )

    # Aggregate to one row per write task, so the input to the unpartitioned window stays small.
    shards_expr = (
        "collect_list(struct(_metadata.file_name, start_in_part, n_tokens)) AS shards"
    )
    partitions = aggregate(
        _read_shard_files(spark, path),
        ["part"],
        "sum(n_tokens) AS n_tokens",
        shards_expr,
    )
    manifest = partitions.selectExpr(
        "part", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS part_start", "shards"
    )
    manifest.write.parquet(f"{path}/manifest")
    return TokenShards(spark, path)


def _read_shard_files(
    spark: SparkSession, path: str, file_names: list[str] | None = None
) -> DataFrame:
    paths = (
        [f"{path}/shards"]
        if file_names is None
        else [f"{path}/shards/{name}" for name in file_names]
    )
    return spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(*paths)


def _map_shards(
    files: DataFrame, shard_fn: Callable[[Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, planes in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix(planes.as_py(), int(offsets[-1]))
                yield from map(
                    pa.record_batch,
                    shard_fn(Shard(start.as_py(), doc_ids.values, offsets, matrix)),
                )

    return files.select("start", "doc_ids", "lengths", "planes").mapInArrow(
        process_batches, schema
    )
