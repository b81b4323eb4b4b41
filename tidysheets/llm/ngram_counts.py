"""Distributed lookup of training-set counts for the n-grams ending at each token of a corpus.

Shuffling one row per token would move several times the size of the corpus. Instead, documents are stored as blocks of
dictionary-encoded tokens. For each order, a block sends its distinct n-grams once, as packed 64-bit hashes, to the
buckets that own them, and receives the corpus-wide counts. A frequent n-gram therefore takes one entry per block,
however often it occurs. Nothing is pruned, and no count table is broadcast or collected.

Blocks and their counts are co-partitioned, so a pass over the counted corpus shuffles neither.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidysheets.llm.frames import TEXT, estimate_num_partitions, persist_bucketed_table
from tidysheets.llm.texts import (
    lengths_to_offsets,
    pack_binary_array,
    rebatch,
    splitmix64,
    split_words,
    unpack_binary_array,
)
from tidysheets.operators.combining import union_all

BLOCK_BYTES = 8 * 2**20
BUCKET_KEYS = 2**19

# Approximate ratio of raw prose size to compressed file size. Used to size partitions at about one block each.
TEXT_COMPRESSION_RATIO = 3

# Start- and end-of-text markers. They are derived from whitespace, which is never a word.
START = xxh64_intdigest(b"\t")
END = xxh64_intdigest(b"\n")

BLOCK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, vocabulary binary, codes binary"


class CorpusTotals(NamedTuple):
    """Training-set counts of `documents`, `tokens` (including one end marker per document) and `distinct` tokens."""

    documents: int
    tokens: int
    distinct: int


class Block(NamedTuple):
    """A batch of complete documents. `words` holds the hash of every token, and each document ends with `END`."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        lengths = row["lengths"][0].values.to_numpy()
        byte_planes = pa.decompress(
            row["codes"][0].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view(np.int32)
            .ravel()
        )
        words = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)[codes]
        return cls(
            row["doc_ids"][0].values,
            row["training"][0].values.to_numpy(zero_copy_only=False),
            lengths,
            words,
        )

    def previous(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        if order == 1:
            return self.words
        return splitmix64(self.previous(self.ngrams(order - 1), START)) + self.words


class NgramLookup(NamedTuple):
    """The n-gram ending at token `i` has index `slots[i]` within its block and training count `counts[slots[i]]`."""

    slots: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CountedCorpus:
    """Persisted `blocks` and their persisted n-gram counts (`answers`) up to `order`."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: CorpusTotals

    def map_blocks(
        self, func: Callable[[Block, Iterator[NgramLookup]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and its lookups (lowest n-gram order first) and return the resulting rows."""
        orders = range(1, self.order + 1)
        count_dtype = _select_count_dtype(self.totals.tokens)

        def process_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.read(block_row)
            return func(
                block,
                (
                    _build_lookup(block, responses, order, count_dtype)
                    for order in orders
                ),
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    documents: DataFrame, training: Column, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Count the n-grams of the `training` documents, one order at a time to keep each shuffle small.

    The highest order has the largest shuffle, so it runs first, before any persisted counts take up disk space.
    """
    num_partitions = estimate_num_partitions(
        documents, block_bytes / TEXT_COMPRESSION_RATIO
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.expr(TEXT).alias("text"),
    )
    blocks = texts.mapInArrow(
        partial(_to_blocks, block_bytes=block_bytes), BLOCK_SCHEMA
    )
    blocks = persist_bucketed_table(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "block",
        num_partitions,
    )
    totals_df = blocks.selectExpr("inline(arrays_zip(training, lengths))").selectExpr(
        "coalesce(sum(lengths), 0)",
        "count_if(training)",
        "coalesce(sum(if(training, lengths, 0)), 0)",
    )
    total_tokens, train_documents, train_tokens = totals_df.first()

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        return _aggregate_bucket_counts(requests, _select_count_dtype(train_tokens))

    counts_by_order = {}
    for level in range(order, 0, -1):
        emit_requests = partial(
            _emit_count_requests, order=level, buckets=total_tokens // BUCKET_KEYS + 1
        )
        requests_df = blocks.mapInArrow(
            emit_requests, "bucket bigint, block bigint, keys binary, counts binary"
        )
        counts_df = requests_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, "bucket bigint, block bigint, counts binary, seen bigint"
        )
        persisted_df = persist_bucketed_table(
            counts_df.repartition(num_partitions, "block"), "block", num_partitions
        )
        counts_by_order[level] = persisted_df.withColumn("level", F.lit(level))
    (vocab_size,) = counts_by_order[1].selectExpr("coalesce(sum(seen), 0)").first()
    return CountedCorpus(
        blocks,
        union_all(counts_by_order.values()),
        order,
        CorpusTotals(train_documents, train_tokens, vocab_size),
    )


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, block_bytes):
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes = [
            *map(xxh64_intdigest, words.vocabulary.cast(pa.large_binary()).to_pylist()),
            END,
        ]
        codes = np.insert(
            words.codes, lengths_to_offsets(words.counts)[1:], len(hashes) - 1
        )
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "training": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["training"]
                ),
                "lengths": [words.counts + 1],
                "vocabulary": [np.array(hashes, np.uint64).tobytes()],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their local training counts, range-partitioned by hash into buckets."""
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        block = Block.read(row)
        ngrams = block.ngrams(order)
        keys, counts = np.unique(ngrams, return_counts=True)
        held_out_keys, held_out_counts = np.unique(
            ngrams[~np.repeat(block.training, block.lengths)], return_counts=True
        )
        counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
        bucket_ids, bucket_sizes = np.unique(
            ((keys >> 32) * np.uint64(buckets)) >> 32, return_counts=True
        )
        offsets = lengths_to_offsets(bucket_sizes)
        yield pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int64),
                "block": pa.repeat(row["block"][0], len(bucket_ids)),
                "keys": pack_binary_array(keys, offsets),
                "counts": pack_binary_array(counts.astype(np.uint32), offsets),
            }
        )


def _select_count_dtype(train_tokens: int) -> np.dtype:
    """Return the smallest integer dtype that fits any n-gram count, which cannot exceed `train_tokens`."""
    return np.min_scalar_type(train_tokens)


def _aggregate_bucket_counts(requests: pa.Table, count_dtype: np.dtype) -> pa.Table:
    """Sum the counts in one bucket. `seen` in the first row holds the bucket's number of distinct training n-grams."""
    keys, offsets = unpack_binary_array(requests["keys"], np.uint64)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        key_indices, unpack_binary_array(requests["counts"], np.uint32)[0]
    ).astype(count_dtype)
    num_distinct = np.zeros(requests.num_rows, np.int64)
    num_distinct[0] = np.count_nonzero(totals)
    counts = pack_binary_array(totals[key_indices], offsets)
    return pa.table(
        {
            "bucket": requests["bucket"],
            "block": requests["block"],
            "counts": counts,
            "seen": num_distinct,
        }
    )


def _build_lookup(
    block: Block, responses: pa.Table, order: int, count_dtype: np.dtype
) -> NgramLookup:
    """Build the lookup for one order. Sorted by bucket, the counts align with the block's sorted distinct n-grams."""
    counts, _ = unpack_binary_array(
        responses.filter(pc.field("level") == order).sort_by("bucket")["counts"],
        count_dtype,
    )
    return NgramLookup(
        np.unique(block.ngrams(order), return_inverse=True)[1], counts.astype(np.int64)
    )
