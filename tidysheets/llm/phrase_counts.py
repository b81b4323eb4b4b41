"""Frequent phrase mining with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, SIGMOD 1997).

The corpus is split into a few shards, which are scanned round-robin, one per step. Single words are counted from the
first step. A longer phrase gets a counter in the step after both its prefix (all but the last word) and its suffix
(all but the first) have reached the threshold, so phrases of all lengths are counted in the same scans. A counter is
finalized once it has covered every shard, and scanning stops when all counters are finalized.

Counters are stored in tables, bucketed by phrase hash. The only state shared between scans is the `ExtensionSchedule`.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tidysheets.llm.frames import TEXT, persist_table
from tidysheets.llm.texts import rebatch, splitmix64, split_words
from tidysheets.operators.combining import aggregate, union_all
from tidysheets.session import new_scratch_path
from tidysheets.sources.files import remove_folder

# Phrases never span punctuation or line breaks.
BOUNDARY_PATTERN = r"[.,;:!?\x0A-\x0D]"
BOUNDARY_CODE = -1

BLOCK_BYTES = 4 * 2**20
PHRASES_PER_BUCKET = 6 * 2**20
COUNTERS_PER_ROW = 2**16
COUNTERS_PER_FOLD = 2**21
MAX_SLOT_BITS = 25
NEVER = 255

# A dictionary-encoded block of texts: `codes` are 32-bit indices into the `langs` and `words` lists, and `totals` holds
# the word count per language.
BLOCK_SCHEMA = pa.schema(
    {
        "langs": pa.list_(pa.string()),
        "words": pa.list_(pa.string()),
        "codes": pa.binary(),
        "totals": pa.map_(pa.string(), pa.int64()),
        "shard": pa.int32(),
    }
)

# `slot` is null for maximum-length phrases, which are never extended.
COUNTER_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.string(),
        "slot": pa.int32(),
        "last_step": pa.int16(),
        "count": pa.int64(),
    }
)

# Counters are shuffled as serialized Arrow batches, one per bucket, because there are about as many counters as words.
MESSAGE_SCHEMA = pa.schema({"bucket": pa.int64(), "counters": pa.binary()})
STATE_SCHEMA = MESSAGE_SCHEMA.append(
    pa.field("frequent", pa.list_(pa.struct(COUNTER_SCHEMA)))
)


class PhraseCounts(NamedTuple):
    """The result of `count_phrases`.

    `phrases` has columns `lang`, `phrase`, `count` and `last_step`, the step in which the counter was finalized.
    `totals` has the word count `n` per `lang`.
    """

    phrases: DataFrame
    totals: DataFrame
    steps: int


class ExtensionSchedule:
    """Hash table of the first step at which each phrase may be extended, with one byte per slot (at most 32 MB).

    Colliding phrases share the step of whichever reaches the threshold first, which can only activate counters early
    or unnecessarily. A slot's step never changes, so each counter still runs for exactly one cycle and stays exact.
    """

    def __init__(self, cycle: int, ready: np.ndarray):
        self.cycle = cycle
        self.ready = ready
        self.end = cycle

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (65 - len(self.ready).bit_length())).astype(np.int32)

    def promote(self, frequent_df: DataFrame, step: int) -> None:
        """Mark frequent phrases as extendable from `step` on. Their slots are collected to the driver as a bitmap."""
        slots_df = frequent_df.where("slot IS NOT NULL").selectExpr(
            "slot DIV 64 AS word", "shiftleft(1L, slot % 64) AS bits"
        )
        sparse_bitmap = aggregate(slots_df, ["word"], "bit_or(bits) AS bits").toArrow()
        bitmap = np.zeros(math.ceil(len(self.ready) / 64), "<i8")
        bitmap[sparse_bitmap["word"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
        is_frequent = np.unpackbits(
            bitmap.view(np.uint8), count=len(self.ready), bitorder="little"
        ).view(bool)
        if (is_new := is_frequent & (self.ready == NEVER)).any():
            self.ready[is_new], self.end = step, step + self.cycle


def count_phrases(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = 4,
    block_bytes: int = BLOCK_BYTES,
    max_slot_bits: int = MAX_SLOT_BITS,
) -> PhraseCounts:
    """Return exact counts of all phrases of 1 to `max_words` words that occur at least `min_count` times in a `lang`.

    ASCII letters are lowercased, text is split on spaces, tabs and `BOUNDARY_PATTERN`, and the words of a phrase are
    joined with spaces. Occurrences may overlap. A null language becomes `und`, a null text has no words, and duplicate
    rows are each counted. `shards`, `block_bytes` and `max_slot_bits` only affect performance.

    Each block is pre-aggregated before the shuffle, so skew in phrases or languages is not a problem.
    """
    if min(min_count, max_words, shards) < 1 or max_words * shards >= NEVER:
        raise ValueError(
            f"min_count, max_words and shards must be positive, and max_words * shards below {NEVER}"
        )
    spark = documents.sparkSession
    blocks_df = _materialize_blocks(documents, shards, block_bytes)
    totals_df = blocks_df.selectExpr("shard", "explode(totals) AS (lang, n)")
    words_per_shard = dict(aggregate(totals_df, ["shard"], "sum(n)").collect()) or {
        0: 0
    }
    shard_ids = sorted(words_per_shard)
    total_words = sum(words_per_shard.values())
    slot_bits = min(max(total_words // 8, 2**10).bit_length(), max_slot_bits)
    schedule = ExtensionSchedule(len(shard_ids), np.full(2**slot_bits, NEVER, np.uint8))
    buckets = 1 + total_words * max_words // PHRASES_PER_BUCKET
    hashed_df = blocks_df.selectExpr(
        "*", "zip_with(langs, words, (lang, word) -> xxhash64(lang, word)) AS hashes"
    )

    step = 0
    active_dfs = []
    finalized_dfs = []
    scratch_path = new_scratch_path(spark, "counters")
    while step < schedule.end:
        ready_bc = spark.sparkContext.broadcast(schedule.ready)
        scan = partial(
            _scan_blocks,
            ready=ready_bc,
            cycle=len(shard_ids),
            step=step,
            max_words=max_words,
            buckets=buckets,
        )
        counts_df = hashed_df.where(
            f"shard = {shard_ids[step % len(shard_ids)]}"
        ).mapInArrow(scan, from_arrow_schema(MESSAGE_SCHEMA))
        state_df = persist_table(
            _aggregate_state(union_all([counts_df, *active_dfs]), step, min_count),
            f"{scratch_path}/{step}",
        )
        ready_bc.destroy()
        if step:
            remove_folder(spark, f"{scratch_path}/{step - 1}")
        frequent_df = state_df.selectExpr("inline(frequent)")
        if step >= len(shard_ids) - 1:
            finalized_dfs.append(
                persist_table(
                    frequent_df.where(f"last_step = {step}")
                    .drop("slot")
                    .hint("rebalance")
                )
            )
        active_dfs = [
            state_df.where("counters IS NOT NULL").select(*MESSAGE_SCHEMA.names)
        ]
        step += 1
        schedule.promote(frequent_df, step)
    return PhraseCounts(
        persist_table(union_all(finalized_dfs)),
        aggregate(totals_df, ["lang"], "sum(n) AS n"),
        step,
    )


def _materialize_blocks(
    documents: DataFrame, shards: int, block_bytes: int
) -> DataFrame:
    """Tokenize the texts once and write them as blocks, assigned to shards round-robin without a shuffle."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(
            rebatch(batches, block_bytes), start=TaskContext.get().partitionId()
        ):
            yield _encode_block(batch, block_index % shards)

    spark = documents.sparkSession
    schema = from_arrow_schema(BLOCK_SCHEMA)
    texts_df = documents.selectExpr(
        f"{TEXT} AS text",
        "make_valid_utf8(coalesce(CAST(lang AS STRING), 'und')) AS lang",
    )
    path = new_scratch_path(spark, "phrases")
    texts_df.mapInArrow(encode_partition, schema).write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(schema).parquet(path)


def _encode_block(batch: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(batch["text"]).cast(pa.string()), ".", ""
    )
    words = split_words(
        pc.replace_substring_regex(terminated_texts, BOUNDARY_PATTERN, " . ")
    )
    langs = batch["lang"].dictionary_encode()
    is_word = words.codes != pc.index(words.vocabulary, ".").as_py()
    lang_codes = np.repeat(langs.indices.to_numpy().astype(np.int64), words.counts)[
        is_word
    ]
    lang_word_pairs = pa.array(
        lang_codes * len(words.vocabulary) + words.codes[is_word]
    ).dictionary_encode()
    codes = np.full(len(is_word), BOUNDARY_CODE, np.int32)
    codes[is_word] = lang_word_pairs.indices
    lang_indices, word_indices = np.divmod(
        lang_word_pairs.dictionary.to_numpy(), len(words.vocabulary)
    )
    totals = list(zip(langs.dictionary.to_pylist(), np.bincount(lang_codes)))
    list_columns = (
        _to_list_array(langs.dictionary.take(lang_indices)),
        _to_list_array(words.vocabulary.take(word_indices)),
    )
    return pa.record_batch(
        [*list_columns, [codes.tobytes()], [totals], [shard]], BLOCK_SCHEMA
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch],
    ready: Broadcast,
    cycle: int,
    step: int,
    max_words: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        counter_batches, hashes = zip(
            *_count_active_phrases(
                block, ExtensionSchedule(cycle, ready.value), step, max_words
            )
        )
        bucket_ids = splitmix64(np.concatenate(hashes)) % buckets
        counters = pa.concat_batches(counter_batches).take(np.argsort(bucket_ids))
        unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        messages = [
            _serialize_counters(counters[end - size : end])
            for size, end in zip(sizes, np.cumsum(sizes))
        ]
        yield pa.record_batch([unique_buckets, messages], MESSAGE_SCHEMA)


def _count_active_phrases(
    block: pa.StructScalar, schedule: ExtensionSchedule, step: int, max_words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """For each phrase length, yield the block's partial counts for the active counters and their phrase hashes.

    The working arrays have one element per occurrence: its start position, an ID shared by equal phrases, its hash,
    and the step in which its counter becomes active.
    """
    langs = block["langs"].values
    words = block["words"].values
    codes = np.frombuffer(block["codes"].as_buffer(), np.int32)
    word_hashes = block["hashes"].values.to_numpy().view(np.uint64)
    starts = np.flatnonzero(codes != BOUNDARY_CODE)
    ids, hashes, first_steps = (
        codes[starts],
        word_hashes[codes[starts]],
        np.zeros(len(starts), np.int16),
    )
    for length in range(1, max_words + 1):
        if length > 1:
            ready_steps = np.full(len(codes), NEVER, np.int16)
            ready_steps[starts] = np.maximum(
                schedule.ready[schedule.slots(hashes)], first_steps
            )
            first_steps = np.maximum(ready_steps[starts], ready_steps[starts + 1])
            starts, ids, hashes, first_steps = (
                values[first_steps <= step]
                for values in (starts, ids, hashes, first_steps)
            )
            last_codes = codes[starts + length - 1]
            ids = (
                pa.array(ids.astype(np.int64) * len(words) + last_codes)
                .dictionary_encode()
                .indices.to_numpy()
            )
            hashes = (hashes << 1) ^ word_hashes[last_codes]

        active_indices = np.flatnonzero(step < first_steps + schedule.cycle)
        counts = np.bincount(ids[active_indices])
        representatives = np.zeros(len(counts), np.int64)
        representatives[ids[active_indices]] = active_indices
        representatives, counts = representatives[counts > 0], counts[counts > 0]
        word_codes = [
            codes[starts[representatives] + offset] for offset in range(length)
        ]
        columns = [
            langs.take(word_codes[0]),
            pc.binary_join_element_wise(
                *map(words.take, word_codes), pa.scalar(" ", words.type)
            ),
            (
                schedule.slots(hashes[representatives])
                if length < max_words
                else pa.nulls(len(counts), pa.int32())
            ),
            first_steps[representatives] + (schedule.cycle - 1),
            counts,
        ]
        yield pa.record_batch(columns, COUNTER_SCHEMA), hashes[representatives]


def _aggregate_state(messages_df: DataFrame, step: int, min_count: int) -> DataFrame:
    """Return the `STATE_SCHEMA` rows after a step: the counters still active, and all that reached `min_count`."""

    def merge_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            message.as_buffer() for batch in batches for message in batch["counters"]
        )
        for merged in _merge_counters(
            pa.ipc.read_record_batch(buffer, COUNTER_SCHEMA) for buffer in buffers
        ):
            active = merged.filter(pc.greater(merged["last_step"], step))
            frequent = merged.filter(
                pc.greater_equal(merged["count"], min_count)
            ).to_struct_array()
            counters = _serialize_counters(active) if active.num_rows else None
            yield pa.record_batch(
                [[key[0].as_py()], [counters], _to_list_array(frequent)], STATE_SCHEMA
            )
        pa.default_memory_pool().release_unused()

    return messages_df.groupBy("bucket").applyInArrow(
        merge_bucket, from_arrow_schema(STATE_SCHEMA)
    )


def _merge_counters(counter_batches: Iterable[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Sum the counts per phrase. Batches are merged incrementally, so memory scales with the distinct phrase count."""

    def sum_by_phrase(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(pending, COUNTER_SCHEMA).group_by(
            COUNTER_SCHEMA.names[:-1], use_threads=False
        )
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(COUNTER_SCHEMA.names)
            .to_batches(COUNTERS_PER_ROW)
        )

    pending, unmerged_size = [], 0
    for batch in counter_batches:
        pending.append(batch)
        # Each batch has a fixed memory overhead of about 100 counters, regardless of its row count.
        unmerged_size += batch.num_rows + 100
        if unmerged_size >= COUNTERS_PER_FOLD:
            pending, unmerged_size = sum_by_phrase(pending), 0
    return sum_by_phrase(pending)


def _serialize_counters(counters: pa.RecordBatch) -> bytes:
    return counters.serialize().to_pybytes()


def _to_list_array(values: pa.Array) -> pa.ListArray:
    """Wrap the values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)
