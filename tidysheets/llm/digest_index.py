"""Exact string lookup against a sorted array of 64-bit hash digests.

The array is an uncompressed Arrow file that each executor fetches once and memory-maps, so its tasks share one copy
and lookups need no shuffle. An array too large to distribute is sharded, and the probe keys are shuffled to the shards.
"""

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidysheets.llm.frames import persist_table
from tidysheets.llm.texts import lengths_to_offsets
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.session import new_scratch_path
from tidysheets.sources.files import qualify_path, write_bytes

MAX_ARRAY_BYTES = 128 * 2**20


class DigestArray:
    """A searchable batch of `entries` with `digest`, `key` and optional extra columns, sorted by ascending digest."""

    def __init__(self, entries: pa.RecordBatch):
        self.entries = entries
        self.digests = entries["digest"].to_numpy()

    @classmethod
    def mapped(cls, path: str) -> "DigestArray":
        """Memory-map the array from a local file. Only the pages accessed by a search are read."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def find(self, keys: pa.Array, digests: pa.Array) -> np.ndarray:
        """Return the index of each key, or -1 if absent. Hash collisions are resolved by comparing the strings."""
        cursors, ends = (
            np.searchsorted(self.digests, digests.to_numpy(), side)
            for side in ("left", "right")
        )
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        while (pending := pending[cursors[pending] < ends[pending]]).size:
            candidate_keys = self.entries["key"].take(cursors[pending])
            is_match = pc.equal(candidate_keys, keys.take(pending)).to_numpy(
                zero_copy_only=False
            )
            indices[pending[is_match]] = cursors[pending[is_match]]
            pending = pending[~is_match]
            cursors[pending] += 1
        return indices


class DigestIndex:
    """A lookup index over a table of `entries`, each with a unique string `key`.

    Each task holds at most roughly `max_array_bytes` of entries. Lowering `digest_bits` causes more hash collisions
    but does not change the results.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_array_bytes: int = MAX_ARRAY_BYTES,
        digest_bits: int = 64,
    ):
        self._digest = f"shiftright(xxhash64(key), {64 - digest_bits:d})"
        self.entries = persist_table(
            entries.selectExpr(f"{self._digest} AS digest", "*")
        )
        (size_bytes,) = self.entries.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()
        self.shards = math.ceil((size_bytes or 1) / max_array_bytes)
        self._file_name = self._ship() if self.shards == 1 else None

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Replace the `keys` array column with `matches`, an unordered array of the matching index entries."""
        return (self._from_mapped_file if self._file_name else self._from_shards)(
            df
        ).drop("keys")

    def _ship(self) -> str:
        spark = self.entries.sparkSession
        entries = self.entries.toArrow().sort_by("digest")
        sink = pa.BufferOutputStream()
        file_name = f"digests-{uuid.uuid4().hex}.arrow"
        with pa.ipc.new_file(sink, entries.schema) as writer:
            writer.write(
                pa.record_batch(
                    [column.combine_chunks() for column in entries.columns],
                    entries.schema,
                )
            )
        path = qualify_path(spark, f"{new_scratch_path(spark, 'index')}/{file_name}")
        write_bytes(spark, path, sink.getvalue().to_pybytes())
        spark.sparkContext.addFile(path)
        return file_name

    def _from_mapped_file(self, df: DataFrame) -> DataFrame:
        file_name = self._file_name

        def lookup_keys(keys: pa.Array, digests: pa.Array) -> pa.Array:
            array = DigestArray.mapped(SparkFiles.get(file_name))
            indices = array.find(keys.flatten(), digests.flatten())
            offsets = lengths_to_offsets(indices >= 0)[
                lengths_to_offsets(keys.value_lengths().to_numpy())
            ]
            return pa.ListArray.from_arrays(
                offsets, array.entries.take(indices[indices >= 0]).to_struct_array()
            )

        digests = F.expr(f"transform(keys, key -> {self._digest})")
        matches = F.arrow_udf(lookup_keys, ArrayType(self.entries.schema))(
            "keys", digests
        )
        # Wrapping the UDF in explode() stops Spark from inlining it into every expression that uses its result.
        return df.select("*", F.explode(F.array(matches)).alias("matches"))

    def _from_shards(self, df: DataFrame) -> DataFrame:
        """Look up keys in the sharded index. Keys are deduplicated first, so hot keys do not skew the lookup."""
        keys_df = (
            df.select("keys").distinct().selectExpr("keys", "explode(keys) AS key")
        )
        probes = (
            keys_df.select("key")
            .distinct()
            .selectExpr(f"{self._digest} AS digest", "key", "true AS is_probe")
        )
        union_df = self.entries.selectExpr("*", "false AS is_probe").unionByName(
            probes, allowMissingColumns=True
        )
        num_shards = max(self.shards, df.sparkSession.sparkContext.defaultParallelism)
        sorted_df = union_df.repartition(num_shards, "digest").sortWithinPartitions(
            "is_probe", "digest"
        )
        hits = sorted_df.mapInArrow(_probe_shard, self.entries.schema).selectExpr(
            "key", "struct(*) AS entry"
        )
        matches = aggregate(
            join_lookup(keys_df, hits, ["key"]),
            ["keys"],
            "collect_list(entry) AS matches",
        )
        return join_lookup(df, matches, ["keys"], "left").withColumn(
            "matches", F.coalesce("matches", F.array())
        )


def _probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a shard's entries, which must arrive first, then stream its probe rows and yield the matching entries."""
    entry_batches, array = [], None
    for batch in batches:
        probes = batch.filter(batch["is_probe"])
        if array is None:
            entry_batches.append(
                batch.filter(pc.invert(batch["is_probe"])).drop_columns("is_probe")
            )
        if probes.num_rows:
            array = array or DigestArray(pa.concat_batches(entry_batches))
            indices = array.find(probes["key"], probes["digest"])
            yield array.entries.take(indices[indices >= 0])
