"""A prefix trie over conversation turns, showing what a prefix cache can share and where conversations branch.

Each turn is stored once. A prefix is represented by its fingerprint and a reference to its last turn. A conversation
that continues another is composed from the fingerprints of both, so the rebuilt text is never materialized. All
depths are grouped in one pass, so the number of Spark jobs is independent of conversation length.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.frames import persist_table
from tidysheets.llm.sequence_hash import SequenceHash
from tidysheets.operators.combining import aggregate, join_lookup

# Upper bounds on a conversation's turns per window partition, and on a node's IDs per collected list.
SEGMENT_TURNS = 256
IDS_PER_CHUNK = 1024

DIGESTS_PER_BATCH = 10_000
MAX_ATTEMPTS = 5

PREFIX_COLUMNS = ("conv_id", "depth", "length", "fingerprint", "ref", "bytes")
NODE_KEY = ["owner", "depth"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie persisted as two tables. Nodes are keyed by `depth` and `owner`, the smallest conv_id passing through.

    `turns` has the `ref`, `role` and `text` of each original turn. `members` has one row for each `conv_id` and
    `depth` from 0 to its `length`, with the node's `owner`, `n_convs` and `is_leaf`, and the last turn's `ref` and
    `bytes`.
    """

    turns: DataFrame
    members: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per node, including the root, with its owner as `conv_id` and its parent's as `parent_conv_id`.

        `n_convs` counts the conversations passing through the node and `n_children` its children. `n_leaves` and
        `saved_tokens` cover its subtree, including the node itself; `saved_tokens` is the bytes of text saved by
        storing each node once. `ends_sha256` is the SHA-256 of the sorted, comma-separated IDs of the conversations
        that end at the node.
        """
        # Each node's weight is assigned to its owner's row, so a subtree total is the sum over the node's members of
        # their weights from that depth on.
        weights = {
            "leaves": "if(conv_id = owner AND is_leaf, 1L, 0L)",
            "saved": "if(conv_id = owner, (n_convs - 1) * bytes, 0L)",
        }
        nodes_df = aggregate(
            with_running_sums(self.members, "-depth", weights),
            NODE_KEY,
            "count(*) AS n_convs",
            "sum(leaves) AS n_leaves",
            "sum(saved) AS saved_tokens",
        )
        parent_ids_df = self.members.selectExpr(
            "conv_id AS owner", "depth + 1 AS depth", "owner AS parent_conv_id"
        )
        nodes_df = persist_table(nodes_df.join(parent_ids_df, NODE_KEY, "left"))
        parent_keys_df = nodes_df.filter("depth > 0").selectExpr(
            "parent_conv_id AS owner", "depth - 1 AS depth"
        )
        child_counts_df = aggregate(parent_keys_df, NODE_KEY, "count(*) AS n_children")
        enriched_df = nodes_df.join(child_counts_df, NODE_KEY, "left").join(
            _compute_end_digests(self.members), NODE_KEY, "left"
        )
        return enriched_df.selectExpr(
            "owner AS conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "coalesce(n_children, 0L) AS n_children",
            "n_leaves",
            "saved_tokens",
            "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
        )

    def node_turns(self) -> DataFrame:
        """Return `conv_id`, `depth`, `n_convs`, `role` and `text` per non-root node, so shared turns appear once."""
        owners_df = self.members.filter("conv_id = owner").select(
            "conv_id", "depth", "n_convs", "ref"
        )
        return owners_df.join(self.turns.select("ref", "role", "text"), "ref").drop(
            "ref"
        )


def build_prefix_trie(
    conversations: DataFrame,
    base: Column | None = None,
    head: Column | None = None,
    hashing: SequenceHash = SequenceHash(),
) -> PrefixTrie:
    """Build a trie from rows with `conv_id`, `turn`, `role` and `text`. Only `base` and `head` use other columns.

    If both are given, each conversation is first rebuilt: its first `head` turns are replaced by the first `head`
    original turns of conversation `base`, or by all of them if it has fewer. A null or negative head is treated as 0.
    If the rows of a conversation disagree, the maximum (base, head) pair is used.

    Turns are ordered by `turn` (nulls first), then by role and text, with nulls treated as empty strings. Duplicate
    rows count as separate turns, and rows with a null conv_id are dropped. Texts are compared in full, byte by byte.
    Empty input produces no nodes.

    Prefixes are grouped by fingerprint, and every group is then verified against the stored turns. On a hash
    collision the grouping is retried with wider fingerprints, so the result is exact.
    """
    if (base is None) != (head is None):
        raise ValueError("base and head go together")
    splice = F.struct(
        F.lit(base).cast("bigint").alias("base"),
        F.greatest(F.lit(head).cast("bigint"), F.lit(0)).alias("head"),
    )
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
        splice.alias("splice"),
        F.monotonically_increasing_id().alias("ref"),
    )
    turns = persist_table(turns)
    for _ in range(MAX_ATTEMPTS):
        members = _group_prefixes(
            _hash_rebuilt_prefixes(_hash_original_prefixes(turns, hashing), hashing)
        )
        if _groups_hold(members, turns):
            return PrefixTrie(turns, members)
        hashing = hashing.wider()
    raise RuntimeError(
        "Different prefixes keep colliding, however wide their fingerprints. Use a larger prime."
    )


def with_running_sums(
    df: DataFrame, order: str, value_exprs: dict[str, str]
) -> DataFrame:
    """Add a running sum of each expression per conversation, sorted by `order`, which must yield distinct integers.

    Each conversation is summed in segments, offset by the totals of the preceding segments, so this scales to
    conversations of any length.
    """
    segmented_df = df.selectExpr("*", f"({order}) DIV {SEGMENT_TURNS} AS segment")
    sum_exprs = (f"sum({expr}) AS {name}" for name, expr in value_exprs.items())
    totals_df = aggregate(segmented_df, ["conv_id", "segment"], *sum_exprs)
    preceding_window = "OVER (PARTITION BY conv_id ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets_df = totals_df.selectExpr(
        "conv_id",
        "segment",
        *(f"sum({name}) {preceding_window} AS carried_{name}" for name in value_exprs),
    )
    segment_window = f"OVER (PARTITION BY conv_id, segment ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return segmented_df.join(
        offsets_df.dropna(), ["conv_id", "segment"], "left"
    ).selectExpr(
        *df.columns,
        *(
            f"coalesce(carried_{name}, 0L) + sum({expr}) {segment_window} AS {name}"
            for name, expr in value_exprs.items()
        ),
    )


def _hash_original_prefixes(turns: DataFrame, hashing: SequenceHash) -> DataFrame:
    """Compute each turn's `depth` and the `fingerprint` of the prefix ending at that turn."""
    sort_cols = ["conv_id", "turn", "role", "text", "ref"]
    passthrough_cols = ["conv_id", "splice", "ref"]
    ranked_df = (
        turns.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            *passthrough_cols,
            "CAST(octet_length(text) AS BIGINT) AS bytes",
            f"{hashing.single('role', 'text')} AS item",
            "monotonically_increasing_id() AS rank",
        )
    )
    numbered_df = with_running_sums(persist_table(ranked_df), "rank", {"depth": "1L"})
    terms_df = persist_table(
        numbered_df.selectExpr(
            *passthrough_cols,
            "bytes",
            "depth",
            f"{hashing.moved('item', 'depth - 1')} AS term",
        )
    )
    lane_exprs = {f"lane_{lane}": f"term[{lane}]" for lane in range(hashing.lanes)}
    summed_df = with_running_sums(terms_df, "depth", lane_exprs)
    return persist_table(
        summed_df.selectExpr(
            *passthrough_cols,
            "bytes",
            "depth",
            f"{hashing.from_sums(list(lane_exprs))} AS fingerprint",
        )
    )


def _hash_rebuilt_prefixes(original_df: DataFrame, hashing: SequenceHash) -> DataFrame:
    """Return `PREFIX_COLUMNS` for every prefix of every rebuilt conversation, including the empty prefix."""
    sizes_df = aggregate(
        original_df, ["conv_id"], "max(depth) AS size", "max(splice) AS splice"
    ).selectExpr("*", "splice.*")
    plans_df = join_lookup(
        sizes_df,
        sizes_df.selectExpr("conv_id AS base", "size AS base_size"),
        ["base"],
        "left",
    )
    plans_df = plans_df.selectExpr(
        "*", "least(head, coalesce(base_size, 0L)) AS taken"
    ).selectExpr(
        "conv_id",
        "base",
        "head",
        "taken",
        "taken + greatest(size - head, 0L) AS length",
    )

    head_depths_df = plans_df.selectExpr("*", "explode(sequence(0L, taken)) AS depth")
    base_prefixes_df = original_df.selectExpr(
        "conv_id AS base", "depth", "fingerprint", "ref", "bytes"
    )
    heads_df = join_lookup(
        head_depths_df, base_prefixes_df, ["base", "depth"], "left"
    ).fillna({"bytes": 0})
    heads_df = persist_table(
        heads_df.withColumn(
            "fingerprint", F.coalesce("fingerprint", F.expr(hashing.empty()))
        )
    )

    new_heads_df = heads_df.filter("depth = taken AND depth < length").selectExpr(
        "conv_id", "head", "taken", "length", "fingerprint AS new_head"
    )
    old_heads_df = original_df.selectExpr(
        "conv_id", "depth AS head", "fingerprint AS old_head"
    )
    tails_df = join_lookup(
        original_df,
        new_heads_df.join(old_heads_df, ["conv_id", "head"], "left"),
        ["conv_id"],
    ).filter("depth > head")
    suffix_hash = hashing.rest(
        "fingerprint", f"coalesce(old_head, {hashing.empty()})", "head"
    )
    tails_df = tails_df.withColumns(
        {
            "depth": F.expr("taken + depth - head"),
            "fingerprint": F.expr(hashing.joined("new_head", "taken", suffix_hash)),
        }
    )
    return heads_df.select(*PREFIX_COLUMNS).union(
        persist_table(tails_df.select(*PREFIX_COLUMNS))
    )


def _group_prefixes(prefixes_df: DataFrame) -> DataFrame:
    groups_df = aggregate(
        prefixes_df,
        ["depth", "fingerprint"],
        "min(conv_id) AS owner",
        "count(*) AS n_convs",
        "bool_and(depth = length) AS is_leaf",
        "min(ref) < max(ref) AS refs_differ",
    )
    return persist_table(
        join_lookup(prefixes_df, groups_df, ["depth", "fingerprint"]).drop(
            "fingerprint"
        )
    )


def _groups_hold(members: DataFrame, turns: DataFrame) -> bool:
    """Return True if there are no hash collisions, i.e. all members of each group end in the same role and text.

    Checking the last turn is sufficient: members with equal fingerprints and equal last turns also have their parents
    in one group, and so on by induction up to the root. Groups that reference a single stored turn are skipped.
    """
    candidates_df = members.filter("refs_differ").select(*NODE_KEY, "ref").distinct()
    last_turns_df = candidates_df.join(
        turns.selectExpr("ref", "struct(role, text) AS said"), "ref"
    )
    return (
        aggregate(last_turns_df, NODE_KEY, "min(said) = max(said) AS holds")
        .filter("NOT holds")
        .count()
        == 0
    )


def _compute_end_digests(members: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each node at which a conversation ends.

    Partial SHA-256 digests cannot be merged, so the IDs are concatenated in chunks and streamed through the hash.
    """
    ends_df = members.filter("depth = length").selectExpr(
        *NODE_KEY, "conv_id", f"conv_id DIV {IDS_PER_CHUNK} AS chunk"
    )
    chunks_df = aggregate(
        ends_df,
        [*NODE_KEY, "chunk"],
        "array_join(sort_array(collect_list(conv_id)), ',') AS ids",
    )
    sorted_df = (
        chunks_df.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "chunk")
        .drop("chunk")
    )
    return sorted_df.mapInArrow(
        _digest_batches, "owner bigint, depth bigint, ends_sha256 string"
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node(
        node_key: tuple[int, int], chunks: Iterator[tuple]
    ) -> tuple[int, int, str]:
        digest = hashlib.sha256()
        for chunk_index, (*_, ids) in enumerate(chunks):
            digest.update((f",{ids}" if chunk_index else ids).encode())
        return *node_key, digest.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    node_digests = (
        hash_node(*group) for group in groupby(rows, key=lambda row: row[:2])
    )
    for output_rows in batched(node_digests, DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*output_rows)), [*NODE_KEY, "ends_sha256"])
