"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tidysheets.llm import prefix_trie
from tidysheets.llm.prefix_trie import build_prefix_trie
from tidysheets.llm.queries import conversation_trie
from tidysheets.llm.sequence_hash import SequenceHash

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def conversations(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie(rows, splice=lambda conv_id: (None, 0)) -> list[tuple]:
    """Compute the expected trie nodes by materializing each spliced conversation and indexing all its prefixes."""
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        if conv_id is not None:
            turns_by_conv[conv_id].append((role or "", text or ""))
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id in sorted(turns_by_conv):
        base_id, prefix_length = splice(conv_id)
        spliced_turns = (
            *turns_by_conv.get(base_id, [])[:prefix_length],
            *turns_by_conv[conv_id][prefix_length:],
        )
        terminal_ids[spliced_turns].append(str(conv_id))
        for depth in range(len(spliced_turns) + 1):
            ids_by_prefix[spliced_turns[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_bytes[node] += (len(ids_by_prefix[node]) - 1) * len(
                node[-1][1].encode()
            )
            child_counts[node[:-1]] += 1
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_bytes[node[:-1]] += saved_bytes[node]
    return [
        (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, len(ids))
        + (
            child_counts[node],
            leaf_counts[node],
            saved_bytes[node],
            sha256(",".join(terminal_ids[node])),
        )
        for node, ids in ids_by_prefix.items()
    ]


def make_edge_case_chats() -> list[tuple]:
    """Return rows with few distinct turns, null and tied turn numbers, and one skewed chat with a third of the rows."""
    rng = random.Random(5)
    texts = [None, "", "a", "é🛢"]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 0, None]),
            rng.choice(["user", "user", None]),
            rng.choice(texts),
        )
        for conv_id in rng.sample(range(-20, 150), 120)
        for turn in range(rng.randint(1, 6))
    ]
    long_chat = [
        (200, turn // 2 * 10**15, "user", rng.choice(texts)) for turn in range(220)
    ]
    shifted_boundary = [
        (301, 0, "ab", "c"),
        (302, 0, "a", "bc"),
        (None, 0, "user", "a"),
    ]
    large_turns = [
        (conv_id, 0, "user", "x" * 300_000 + suffix)
        for conv_id, suffix in ((310, "a"), (311, "a"), (312, "b"))
    ]
    return [*rows, *rows[:15], *long_chat, *shifted_boundary, *large_turns]


def test_small_trie_matches_hand_computed_nodes(spark):
    rows = [
        (9, 0, "user", "hé"),
        (9, 1, "bot", "yes"),
        (10, 0, "user", "hé"),
        (10, 1, "bot", "yes"),
    ]
    trie = build_prefix_trie(
        conversations(spark, [*rows, (2, 5, "user", "hé"), (2, 7, "bot", "no")])
    )
    assert_same_rows(
        trie.nodes(),
        [
            (2, 0, None, 3, 1, 2, 9, sha256("")),
            (2, 1, 2, 3, 2, 2, 9, sha256("")),
            (2, 2, 2, 1, 0, 1, 0, sha256("2")),
            (9, 2, 2, 2, 0, 1, 3, sha256("9,10")),
        ],
    )
    assert_same_rows(
        trie.node_turns(),
        [(2, 1, 3, "user", "hé"), (2, 2, 1, "bot", "no"), (9, 2, 2, "bot", "yes")],
    )


def test_spliced_edge_case_chats_match_reference_across_segments_and_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "IDS_PER_CHUNK", 8)
    monkeypatch.setattr(prefix_trie, "DIGESTS_PER_BATCH", 7)
    rows = make_edge_case_chats()
    conflicting_columns = ["ref", "depth", "splice", "base", "fingerprint", "a.b c"]
    chats_df = conversations(spark, rows).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in conflicting_columns)
    )
    base_id = F.expr("if(conv_id % 7 = 0, 200, conv_id - pmod(conv_id, 3))")
    trie = build_prefix_trie(chats_df, base_id, F.col("conv_id") % 8)
    expected = reference_trie(
        rows, lambda c: (c - c % 3 if c % 7 else 200, c % 8 if c > 0 else 0)
    )
    assert_same_rows(trie.nodes(), expected)


def test_fingerprint_collisions_are_detected_and_retried_with_wider_hash(
    spark, monkeypatch
):
    outcomes, verify = [], prefix_trie._groups_hold
    monkeypatch.setattr(
        prefix_trie,
        "_groups_hold",
        lambda *tables: outcomes.append(verify(*tables)) or outcomes[-1],
    )
    rows = [row for row in make_edge_case_chats() if row[0] != 200]
    trie = build_prefix_trie(
        conversations(spark, rows), hashing=SequenceHash(lanes=1, prime=1009)
    )
    assert outcomes[0] is False
    assert_same_rows(trie.nodes(), reference_trie(rows))


def test_conversations_empty_after_splicing_end_at_root(spark):
    chats_df = conversations(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    assert to_tuples(build_prefix_trie(chats_df, F.lit(99), F.lit(3)).nodes()) == [
        (1, 0, None, 2, 0, 1, 0, sha256("1,2"))
    ]
    with pytest.raises(ValueError, match="together"):
        build_prefix_trie(chats_df, head=F.lit(3))


def test_empty_input_produces_no_nodes(spark):
    assert build_prefix_trie(conversations(spark, [])).nodes().collect() == []


def test_fingerprint_concatenation_is_associative_and_supports_prefix_removal(spark):
    hasher = SequenceHash()
    a, b, c = (hasher.single(f"'{item}'") for item in "abc")
    ab = hasher.joined(a, "1", b)
    bc = hasher.joined(b, "1", c)
    invariants = [
        f"{hasher.joined(ab, '2', c)} = {hasher.joined(a, '1', bc)}",
        f"{hasher.rest(hasher.joined(ab, '2', c), a, '1')} = {bc}",
        f"{hasher.joined(hasher.empty(), '0', a)} = {hasher.joined(a, '1', hasher.empty())}",
        f"{ab} != {hasher.joined(b, '1', a)}",
    ]
    assert all(spark.range(1).selectExpr(*invariants).first())


def test_sample_data_matches_reference_trie(spark, sample_dir):
    rows = to_tuples(pq.read_table(f"{sample_dir}/conversations.parquet"))
    expected = reference_trie(
        rows,
        lambda conv_id: (conv_id - conv_id % 5, zlib.crc32(str(conv_id).encode()) % 9),
    )
    assert_same_rows(conversation_trie(spark, sample_dir), expected)
