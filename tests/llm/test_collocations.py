import random
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_matches_reference_sql, assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    read_stored_documents,
)
from tidysheets.llm import phrase_counts
from tidysheets.llm.collocations import mine_collocations, score_phrases
from tidysheets.llm.phrase_counts import count_phrases
from tidysheets.llm.queries import phrase_collocations


def reference_counts(rows, max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def reference_collocations(
    rows, min_count: int, max_words: int, top: int
) -> list[tuple]:
    result = []
    for lang, counts in reference_counts(rows, max_words).items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            longer[start : start + width]
            for longer in candidates
            for width in range(2, len(longer))
            for start in range(len(longer) - width + 1)
            if 100 * counts[longer] >= 50 * counts[longer[start : start + width]]
        }
        total_words, scored = (
            sum(count for phrase, count in counts.items() if len(phrase) == 1),
            [],
        )
        for phrase in candidates - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left_count, right_count = min(
                (10**6 * counts[phrase] ** 2 // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    left_count,
                    right_count,
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return result


def make_mixed_rows() -> list[tuple]:
    """Generate synthetic texts plus edge-case and duplicate rows.

    The vocabulary is small so that many phrase counts fall near the threshold.
    """
    rng = random.Random(2)
    vocabulary = ["a", "B", "b", "é", "É", "🛢", "￿", "x y", *"cdefghijklmn"]
    separators = [" "] * 25 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(vocabulary, range(20, 0, -1), k=rng.randint(1, 90))
        )
        for _ in range(150)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "en", "", "und", None]))
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    return [*rows, *rows[:5], (None, "a b " * 30, "rare")]


@pytest.mark.parametrize(
    "shards, max_slot_bits", [(3, 20), (2, 6)], ids=["roomy", "crowded"]
)
def test_counts_are_exact_despite_hash_collisions(
    spark, monkeypatch, shards, max_slot_bits
):
    monkeypatch.setattr(phrase_counts, "PHRASES_PER_BUCKET", 50_000)
    monkeypatch.setattr(phrase_counts, "COUNTERS_PER_FOLD", 500)
    monkeypatch.setattr(phrase_counts, "COUNTERS_PER_ROW", 300)
    rows = make_mixed_rows()
    result = count_phrases(
        documents(spark, rows),
        3,
        3,
        shards,
        block_bytes=1500,
        max_slot_bits=max_slot_bits,
    )
    expected = [
        (lang, " ".join(phrase), count)
        for lang, counts in reference_counts(rows, 3).items()
        for phrase, count in counts.items()
        if count >= 3
    ]
    assert_same_rows(result.phrases.select("lang", "phrase", "count"), expected)


def test_longer_phrases_start_mid_cycle_to_share_scans_across_lengths(spark):
    rows = [(doc_id, "a b c. " * 5 + f"once{doc_id} a", "en") for doc_id in range(12)]
    result = count_phrases(documents(spark, rows), min_count=5, shards=4, block_bytes=1)
    expected_last_steps = {"a": 3, "b": 3, "c": 3, "a b": 4, "b c": 4, "a b c": 5}
    assert (
        dict(to_tuples(result.phrases.select("phrase", "last_step")))
        == expected_last_steps
    )
    assert result.steps == 6, "three passes, one for each length, would take twelve"


def test_multi_round_top_k_matches_reference_on_edge_cases(spark):
    rows = make_mixed_rows()
    result_df = mine_collocations(
        documents(spark, rows, clashing=True), min_count=2, max_words=4, top=30
    )
    assert_same_rows(
        result_df, reference_collocations(rows, min_count=2, max_words=4, top=30)
    )


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    large_count = 10**15
    counts = {
        "p": large_count + 1,
        "q": large_count + 1,
        "p q": large_count,
        "x": 40,
        "y": 99,
        "z": 32,
        "x y": 25,
        "y z": 20,
        "x y z": 10,
    }
    phrases_df = spark.createDataFrame(
        [("en", *item) for item in counts.items()], ["lang", "phrase", "count"]
    )
    assert_same_rows(
        score_phrases(phrases_df).drop("lang"),
        [
            ("p q", large_count, large_count + 1, large_count + 1, 999_999),
            ("x y", 25, 40, 99, 157_828),
            ("x y z", 10, 40, 20, 125_000),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .,", "en")]], ids=["no rows", "no words"]
)
def test_returns_no_collocations_when_input_has_no_words(spark, rows):
    assert mine_collocations(documents(spark, rows)).collect() == []


def test_sample_ranking_matches_python_and_sql_references(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_stored_documents(sample_dir)
    ]
    result_df = phrase_collocations(spark, sample_dir)
    assert_matches_reference_sql(phrase_collocations, result_df, sample_dir)
    assert_same_rows(
        result_df, reference_collocations(rows, min_count=10, max_words=3, top=2000)
    )
