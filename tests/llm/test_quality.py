import math
import statistics
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, to_records, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
    tokenize_words,
)
from tidysheets.llm.quality import (
    CHARACTER_CLASSES,
    OUTER_PUNCTUATION,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)
from tidysheets.llm.queries import quality_verdicts

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_DOCS = [
    (1000 + seed, generate_text(seed, lang=lang), lang)
    for seed, lang in enumerate(["en", "fr"] * 30)
]


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_and_verdicts_agree_with_labels(spark, sample_dir):
    verdicts = to_records(quality_verdicts(spark, sample_dir))
    expected = [
        reference_metrics(row["doc_id"], row["text"])
        for row in read_stored_documents(sample_dir)
    ]
    assert_same_rows(
        [tuple(row[name] for name in BASE_COLUMNS) for row in verdicts], expected
    )
    assert not any(row["kept"] for row in verdicts if row["base_failed"])
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    base_passed_rows = [row for row in verdicts if not row["base_failed"]]
    kept_by_label = [
        [row["kept"] for row in base_passed_rows if labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    ]
    assert np.mean(kept_by_label[0]) < 0.25 and np.mean(kept_by_label[1]) > 0.99


def test_computes_metrics_for_edge_case_rows_and_overwrites_conflicting_column(spark):
    evaluated_df = evaluate_quality(
        documents(spark, make_edge_case_rows() + CLEAN_DOCS, clashing=True).selectExpr(
            "*", "'old' AS KEPT"
        )
    )
    assert (
        evaluated_df.columns.count("kept") == 1
        and "KEPT" not in evaluated_df.columns
        and "a.b c" in evaluated_df.columns
    )
    assert_same_rows(
        evaluated_df.select(BASE_COLUMNS),
        [reference_metrics(*row[:2]) for row in make_edge_case_rows() + CLEAN_DOCS],
    )


def test_drops_junk_and_keeps_prose_regardless_of_language_label(spark):
    # Synthetic junk: symbol spam, all-caps text, and a keyword list with no stop words.
    keywords = " ".join(
        word for word in tokenize_words(generate_text(7, 300)) if len(word) > 4
    )
    junk_texts = [
        generate_text(5).replace(" ", "$$$ "),
        generate_text(6).upper().replace(" ", "!! "),
        keywords,
    ]
    valid_rows = [
        (1, generate_text(201), "fr"),
        (2, generate_text(202, lang="fr"), None),
        (4, keywords[:150], "en"),
    ]
    valid_rows += [(3, generate_text(203, lang="de"), "rare")]
    input_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *valid_rows,
            (9, junk_texts[0], "odd"),
            *((10, text, "en") for text in junk_texts),
        ],
        True,
    )
    input_df = input_df.selectExpr("*", "'mine' AS kept")
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(row[0], "mine") for row in CLEAN_DOCS + valid_rows],
    )


def test_language_profile_is_robust_to_one_third_junk(spark):
    junk_rows = [
        (seed, generate_text(seed).replace(" ", "### "), "en") for seed in range(15)
    ]
    profile = fit_language_profiles(documents(spark, CLEAN_DOCS + junk_rows))["en"]
    assert set(profile.common_words[:4]) == {"the", "of", "and", "to"}
    assert profile.char_shares[1] == 0 and profile.word_shares.sum() == pytest.approx(1)


def test_drops_junk_regardless_of_language_sample_size(spark):
    sizes = [4, 19, 20]
    rows = [
        (100 * size + seed, generate_text(seed, lang="fr"), f"size {size}")
        for size in sizes
        for seed in range(size)
    ]
    # One synthetic junk document per language label.
    junk_rows = [
        (-size, generate_text(size, lang="fr").replace(" ", "$$$ "), f"size {size}")
        for size in sizes
    ]
    assert_same_rows(
        drop_low_quality(documents(spark, rows + junk_rows)).select("doc_id"),
        [row[:1] for row in rows],
    )


def test_fits_a_profile_for_each_of_three_hundred_languages(spark):
    rows = [(seed, generate_text(seed, 40), f"dialect {seed}") for seed in range(300)]
    assert set(fit_language_profiles(documents(spark, rows))) == {
        lang for *_, lang in rows
    }


def make_junk_texts(seeds: range) -> list[str]:
    """Return three synthetic junk texts per seed: symbol spam, all-caps text and a keyword list."""
    generators = (
        lambda seed: generate_text(seed).replace(" ", "$$$ "),
        lambda seed: generate_text(seed).upper().replace(" ", "!! "),
        lambda seed: " ".join(
            word for word in tokenize_words(generate_text(seed, 300)) if len(word) > 4
        ),
    )
    return [generate(seed) for seed in seeds for generate in generators]


def test_junk_dominated_labels_do_not_let_other_junk_pass(spark):
    junk_label_rows = [
        (-1, text, f"junk {index % 3}")
        for index, text in enumerate(make_junk_texts(range(100, 140)))
    ]
    junk_rows = [
        (-2, text, lang) for text in make_junk_texts(range(7)) for lang in ("en", None)
    ]
    filtered_df = drop_low_quality(
        documents(
            spark,
            [
                *CLEAN_DOCS,
                *junk_label_rows,
                *junk_rows,
                (1, generate_text(201), "junk 0"),
            ],
        )
    )
    assert_same_rows(
        filtered_df.filter("doc_id != -1").select("doc_id"),
        [(1,), *(row[:1] for row in CLEAN_DOCS)],
    )


def test_distances_and_verdicts_match_python_reference(spark):
    def count_char_classes(text: str) -> list[int]:
        return [
            *(
                sum(char.encode()[0] in members for char in text)
                for members in CHARACTER_CLASSES.values()
            ),
            0,
        ]

    def normalize_words(text: str) -> list[str]:
        return [word.strip(OUTER_PUNCTUATION).lower() for word in tokenize_words(text)]

    def count_rank_buckets(words: list[str]) -> list[int]:
        bucket_counts = Counter(
            (common_words.index(word) + 1).bit_length() if word in common_words else 7
            for word in words
        )
        return [bucket_counts[bucket] for bucket in range(1, 8)]

    def smoothed_js_distance(
        counts: list[int], baseline: list[float], prior_weight: int
    ) -> float:
        baseline = [value / sum(baseline) for value in baseline]
        smoothed = [
            (count + prior_weight * share) / (sum(counts) + prior_weight)
            for count, share in zip(counts, baseline)
        ]
        return math.sqrt(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in zip(smoothed, baseline)
                for p in pair
                if p
            )
            / 2
        )

    texts = (
        [generate_text(seed, 15 + 9 * seed) for seed in range(25)]
        + make_junk_texts(range(2))
        + [generate_text(9, lang="fr")]
    )
    all_words = [word for text in texts for word in normalize_words(text)]
    word_counts = Counter(filter(str.isalpha, all_words))
    common_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:63]
    quantized_shares = [
        [round(1000 * count / len(text)) for count in count_char_classes(text)]
        for text in texts
    ]
    char_baseline = list(map(statistics.median, zip(*quantized_shares)))
    word_baseline = count_rank_buckets(all_words)
    expected = []
    for doc_id, text in enumerate(texts):
        char_distance = smoothed_js_distance(
            count_char_classes(text), char_baseline, 200
        )
        word_distance = smoothed_js_distance(
            count_rank_buckets(normalize_words(text)), word_baseline, 40
        )
        is_kept = (len(text) < 200 or char_distance <= 0.28) and (
            len(normalize_words(text)) < 40 or word_distance <= 0.2
        )
        expected.append((doc_id, char_distance, word_distance, is_kept))
    evaluated_df = evaluate_quality(
        documents(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])
    )
    assert_same_rows(
        evaluated_df.select("doc_id", "char_distance", "word_distance", "kept"),
        expected,
    )


def test_short_text_is_scored_against_closest_profile(spark):
    profiles = fit_language_profiles(documents(spark, CLEAN_DOCS))
    short_text_df = documents(
        spark,
        [(1, " ".join(tokenize_words(generate_text(300, lang="fr"))[:25])[:190], None)],
    )
    best_distance, french_distance, english_distance = (
        evaluate_quality(
            short_text_df, references={lang: profiles[lang] for lang in langs}
        )
        .first()
        .word_distance
        for langs in (["en", "fr"], ["fr"], ["en"])
    )
    assert best_distance == french_distance < english_distance


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    distances = jensen_shannon_distance(
        np.array([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 0.557923, 1], abs=1e-6)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, generate_text(1), None), (3, "", "en")]]
)
def test_falls_back_to_base_rules_without_profiles(spark, rows):
    actual = to_tuples(
        evaluate_quality(documents(spark, rows)).select(
            "doc_id", "char_distance", "kept"
        )
    )
    assert sorted(actual) == [(row[0], None, row[0] == 2) for row in rows]
