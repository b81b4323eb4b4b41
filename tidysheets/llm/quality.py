"""Text quality filtering with fixed heuristic rules and the distance to per-language reference profiles.

Each language's reference profile is fitted on the corpus and holds two distributions: character classes and most
common words. A document is compared with both by Jensen-Shannon distance, which ranges from 0 for identical
histograms to 1 for disjoint ones. The character distance detects symbol runs, all-caps text and tables. The word
distance detects menus and keyword lists, which lack stop words.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.frames import TEXT, persist_table, with_text_fields
from tidysheets.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    lengths_to_span_indices,
    rebatch,
    splitmix64,
    split_words,
    unpack_binary_array,
)
from tidysheets.operators.combining import aggregate, top_per_group

# Character classes, defined by UTF-8 leading byte. All other characters fall into an extra catch-all class.
CHARACTER_CLASSES = {
    "space": b" \t\n\x0b\x0c\r",
    "symbol": b"#*$%&|<>",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "punctuation": b".,;:'\"()-\xc2\xe2",
    "exclamation": b"!?",
    "accented": bytes(range(0xC3, 0xCE)),
    "other_script": bytes([*range(0xCE, 0xE2), *range(0xE3, 0xEE)]),
}
NUM_CLASSES = len(CHARACTER_CLASSES) + 1
SPACE, SYMBOL = 0, 1

# Leading and trailing punctuation to strip when normalizing words.
OUTER_PUNCTUATION = ".,;:!?'\"()¿¡«»“”‘’"

# Upper bounds of the frequency rank bands. The word histogram has one bin per band, plus one for all other words.
RANK_BANDS = (1, 3, 7, 15, 31, 63)

# Approximate language-independent baseline for prose: the shares of character class groups (the remainder forms an
# implicit last group), and the shares of the rank bands, which are roughly equal by Zipf's law.
PROSE_CLASS_SHARES = {
    ("space", "lower", "accented", "other_script"): 0.93,
    ("upper",): 0.025,
    ("punctuation",): 0.035,
}
PROSE_BAND_SHARES = (*[0.06] * len(RANK_BANDS), 0.64)

# Reference profiles are serialized to every task, at about 1 KB each.
MAX_REFERENCES = 50_000

REPEAT_WINDOW = 5
SHARE_STEPS = 1000

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, char_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of its
    words are in repeated n-grams.

    Histograms of short texts are noisy, so each distance threshold applies only from a minimum length (`guard_chars`
    or `guard_words`), and each histogram is smoothed with a prior of that many characters or words from the reference.

    A reference fitted on few documents is unreliable for documents with a different label. For those, both thresholds
    are reduced by the fraction `guard_documents / n_documents`, minus the same fraction for the largest reference.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.28
    max_word_distance: float = 0.2
    guard_chars: int = 200
    guard_words: int = 40
    guard_documents: int = 10


class LanguageProfile(NamedTuple):
    """A language's reference profile: `char_shares` per class, `common_words` by rank, and `word_shares` per band."""

    n_documents: int
    char_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray

    def distances_from_prose(self) -> tuple[float, float]:
        """Return the character and word distances to the prose baseline. These are large for mostly non-prose labels."""
        class_shares = dict(zip(CHARACTER_CLASSES, self.char_shares))
        observed = [sum(map(class_shares.get, group)) for group in PROSE_CLASS_SHARES]
        expected = list(PROSE_CLASS_SHARES.values())
        return (
            jensen_shannon_distance(
                *(
                    np.append(shares, max(1 - sum(shares), 0))
                    for shares in (observed, expected)
                )
            ),
            jensen_shannon_distance(self.word_shares, np.array(PROSE_BAND_SHARES)),
        )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: dict[str, LanguageProfile] | None = None,
) -> DataFrame:
    """Add quality metrics and a `kept` flag. If `references` is not given, they are fitted on the documents.

    - `n_words`, split on ASCII whitespace, and `word_chars`, the number of code points in those words;
    - `n_symbols`, the number of characters in `#*$%&|<>`, and `n_dup_lines`, non-blank lines equal to an earlier one;
    - `n_repeat_words`, the number of words covered by a 5-gram that occurs more than once in the text;
    - `base_failed`, and `char_distance` and `word_distance` to the best-matching reference.

    A document is evaluated against the reference for its `lang`, which rejects everything if its own character
    distribution is too far from the prose baseline. Any other reference can also accept the document, provided both
    of that reference's distributions are close to the baseline. As a result, a wrong or null label does not cause prose
    to be rejected, and a low-quality reference cannot accept documents with other labels. Ties go to the first reference.

    A document with no applicable reference, such as one in an unprofiled language, is checked against the base rules
    only and has null distances. A null text has no words and therefore fails. Rows are evaluated independently, no ID
    is required, and texts are never shuffled.
    """
    references = (
        fit_language_profiles(documents, rules) if references is None else references
    )
    evaluate_batch = partial(_evaluate_texts, rules=rules, references=references)
    return with_text_fields(
        documents, evaluate_batch, METRICS_SCHEMA, F.col("lang").cast("string")
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, preserving the input schema."""
    wrapped_df = documents.select("text", "lang", F.struct("*").alias("document"))
    return evaluate_quality(wrapped_df, rules).filter("kept").select("document.*")


def fit_language_profiles(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageProfile]:
    """Fit a reference profile per language on all documents that pass the base rules, with no minimum sample size.

    Each character class share is the median across documents, which makes it robust to low-quality outliers. Profiles
    are ordered by descending document count. Raises `ValueError` if there are more than `MAX_REFERENCES` labels, which
    is several times the number of existing languages.
    """
    texts_df = documents.filter("lang IS NOT NULL").selectExpr(
        "CAST(lang AS STRING) AS lang", f"{TEXT} AS text"
    )
    counts_df = texts_df.mapInArrow(
        partial(_count_profile_stats, rules=rules),
        "lang string, word string, class int, step int, n bigint",
    )
    counts_df = persist_table(
        aggregate(counts_df, ["lang", "word", "class", "step"], "sum(n) AS n")
    )

    sum_exprs = (
        f"sum(if(class = {SPACE}, n, 0)) AS size",
        "sum(if(class IS NULL, n, 0)) AS words",
    )
    lang_totals = (
        aggregate(counts_df, ["lang"], *sum_exprs)
        .orderBy(F.desc("size"), "lang")
        .take(MAX_REFERENCES + 1)
    )
    if len(lang_totals) > MAX_REFERENCES:
        raise ValueError(
            f"lang has more than {MAX_REFERENCES} values. Does it hold languages?"
        )
    medians = aggregate(
        counts_df.filter("class IS NOT NULL"),
        ["lang", "class"],
        "percentile(step, 0.5, n) AS step",
    )
    top_words = top_per_group(
        counts_df.filter("word != ''"), ["lang"], "n DESC, word", RANK_BANDS[-1]
    )
    medians, top_words = _collect_by_language(medians, "class"), _collect_by_language(
        top_words, "position"
    )

    references = {}
    for lang, n_documents, total_words in lang_totals:
        class_medians, word_rows = (
            np.array([row.step for row in medians[lang]]),
            top_words[lang],
        )
        band_shares = (
            np.bincount(
                _rank_to_band(np.arange(len(word_rows))),
                [row.n for row in word_rows],
                len(RANK_BANDS),
            )
            / total_words
        )
        word_shares = np.append(band_shares, max(1 - band_shares.sum(), 0))
        references[lang] = LanguageProfile(
            n_documents,
            class_medians / max(class_medians.sum(), 1),
            [row.word for row in word_rows],
            word_shares,
        )
    return references


def jensen_shannon_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the square root of the base-2 Jensen-Shannon divergence between each row of `shares` and `reference`."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(
        np.maximum(
            entropy((shares + reference) / 2)
            - (entropy(shares) + entropy(reference)) / 2,
            0,
        )
    )


def _collect_by_language(df: DataFrame, order: str) -> dict[str, list]:
    rows_by_lang = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row[order]):
        rows_by_lang[row.lang].append(row)
    return rows_by_lang


def _evaluate_texts(
    texts: pa.Array,
    langs: pa.Array,
    rules: QualityRules,
    references: dict[str, LanguageProfile],
) -> dict:
    words = split_words(texts)
    class_counts = _count_char_classes(texts)
    n_repeat_words = _count_repeated_words(words)
    n_chars = class_counts.sum(axis=1)
    base_failed = _fails_base_rules(words.counts, n_repeat_words, rules)

    normalized_vocab = _normalize_words(words.vocabulary)
    text_indices = lengths_to_span_indices(words.counts)
    labels = np.array(langs.to_pylist(), object)
    thresholds = np.array([[rules.max_char_distance], [rules.max_word_distance]])
    meets_min_length = np.array(
        [n_chars >= rules.guard_chars, words.counts >= rules.guard_words]
    )
    max_documents = max(
        (reference.n_documents for reference in references.values()), default=1
    )

    accepted = np.zeros(len(texts), bool)
    best_score = np.full(len(texts), np.inf)
    best_distances = np.zeros((2, len(texts)))
    for lang, reference in references.items():
        sample_size_penalty = rules.guard_documents * (
            1 / reference.n_documents - 1 / max_documents
        )
        has_prose_chars, has_prose_words = (
            np.array(reference.distances_from_prose()) <= thresholds.ravel()
        )
        penalty = np.where(
            labels == lang,
            0,
            sample_size_penalty if has_prose_chars and has_prose_words else np.inf,
        )
        if (penalty > 1).all():
            continue
        ranks = pc.index_in(
            normalized_vocab, pa.array(reference.common_words, pa.string())
        ).fill_null(RANK_BANDS[-1])
        band_counts = _build_histograms(
            text_indices,
            _rank_to_band(ranks.to_numpy())[words.codes],
            len(texts),
            len(RANK_BANDS) + 1,
        )
        char_distance = _smoothed_distance(
            class_counts, reference.char_shares, rules.guard_chars
        )
        word_distance = _smoothed_distance(
            band_counts, reference.word_shares, rules.guard_words
        )
        distances = np.array([char_distance, word_distance])
        passes = has_prose_chars & (
            (distances / thresholds * meets_min_length).max(axis=0) + penalty <= 1
        )
        score = np.where(
            penalty > 1, np.inf, (distances / thresholds).max(axis=0) + penalty
        )
        is_better = np.where(passes == accepted, score < best_score, passes)
        best_distances = np.where(is_better, distances, best_distances)
        best_score = np.where(is_better, score, best_score)
        accepted |= passes
    has_reference = np.isfinite(best_score) & np.array(
        [label is None or label in references for label in labels], bool
    )
    return {
        "n_words": words.counts,
        "word_chars": n_chars - class_counts[:, SPACE],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": np.array(
            list(
                map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
            ),
            np.int64,
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "char_distance": pa.array(best_distances[0], mask=~has_reference),
        "word_distance": pa.array(best_distances[1], mask=~has_reference),
        "kept": ~base_failed & (~has_reference | accepted),
    }


def _count_profile_stats(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield per-language counts of normalized words, and of documents by character class and quantized share."""
    for batch in rebatch(batches):
        words = split_words(batch["text"])
        class_counts = _count_char_classes(batch["text"])
        is_valid = ~_fails_base_rules(
            words.counts, _count_repeated_words(words), rules
        ) & (words.counts > 0)
        langs = batch["lang"].dictionary_encode()
        normalized_vocab = _normalize_words(words.vocabulary).dictionary_encode()
        lang_codes = langs.indices.to_numpy().astype(np.int64)

        lang_word_keys = (
            np.repeat(lang_codes << 32, words.counts)
            | normalized_vocab.indices.to_numpy()[words.codes]
        )
        lang_word_keys, counts = np.unique(
            lang_word_keys[np.repeat(is_valid, words.counts)], return_counts=True
        )
        nulls = pa.nulls(len(counts), pa.int32())
        lang = langs.dictionary.take(lang_word_keys >> 32)
        word = normalized_vocab.dictionary.take(lang_word_keys & 0xFFFFFFFF)
        yield pa.record_batch(
            {"lang": lang, "word": word, "class": nulls, "step": nulls, "n": counts}
        )

        quantized_shares = np.rint(
            SHARE_STEPS
            * class_counts[is_valid]
            / class_counts[is_valid].sum(axis=1, keepdims=True)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": langs.dictionary.take(
                    np.repeat(lang_codes[is_valid], NUM_CLASSES)
                ),
                "word": pa.nulls(quantized_shares.size, word.type),
                "class": np.tile(
                    np.arange(NUM_CLASSES, dtype=np.int32), len(quantized_shares)
                ),
                "step": quantized_shares.ravel(),
                "n": np.ones(quantized_shares.size, np.int64),
            }
        )


def _fails_base_rules(
    n_words: np.ndarray, n_repeat_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _smoothed_distance(
    counts: np.ndarray, reference: np.ndarray, prior_weight: int
) -> np.ndarray:
    smoothed = counts + prior_weight * reference
    return jensen_shannon_distance(
        smoothed / np.maximum(smoothed.sum(axis=1, keepdims=True), 1), reference
    )


def _build_histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        row_indices * n_bins + bin_indices, minlength=n_rows * n_bins
    ).reshape(n_rows, n_bins)


def _rank_to_band(ranks: np.ndarray) -> np.ndarray:
    return np.searchsorted(RANK_BANDS, ranks, side="right")


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation. Words that still contain non-letters become empty strings."""
    trimmed = pc.utf8_lower(pc.utf8_trim(vocabulary, OUTER_PUNCTUATION))
    return pc.if_else(pc.utf8_is_alpha(trimmed), trimmed, "")


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per character class."""
    membership = np.zeros((256, NUM_CLASSES))
    for class_index, leading_bytes in enumerate(CHARACTER_CLASSES.values()):
        membership[list(leading_bytes), class_index] = 1
    membership[:, -1] = 1 - membership.sum(axis=1)
    membership[0x80:0xC0] = 0  # Ignore UTF-8 continuation bytes.
    data, offsets = unpack_binary_array(texts)
    counts = [
        np.bincount(data[start:end], minlength=256) @ membership
        for start, end in zip(offsets, offsets[1:])
    ]
    return np.array(counts, np.int64).reshape(-1, NUM_CLASSES)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by an n-gram repeated in that text. N-grams are compared by 64-bit hash."""
    text_indices = lengths_to_span_indices(words.counts)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW
        <= lengths_to_offsets(words.counts)[text_indices + 1]
    )
    ngram_hashes = splitmix64(text_indices[starts].astype(np.uint64))
    for offset in range(REPEAT_WINDOW):
        ngram_hashes = splitmix64(
            ngram_hashes + words.codes[starts + offset].astype(np.uint64)
        )
    sorted_hashes = np.sort(ngram_hashes)
    is_duplicate = pc.is_in(
        ngram_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    ).to_numpy(zero_copy_only=False)
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts[is_duplicate] + offset] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))
