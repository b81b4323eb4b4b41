"""Extract collocations, such as names and fixed expressions, and rank them per language."""

from pyspark.sql import DataFrame

from tidysheets.llm.phrase_counts import count_phrases
from tidysheets.operators.combining import aggregate, join_lookup, top_per_group

SCORE_SCALE = 1_000_000

# Number of partial top-k lists merged into one at each stage of the ranking.
FAN_IN = 8


def mine_collocations(
    documents_df: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    covered_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` collocations per `lang`, with 1-based `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    See `count_phrases` for the definition of a phrase and its edge cases, and `score_phrases` for the metrics; `n` is
    the language's total word count. Score ties are broken by higher frequency, then by phrase in byte order.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    counts = count_phrases(documents_df, min_count, max_words)
    ranked_df = _top_k_per_language(
        score_phrases(counts.phrases, covered_percent),
        top,
        at_most=counts.phrases.count(),
    )
    return ranked_df.join(counts.totals, "lang").selectExpr(
        "lang",
        "CAST(position AS BIGINT) AS rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def score_phrases(phrases_df: DataFrame, covered_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases in `phrases_df` (`lang`, `phrase`, `count`), which must include their subphrases.

    A phrase with count `a` can be split into left and right parts with counts `l` and `r`. Each split scores
    floor(1,000,000 * a * a / (l * r)), which is exact for counts below 10 ** 16. The phrase gets the minimum score,
    with ties going to the first split. A phrase is dropped if a longer phrase containing it accounts for at least
    `covered_percent` percent of its occurrences.
    """
    counts_df = phrases_df.select("lang", "phrase", "count")
    candidates_df = counts_df.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    candidates_df = candidates_df.filter("size(words) > 1")

    spans_df = candidates_df.filter("size(words) > 2").selectExpr(
        "*", "explode(sequence(2, size(words) - 1)) AS width"
    )
    spans_df = spans_df.selectExpr(
        "*", "explode(sequence(1, size(words) - width + 1)) AS start"
    )
    subphrases_df = spans_df.selectExpr(
        "lang", f"{_slice_phrase('start', 'width')} AS phrase", "a"
    )
    coverage_df = aggregate(subphrases_df, ["lang", "phrase"], "max(a) AS cover")
    uncovered_df = candidates_df.join(coverage_df, ["lang", "phrase"], "left").filter(
        f"cover IS NULL OR 100 * cover < {covered_percent:d} * a"
    )

    splits_df = uncovered_df.selectExpr(
        "lang", "phrase", "a", "words", "explode(sequence(1, size(words) - 1)) AS cut"
    )
    for count_col, part_expr in (
        ("l", _slice_phrase("1", "cut")),
        ("r", _slice_phrase("cut + 1", "size(words)")),
    ):
        part_counts_df = counts_df.selectExpr(
            "lang", "phrase AS part", f"count AS {count_col}"
        )
        splits_df = join_lookup(
            splits_df.selectExpr("*", f"{part_expr} AS part"),
            part_counts_df,
            ["lang", "part"],
        ).drop("part")
    phrase_count, left_count, right_count = (
        f"CAST({count_col} AS DECIMAL(18, 0))" for count_col in "alr"
    )
    scored_df = splits_df.selectExpr(
        "*",
        f"({SCORE_SCALE} * {phrase_count} * {phrase_count}) DIV ({left_count} * {right_count}) AS score",
    )
    min_scores_df = aggregate(
        scored_df, ["lang", "phrase", "a"], "min(struct(score, cut, l, r)) AS lowest"
    )
    return min_scores_df.selectExpr(
        "lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"
    )


def _slice_phrase(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _top_k_per_language(scored_df: DataFrame, top: int, at_most: int) -> DataFrame:
    """Return the `top` rows per language using a multi-stage top-k over hash buckets of up to ~`FAN_IN * top` rows."""
    bucket_counts = [1]
    while bucket_counts[-1] * FAN_IN * top < at_most:
        bucket_counts.append(bucket_counts[-1] * FAN_IN)
    for num_buckets in reversed(bucket_counts):
        bucketed_df = scored_df.drop("position").selectExpr(
            "*", f"pmod(xxhash64(phrase), {num_buckets}) AS heat"
        )
        scored_df = top_per_group(
            bucketed_df, ["lang", "heat"], "score DESC, a DESC, phrase", top
        ).drop("heat")
    return scored_df
