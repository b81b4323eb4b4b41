"""Line-level deduplication across documents, for menus, licences, footers and the like. Runs entirely in the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.frames import ROW_KEY, persist_table
from tidysheets.operators.combining import aggregate, join_lookup

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove repeated lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Lines are split on line feeds and normalised for comparison by trimming ASCII whitespace and lowercasing A to Z. If
    a normalised line has at least `min_length` characters and occurs in at least `min_documents` documents, every
    occurrence is dropped. With `keep_first`, the document with the smallest id keeps all of its occurrences.

    All rows are returned, even if all of their lines are dropped. A null text counts as one empty line and is returned
    as an empty string. Rows that share an id count as one document. Rows with a null id do not count towards
    `min_documents`, but their repeated lines are still removed.

    Each line is hashed once, to 128 bits. The hashes are pre-aggregated before the shuffle, so very frequent lines do
    not cause skew. The texts are shuffled once, to join them with the line positions to drop.
    """
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n", -1)
    # Project the row key separately: in the same projection as the generator, it would be recomputed for every line.
    keyed_df = documents.select(F.expr(ROW_KEY).alias("row"), "text")
    exploded_df = keyed_df.select("row", F.posexplode(lines).alias("position", "line"))
    trimmed_df = exploded_df.withColumn(
        "line", F.btrim("line", F.lit(ASCII_WHITESPACE))
    ).filter(F.length("line") >= min_length)
    normalized_df = trimmed_df.withColumn(
        "line", F.translate("line", ascii_uppercase, ascii_lowercase)
    )
    hashed_df = persist_table(
        normalized_df.selectExpr(
            "row", "position", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
        )
    )

    doc_counts_df = aggregate(
        hashed_df,
        ["high", "low"],
        "count(DISTINCT row.doc_id) AS holders",
        "min(row.doc_id) AS first",
    )
    repeated_df = join_lookup(
        hashed_df,
        doc_counts_df.filter(f"holders >= {min_documents:d}"),
        ["high", "low"],
    )
    if keep_first:
        repeated_df = repeated_df.filter("NOT row.doc_id <=> first")
    dropped_positions_df = aggregate(
        repeated_df, ["row"], "collect_set(position) AS dropped"
    )

    rows_df = documents.select(
        F.expr(ROW_KEY).alias("row"), F.struct("*").alias("document")
    )
    rows_df = join_lookup(rows_df, dropped_positions_df, ["row"], "left").selectExpr(
        "document",
        "coalesce(dropped, array()) AS dropped",
        "split(coalesce(document.text, ''), '\\n', -1) AS lines",
    )
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    cleaned_document = (
        F.col("document")
        .withField("text", F.expr(f"array_join({kept_lines_sql}, '\\n')"))
        .withField("n_lines", F.size("lines").cast("bigint"))
        .withField("n_dropped", F.size("dropped").cast("bigint"))
    )
    return rows_df.select(F.inline(F.array(cleaned_document)))


def strip_repeated_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Like `drop_repeated_lines`, but return only the input columns."""
    wrapped_df = documents.select("doc_id", "text", F.struct("*").alias("document"))
    cleaned_df = drop_repeated_lines(wrapped_df, min_documents, min_length)
    return cleaned_df.select(
        F.inline(F.array(F.col("document").withField("text", F.col("text"))))
    )
