"""Corpus operators with their production settings, each exposed as a function of `(spark, data_dir)`.

Large text or token id columns in an operator's output are replaced with checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysheets.llm.collocations import mine_collocations
from tidysheets.llm.embeddings import find_embedding_duplicates
from tidysheets.llm.frames import is_held_out, read_table
from tidysheets.llm.interpolation import score_documents
from tidysheets.llm.language import fit_language_model, identify_language
from tidysheets.llm.lines import drop_repeated_lines
from tidysheets.llm.packing import pack_documents
from tidysheets.llm.pieces import encode_pieces
from tidysheets.llm.prefix_trie import build_prefix_trie
from tidysheets.llm.quality import evaluate_quality
from tidysheets.llm.simhash import find_near_duplicate_groups
from tidysheets.llm.token_shards import write_token_shards
from tidysheets.llm.urls import ALLOW, BLOCK, UrlFilter, create_rule_table
from tidysheets.session import new_scratch_path

# URL filter rules for the crawl, as (verdict, host, path) tuples.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an interpolated trigram model trained with a 10% holdout."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~is_held_out(10)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back each document's position and token id checksum."""
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        end_id=0,
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512, 1,024 and 2,048 tokens and return the position of each piece."""
    return with_piece_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), end_id=1)
    )


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    position_cols = ["sequence_id", "offset", "window", "step_id"]
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        *position_cols
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents (lowest id wins); return drop counts and a checksum of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents=2, min_length=10
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and per-language reference check."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return evaluate_quality(documents).drop("text", "lang")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.93, and its resulting duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def dropout_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE dropout, and whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        dropout=0.1,
        seed=0,
    )
    return encoded.selectExpr(
        "doc_id", "piece_ids", "size(piece_ids) AS n_pieces", "lossless"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(5)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, among those occurring at least 10 times."""
    documents = read_table(spark, data_dir, "documents")
    return mine_collocations(
        documents, min_count=10, max_words=3, covered_percent=50, top=2000
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix trie nodes, where each conversation inherits up to 8 turns from the first in its group of 5."""
    base_id = F.expr("conv_id - conv_id % 5")
    prefix_len = F.expr("crc32(CAST(CAST(conv_id AS STRING) AS BINARY)) % 9")
    return build_prefix_trie(
        read_table(spark, data_dir, "conversations"), base_id, prefix_len
    ).nodes()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict (`allow` if none matches)."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return UrlFilter(create_rule_table(spark, URL_RULES)).judge(pages).drop("url")
