"""Pre-ingestion checks on the downloaded workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.text import array_of, comma_join, quote
from tidysheets.jobs import job
from tidysheets.model import DATASETS, DIESEL, HEADERS, OIL, Dataset
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.session import materialize
from tidysheets.sources.inputs import read_input
from tidysheets.sources.workbooks import decode_workbooks


@job
def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every downloaded workbook with its readability, its record counts and the file it duplicates, if any.

    `first_copy_id` is the earliest download with identical content, or the row's own id for a first occurrence.
    Files are matched by SHA-256, and each is read and hashed once.
    """

    def record_count_expr(dataset: Dataset) -> str:
        return f"if(error IS NULL, coalesce(get(caches, {dataset.cache_idx}).record_count, 0), NULL)"

    files = read_input(spark, data_dir, "workbooks").selectExpr(
        "workbook_id",
        "file_name",
        "received_at",
        "content",
        "sha2(content, 256) AS digest",
    )
    files_with_size = files.selectExpr(
        "*", "CAST(length(content) AS BIGINT) AS size_bytes"
    )
    metadata = decode_workbooks(files_with_size, with_records=False).selectExpr(
        "workbook_id",
        "file_name",
        "received_at",
        "size_bytes",
        "error IS NULL AS readable",
        "array_size(caches) AS caches",
        f"{record_count_expr(OIL)} AS oil_records",
        f"{record_count_expr(DIESEL)} AS diesel_records",
        "digest",
    )
    metadata = materialize(metadata)
    first_copies = aggregate(
        metadata.filter("digest IS NOT NULL"),
        ["digest"],
        "min(struct(received_at, workbook_id)).workbook_id AS first_copy_id",
    )
    return join_lookup(metadata, first_copies, ["digest"], "left").drop(
        "digest", "received_at"
    )


@job
def cache_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: oil and diesel caches whose headers differ from the expected seventeen in name or order.

    Fields are loaded by header name, so one that is `missing` or renamed would silently load as nulls. `extra`
    lists the unexpected headers, and `reordered` is true if the expected ones are out of order.
    """
    workbooks = read_input(spark, data_dir, "workbooks").select(
        "workbook_id", "content"
    )
    stack_args = comma_join(
        f"{quote(dataset.name)}, get(caches, {dataset.cache_idx})"
        for dataset in DATASETS
    )
    caches = decode_workbooks(workbooks, with_records=False).selectExpr(
        "workbook_id", f"stack({len(DATASETS)}, {stack_args}) AS (dataset, cache)"
    )
    expected = array_of(map(quote, HEADERS))
    return caches.filter(f"cache.headers != {expected}").selectExpr(
        "workbook_id",
        "dataset",
        f"array_except({expected}, cache.headers) AS missing",
        f"array_except(cache.headers, {expected}) AS extra",
        f"array_intersect(cache.headers, {expected}) != array_intersect({expected}, cache.headers) AS reordered",
        "cache.record_count AS records",
    )
