"""Helpers for reading input streams, starting streaming queries and replaying a stored table as a stream."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidysheets.functions.text import array_of
from tidysheets.session import stage
from tidysheets.sources.compaction import compact
from tidysheets.sources.files import list_folder_numbers
from tidysheets.sources.inputs import SCHEMAS, read_input
from tidysheets.sources.lake import Lake
from tidysheets.sources.table import Table

BatchHandler = Callable[[DataFrame, int], None]

MAX_BATCH_BYTES = 256 * 2**30
BATCHES_PER_COMPACTION = 16


class ChangedInputError(RuntimeError):
    """Raised when rows previously replayed into a lake are missing from the input."""


def read_input_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read Parquet files under `folder` recursively as a stream, using the schema of input table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return reader.parquet(folder)


def start_query(
    stream: DataFrame,
    batch_handler: BatchHandler,
    lake: Lake,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that triggers every `interval` or, if unset, processes available data and stops."""
    writer = stream.writeStream.foreachBatch(batch_handler).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{name}"
    ).start()


def compact_periodically(batch_id: int, *tables: Table) -> None:
    """Compact `tables` every `BATCHES_PER_COMPACTION` batches so streaming appends do not accumulate small files."""
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        for table in tables:
            compact(table)


def replay_input(
    data_dir: str,
    name: str,
    lake: Lake,
    start_stream: Callable[[DataFrame], StreamingQuery],
    deliveries: int,
    mixed_by: str | None = None,
) -> None:
    """Replay input table `name` through a query in `deliveries` parts, split by arrival date or a hash of `mixed_by`.

    The query starts after each delivery and stops once it has caught up, as it would under a scheduler, so every
    delivery after the first restarts from the checkpoint. Later replays into the same lake deliver only new rows.
    A stream cannot retract rows, so `ChangedInputError` is raised if delivered rows are missing from the input.
    """
    if deliveries < 1:
        raise ValueError("deliveries must be at least 1")
    spark = lake.spark
    folder = f"{lake.root}/feeds/{name}"
    input_df = read_input(spark, data_dir, name)
    existing_paths = [
        f"{folder}/delivery_{number}"
        for number in list_folder_numbers(spark, folder, "delivery_")
    ]
    if existing_paths:
        delivered_df = spark.read.schema(input_df.schema).parquet(*existing_paths)
        if not delivered_df.exceptAll(input_df).isEmpty():
            raise ChangedInputError(
                f"{folder} holds rows that {data_dir} lacks. Replay into a new lake."
            )
        input_df = stage(input_df.exceptAll(delivered_df))
        if input_df.isEmpty():
            start_stream(read_input_stream(spark, folder, name)).awaitTermination()
            return
    hash_predicates = [
        f"pmod(xxhash64({mixed_by}), {deliveries:d}) = {part}"
        for part in range(deliveries)
    ]
    for number, predicate in enumerate(
        (
            hash_predicates
            if mixed_by
            else _build_arrival_predicates(input_df, deliveries)
        ),
        start=len(existing_paths),
    ):
        input_df.filter(predicate).write.parquet(f"{folder}/delivery_{number}")
        start_stream(read_input_stream(spark, folder, name)).awaitTermination()


def _build_arrival_predicates(df: DataFrame, num_parts: int) -> list[str]:
    """Build SQL predicates that split rows by arrival date. Exact quantiles over days are cheap and deterministic."""
    day_expr = "unix_date(CAST(received_at AS DATE))"
    fractions = array_of(f"{part / num_parts}D" for part in range(num_parts + 1))
    (quantiles,) = df.selectExpr(f"percentile({day_expr}, {fractions})").first()
    boundaries = [round(quantile) for quantile in quantiles or [0] * (num_parts + 1)]
    return [
        f"{day_expr} >= {start} AND {day_expr} < {end}"
        for start, end in pairwise([*boundaries[:-1], boundaries[-1] + 1])
    ]
