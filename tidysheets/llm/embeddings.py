"""Exact near-duplicate detection: find all same-label embedding pairs with cosine similarity at or above a threshold.

Vectors are L2-normalized and rotated onto their principal axes, which preserves cosine similarity and concentrates the
variance in the leading dimensions. Each label's vectors are sorted along the first axis and split into tiles of bounded
size. A pair of tiles, and each pair of row blocks within it, is compared only if their ranges on that axis are close
enough to contain a match. Dot products are accumulated a few dimensions at a time. The remaining dimensions contribute
at most the product of the suffix norms, so candidates are pruned once that upper bound falls below the threshold.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.frames import persist_table
from tidysheets.llm.links import Pairs, build_spanning_forest, with_component_minimum
from tidysheets.operators.combining import aggregate, join_lookup

# A tile is replicated for every tile it is paired with, so tiles are as large as comfortably fits in task memory.
TILE_VALUES = 2**21
PATCH_ROWS = 256
DIMENSIONS_PER_STEP = 16

# Tolerance well above the rotation's rounding error. Pruning bounds include it, and pairs within it of the threshold
# are rechecked on the unrotated vectors.
EPSILON = 1e-9

# 128-bit join key for attaching results to the input rows without shuffling the vectors again.
DIGEST_EXPR = "array(xxhash64(label, vector), xxhash64(1, vector, label))"

TILE_SCHEMA = "group_id bigint, low double, high double, nodes binary, copies binary, vectors binary"


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each input row of `vec_id`, `embedding` and `label`.

    Two rows are linked if their cosine similarity, computed in double precision, is at least `threshold`. `n_links` is
    the number of other rows linked directly, `component_id` is the minimum id in the row's connected component, and
    `kept` is true if that is the row's own id.

    Only vectors with the same label and dimension are compared. A row has no links if its label is null, or if its
    vector is null, empty, all zeros or contains a null or non-finite value. Identical vectors are linked, and are
    deduplicated before comparison. Duplicate rows are preserved in the output. A row with a null id is linked as
    usual, but its `kept` is always false.

    Each task holds two tiles of `tile_values` values each, regardless of label or cluster size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "label",
        "CAST(embedding AS ARRAY<DOUBLE>) AS vector",
    )
    is_finite = "forall(vector, value -> coalesce(abs(value) < double('inf'), false))"
    is_valid = (
        f"label IS NOT NULL AND {is_finite} AND exists(vector, value -> value != 0)"
    )
    nodes_df = aggregate(
        df.filter(is_valid),
        ["label", "vector"],
        "min(vec_id) AS first",
        "count(*) AS copies",
    )
    nodes_df = persist_table(
        nodes_df.selectExpr(
            "*", f"{DIGEST_EXPR} AS digest", "monotonically_increasing_id() AS node"
        )
    )

    axes = compute_principal_axes(nodes_df)
    tiles = persist_table(
        _build_tiles(nodes_df, axes, tile_values).withColumn(
            "tile", F.monotonically_increasing_id()
        )
    )
    compare = partial(_compare_tiles, axes=axes, threshold=threshold)
    matches = persist_table(
        _candidate_tile_pairs(tiles, threshold).mapInArrow(
            compare, "node bigint, links bigint, root bigint"
        )
    )

    components = with_component_minimum(
        nodes_df, matches.selectExpr("node AS a", "root AS b")
    )
    link_counts = aggregate(matches, ["node"], "sum(links) AS links")
    results = (
        nodes_df.select("node", "digest", "copies")
        .join(components, "node")
        .join(link_counts, "node", "left")
    )
    digests_df = df.selectExpr(
        "vec_id", f"if({is_valid}, {DIGEST_EXPR}, NULL) AS digest"
    )
    return join_lookup(digests_df, results, ["digest"], "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(first, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(first, vec_id), false) AS kept",
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, ordered by descending variance.

    Only vectors with the most common dimension contribute.
    """
    dim_counts = aggregate(
        vectors.selectExpr("size(vector) AS size"), ["size"], "count(*) AS n"
    )
    dim = next((row.size for row in dim_counts.orderBy(F.desc("n"), "size").take(1)), 0)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            unit_vectors = _l2_normalize(
                _rescale(batch["vector"].flatten().to_numpy().reshape(-1, dim))
            )
            augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    if not dim:
        return np.eye(0)
    cells = (
        vectors.select("vector")
        .filter(f"size(vector) = {dim}")
        .mapInArrow(sum_moments, "cell bigint, value double")
    )
    sums = (
        aggregate(cells, ["cell"], "sum(value) AS value")
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    moments = sums.reshape(dim + 1, dim + 1) / sums[-1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1].copy()


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[Pairs, np.ndarray]:
    """Return the index pairs of unit vectors with cosine similarity >= `threshold - EPSILON`, and the similarities."""
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    products = 0
    for start in range(0, left.shape[1], DIMENSIONS_PER_STEP):
        stop = start + DIMENSIONS_PER_STEP
        products = products + left[rows, start:stop] @ right[columns, start:stop].T
        residual = np.outer(
            np.linalg.norm(left[rows, stop:], axis=1),
            np.linalg.norm(right[columns, stop:], axis=1),
        )
        is_candidate = products + residual >= threshold - EPSILON
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        products = products[row_mask][:, column_mask]
        if not len(rows):
            break
    matches = np.nonzero(products >= threshold - EPSILON)
    return (rows[matches[0]], columns[matches[1]]), products[matches]


def _build_tiles(nodes_df: DataFrame, axes: np.ndarray, tile_values: int) -> DataFrame:
    """Sort each (label, dimension) group along the first axis and split it into tiles with `low` and `high` bounds."""

    def project_first_axis(vectors: pa.Array) -> pa.Array:
        matrices = (vector.values.to_numpy()[None] for vector in vectors)
        return pa.array(
            [
                _project_onto_axes(_rescale(matrix), axes[:, :1])[0, 0]
                for matrix in matrices
            ],
            pa.float64(),
        )

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["group_id"].to_numpy(), prepend=-1))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
            )

    def serialize_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        metadata = {
            "group_id": tile["group_id"][:1],
            "low": tile["leading"][:1],
            "high": tile["leading"][-1:],
        }
        columns = {
            "nodes": tile["node"],
            "copies": tile["copies"],
            "vectors": tile["vector"].flatten(),
        }
        return pa.record_batch(
            metadata
            | {name: [values.to_numpy().tobytes()] for name, values in columns.items()}
        )

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_by_group(batches), key=lambda chunk: chunk["group_id"][0].as_py()
        ):
            remainder = []
            for chunk in group:
                rows, step = pa.concat_batches([*remainder, chunk]), max(
                    tile_values // chunk["size"][0].as_py(), 1
                )
                cutoff = rows.num_rows - rows.num_rows % step
                yield from (
                    serialize_tile(rows[start : start + step])
                    for start in range(0, cutoff, step)
                )
                remainder = [rows[cutoff:]] if cutoff < rows.num_rows else []
            yield from map(serialize_tile, remainder)

    sized_df = nodes_df.withColumn("size", F.size("vector"))
    df = join_lookup(
        sized_df,
        aggregate(sized_df, ["label", "size"], "min(node) AS group_id"),
        ["label", "size"],
    )
    df = df.drop("label", "first").withColumn(
        "leading", F.arrow_udf(project_first_axis, "double")("vector")
    )
    sort_keys = ["group_id", "leading", "node"]
    # Use one range partition per nearly full tile, or more if there would be too few tile pairs to occupy all cores.
    (total_values,) = sized_df.selectExpr("coalesce(sum(size), 0)").first()
    num_cores = sized_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_values / (0.9 * tile_values)), math.isqrt(2 * num_cores)
    )
    return (
        df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(split_into_tiles, TILE_SCHEMA)
    )


def _candidate_tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the `left` and `right` tiles of each pair that may contain a match. `right` is null for a self-pair."""
    radius = _max_distance(threshold)
    ranges = tiles.select("group_id", "tile", "low", "high")
    in_range = f"a.group_id = b.group_id AND a.tile <= b.tile AND greatest(a.low - b.high, b.low - a.high) <= {radius}D"
    pairs = ranges.alias("a").join(ranges.alias("b"), F.expr(in_range))
    pairs = pairs.selectExpr(
        "a.tile AS left_tile", "nullif(b.tile, a.tile) AS right_tile"
    )
    for side in ("left", "right"):
        payloads = tiles.selectExpr(
            f"tile AS {side}_tile", f"struct(nodes, copies, vectors) AS {side}"
        )
        pairs = join_lookup(pairs, payloads, [f"{side}_tile"], "left")
    return pairs.select("left", "right")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, yield the matched nodes with their linked row count (`links`) and local component `root`."""
    for left, right in (
        pair for batch in batches for pair in zip(batch["left"], batch["right"])
    ):
        tiles = [left, right] if right.is_valid else [left]
        nodes, copies, vectors = (
            np.concatenate(
                [np.frombuffer(tile[name].as_buffer(), dtype) for tile in tiles]
            )
            for name, dtype in (
                ("nodes", np.int64),
                ("copies", np.int64),
                ("vectors", np.float64),
            )
        )
        left_size, link_counts = left["nodes"].as_buffer().size // 8, np.zeros(
            len(nodes), np.int64
        )

        def count_links(edges: Iterator[Pairs]) -> Iterator[Pairs]:
            for src, dst in edges:
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                yield src, dst

        edges = _find_edges(
            _rescale(vectors.reshape(len(nodes), -1)), left_size, axes, threshold
        )
        members, roots = build_spanning_forest(len(nodes), count_links(edges))
        root_ids = nodes.copy()
        root_ids[members] = nodes[roots]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": root_ids}
        ).filter(link_counts > 0)


def _find_edges(
    vectors: np.ndarray, left_size: int, axes: np.ndarray, threshold: float
) -> Iterator[Pairs]:
    """Yield edges between the first `left_size` vectors and the rest, or among all vectors if there is only one tile."""
    rotated = _project_onto_axes(vectors, axes)
    for left_start in range(0, left_size, PATCH_ROWS):
        left = rotated[left_start : min(left_start + PATCH_ROWS, left_size)]
        for right_start in range(
            left_start if left_size == len(vectors) else left_size,
            len(vectors),
            PATCH_ROWS,
        ):
            right = rotated[right_start : right_start + PATCH_ROWS]
            if max(
                right[0, 0] - left[-1, 0], left[0, 0] - right[-1, 0]
            ) > _max_distance(threshold):
                continue
            (rows, columns), cosines = find_similar_pairs(left, right, threshold)
            rows = rows + left_start
            columns = columns + right_start
            is_edge = rows < columns
            for i in np.flatnonzero(is_edge & (cosines < threshold + EPSILON)):
                u, v = vectors[rows[i]], vectors[columns[i]]
                is_edge[i] = u @ v / math.sqrt((u @ u) * (v @ v)) >= threshold
            yield rows[is_edge], columns[is_edge]


def _max_distance(threshold: float) -> float:
    """Return the maximum Euclidean distance between linked unit vectors, which also bounds their gap on any axis."""
    return math.sqrt(2 - 2 * threshold + 2 * EPSILON)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize vectors and project them onto `axes`.

    Vectors of a different dimension are only normalized, which makes pruning less effective but keeps results exact.
    """
    return (
        _l2_normalize(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _l2_normalize(vectors)
    )
