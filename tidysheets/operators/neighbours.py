"""Approximate nearest neighbour search using recursive Voronoi partitioning.

Each point is assigned to one cell, where it is a `resident`, and probes a few nearby cells; `visits` has one row
per point and probed cell. Oversized cells are split around leaders (pivots sampled from their residents) until all
cells are small. Dense regions and duplicate points simply produce more cells, and no point is left unassigned. Each
point is then compared with the residents of the cells it probes, so the cost is linear in the number of points.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidysheets.operators.combining import (
    aggregate,
    join_lookup,
    top_per_group,
    union_all,
)
from tidysheets.session import materialize, stage

CELL_SIZE = 1024
MIN_LEADERS, MAX_LEADERS = 16, 1000
VISITS_PER_TASK = 4096

# Number of child cells probed after a split, by the parent cell's residents and non-residents respectively.
RESIDENT_PROBES, VISITOR_PROBES = 6, 2


def nearest_neighbours(
    points_df: DataFrame, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return `k` approximate nearest neighbours for each point, or all other points if there are fewer.

    The input needs a unique `id` and a `vector`. The output has `id`, `peer`, their exact Euclidean `distance`,
    and `position`, the 1-based rank by ascending distance.
    """
    max_residents = points_df.count()
    visits = points_df.selectExpr(
        "id",
        "vector",
        "0L AS cell",
        "true AS resident",
        f"{max_residents}L AS residents",
        f"{max_residents}L AS visits",
    )
    leaf_dfs = []
    while max_residents > cell_size:
        leaf_dfs.append(visits.filter(f"residents <= {cell_size:d}"))
        split_df = materialize(
            _split_cells(visits.filter(f"residents > {cell_size:d}"), k, cell_size)
        )
        sizes_df = stage(
            aggregate(
                split_df,
                ["cell"],
                "count_if(resident) AS residents",
                "count(*) AS visits",
            )
        )
        visits, (max_residents,) = (
            join_lookup(split_df, sizes_df, ["cell"]),
            sizes_df.selectExpr("max(residents)").first(),
        )

    cells_df = union_all([*leaf_dfs, visits])
    candidates_df = _cogroup_by_cell(
        cells_df,
        cells_df.filter("resident"),
        partial(_search_cell, k=k),
        "id long, peer long, distance double",
    )
    return top_per_group(candidates_df, ["id"], "distance, peer", k)


def _split_cells(visits: DataFrame, k: int, cell_size: int) -> DataFrame:
    """Split each cell around sampled leaders and route its points to the nearest child cells.

    Every leader is assigned to its own cell, so probing more than `k` cells guarantees `k` other points.
    """
    probes = max(RESIDENT_PROBES, k + 1)
    num_leaders = f"least(greatest({max(MIN_LEADERS, probes)}, 4 * residents DIV {cell_size:d}), {MAX_LEADERS})"
    # Oversample by hash first, so that only a few residents need sorting to select the exact number.
    sampled_df = visits.filter(
        f"resident AND pmod(xxhash64(cell, id), residents) < 8 * {num_leaders}"
    )
    leaders = top_per_group(
        sampled_df, ["cell"], "xxhash64(id), id", MAX_LEADERS
    ).filter(f"position <= {num_leaders}")
    schema = "id long, vector array<double>, cell long, leader long, resident boolean"
    routed_df = _cogroup_by_cell(
        visits, leaders, partial(_route_to_leaders, probes=probes), schema
    )
    return routed_df.selectExpr(
        "id", "vector", "xxhash64(cell, leader) AS cell", "resident"
    )


def _cogroup_by_cell(
    visits: DataFrame,
    references_df: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each cell's visits with its few reference points, salting the key because visits per cell are unbounded."""
    num_buckets = f"ceil(visits / {VISITS_PER_TASK})"
    salted_df = visits.selectExpr(
        "cell",
        f"pmod(xxhash64(id), {num_buckets}) AS slice",
        "id",
        "vector",
        "resident",
    )
    replicated_df = references_df.selectExpr(
        "cell AS host_cell",
        f"explode(sequence(0L, {num_buckets} - 1)) AS host_slice",
        "id AS host",
        "vector AS host_vector",
    )
    return (
        salted_df.groupBy("cell", "slice")
        .cogroup(replicated_df.groupBy("host_cell", "host_slice"))
        .applyInArrow(
            lambda left, right: compare_fn(left.sort_by("id"), right.sort_by("host")),
            schema,
        )
    )


def _route_to_leaders(visits: pa.Table, leaders: pa.Table, probes: int) -> pa.Table:
    query_vectors, leader_vectors = _extract_vectors(visits, leaders)
    sq_distances = _squared_distances(query_vectors, leader_vectors)
    # Add jitter to break ties, so duplicate points are distributed across duplicate leaders.
    sq_distances += (
        np.random.default_rng(0).random(sq_distances.shape)
        * 1e-12
        * (1 + sq_distances.max(initial=0))
    )
    sq_distances[visits["id"].to_numpy()[:, None] == leaders["host"].to_numpy()] = (
        -np.inf
    )
    nearest_indices = _top_k_smallest_indices(sq_distances, probes)
    is_resident = visits["resident"].to_numpy(zero_copy_only=False)
    row_indices, ranks = np.nonzero(
        np.arange(nearest_indices.shape[1])
        < np.where(is_resident, probes, VISITOR_PROBES)[:, None]
    )
    routed = visits.select(["id", "vector", "cell"]).take(row_indices)
    return routed.append_column(
        "leader", leaders["host"].take(nearest_indices[row_indices, ranks])
    ).append_column("resident", pa.array(is_resident[row_indices] & (ranks == 0)))


def _search_cell(visits: pa.Table, residents: pa.Table, k: int) -> pa.Table:
    query_vectors, resident_vectors = _extract_vectors(visits, residents)
    query_ids = visits["id"].to_numpy()
    resident_ids = residents["host"].to_numpy()
    nearest_indices = _top_k_smallest_indices(
        _squared_distances(query_vectors, resident_vectors), k + 1
    )
    row_indices, ranks = np.nonzero(query_ids[:, None] != resident_ids[nearest_indices])
    peer_indices = nearest_indices[row_indices, ranks]
    return pa.table(
        {
            "id": query_ids[row_indices],
            "peer": resident_ids[peer_indices],
            "distance": np.linalg.norm(
                query_vectors[row_indices] - resident_vectors[peer_indices], axis=1
            ),
        }
    )


def _extract_vectors(
    visits: pa.Table, references: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    reference_vectors = (
        references["host_vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(references), -1)
    )
    return (
        visits["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, reference_vectors.shape[1]),
        reference_vectors,
    )


def _squared_distances(queries: np.ndarray, references: np.ndarray) -> np.ndarray:
    queries = queries - references[0]
    references = references - references[0]
    return (
        (queries**2).sum(axis=1)[:, None]
        - 2 * queries @ references.T
        + (references**2).sum(axis=1)
    )


def _top_k_smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` smallest values, sorted by ascending value."""
    count = min(count, values.shape[1])
    indices = np.argpartition(values, count - 1, axis=1)[:, :count]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, axis=1).argsort(axis=1), axis=1
    )
