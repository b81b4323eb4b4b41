"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees (Yianilos, SODA 1993).

A tree partitions fingerprints by their distance to a vantage point. By the triangle inequality, the distances of a
matching pair differ by at most the search radius, so only fingerprints in a band around the split can match across it.
The top levels run in Spark and replicate the band to both sides, producing overlapping shards that cover every pair.
Each task then builds the lower levels of the tree on its own shard.

Distances between random 64-bit values are so concentrated that a four-bit band would contain most of them. The search
therefore uses two trees, each covering half of the bits: a pair that differs in at most 4 bits differs in at most 2
bits of the low half or at most 1 bit of the high half. Candidates are verified on all 64 bits, and no pair is missed.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.links import Pairs, build_spanning_forest
from tidysheets.operators.combining import aggregate, join_lookup, union_all

SHARD_SIZE = 250_000
MIN_DEPTH = 3
LEAF_PAIRS = 2**16

LOW_32_BITS_MASK = 2**32 - 1

# Fraction of random 32-bit values at the median distance from a vantage point, i.e. a band's share per bit of width.
BAND_SHARE = 0.14


class TreeSpec(NamedTuple):
    """A tree's bit mask and its search radius (maximum Hamming distance) on the masked bits."""

    mask: int
    radius: int


def plan_trees(max_distance: int) -> list[TreeSpec]:
    """Return two tree specs that together cover every pair differing in at most `max_distance` bits."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    return [
        TreeSpec(LOW_32_BITS_MASK, max_distance // 2),
        TreeSpec(~LOW_32_BITS_MASK, max(max_distance - 1, 0) // 2),
    ]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the unique pairs `a < b` of the distinct `node` values that differ in at most `max_distance` bits."""
    pairs = _search_shards(fingerprints, max_distance, shard_size, contract=False)
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as `find_close_pairs`.

    Each shard yields fewer edges than it has fingerprints.
    """
    return _search_shards(fingerprints, max_distance, shard_size, contract=True)


def _search_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int, contract: bool
) -> DataFrame:
    trees = plan_trees(max_distance)

    def search_shard(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["node"].to_numpy())
        pair_batches = _find_pairs_in_shard(
            values, trees[shard["tree"][0].as_py()], max_distance
        )
        if contract:
            pair_batches = [build_spanning_forest(len(values), pair_batches)]
        left, right = (
            np.concatenate(endpoints)
            for endpoints in zip((np.arange(0), np.arange(0)), *pair_batches)
        )
        return pa.table({"a": values[left], "b": values[right]})

    shards = _tile_oversized_shards(
        _route_to_shards(fingerprints.select("node"), trees, shard_size), shard_size
    )
    return shards.groupBy("tree", "shard", "low_tile", "high_tile").applyInArrow(
        search_shard, "a bigint, b bigint"
    )


def _route_to_shards(
    fingerprints: DataFrame, trees: list[TreeSpec], shard_size: int
) -> DataFrame:
    """Emit each fingerprint once per shard it belongs to. Tree nodes on the same level share a vantage point."""
    count = fingerprints.count()
    depths = [_depth(count, tree, shard_size) for tree in trees]
    vantage_points = [
        node for (node,) in fingerprints.orderBy(F.xxhash64("node")).take(max(depths))
    ]
    distance_exprs = [
        [
            f"bit_count((node ^ {vantage_point}L) & {tree.mask}L)"
            for vantage_point in vantage_points[:depth]
        ]
        for tree, depth in zip(trees, depths)
    ]
    median_exprs = [
        f"median({distance})"
        for level_exprs in distance_exprs
        for distance in level_exprs
    ]
    splits = iter(
        fingerprints.selectExpr(*median_exprs).first() if median_exprs else ()
    )

    routed_dfs = []
    for tree_idx, (tree, level_exprs) in enumerate(zip(trees, distance_exprs)):
        df = fingerprints.selectExpr(f"{tree_idx} AS tree", "0L AS shard", "node")
        for distance in level_exprs:
            inner_max = int(next(splits)) + tree.radius // 2
            sides = f"sequence(int({distance} > {inner_max}), int({distance} > {inner_max - tree.radius}))"
            df = df.selectExpr("*", f"explode({sides}) AS side")
            df = df.selectExpr("tree", "2 * shard + side AS shard", "node")
        routed_dfs.append(df)
    return union_all(routed_dfs)


def _depth(count: int, tree: TreeSpec, shard_size: int) -> int:
    """Estimate the tree depth needed to reduce `count` random fingerprints to `shard_size` per shard."""
    branch_fraction = min((1 + BAND_SHARE * tree.radius) / 2, 0.75)
    return max(
        MIN_DEPTH, math.ceil(math.log(shard_size / max(count, 1), branch_fraction))
    )


def _tile_oversized_shards(routed: DataFrame, shard_size: int) -> DataFrame:
    """Hash-partition oversized shards into tiles to search pairwise, as no vantage point can split a dense cluster."""
    tile_counts = aggregate(
        routed, ["tree", "shard"], f"ceil(count(*) / {shard_size:d}) AS tiles"
    ).filter("tiles > 1")
    df = join_lookup(routed, tile_counts, ["tree", "shard"], "left").fillna(
        {"tiles": 1}
    )
    df = df.selectExpr(
        "*",
        "pmod(xxhash64(node), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    return df.selectExpr(
        "tree",
        "shard",
        "least(own, other) AS low_tile",
        "greatest(own, other) AS high_tile",
        "node",
    )


def _find_pairs_in_shard(
    fingerprints: np.ndarray, tree: TreeSpec, max_distance: int
) -> Iterator[Pairs]:
    """Yield the indices of close pairs. Each stack entry compares a branch with itself (`None`) or another branch."""
    values = fingerprints.view(np.uint64)
    masked = (fingerprints & tree.mask).view(np.uint64)
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(values)), None)]
    while stack:
        left, right = stack.pop()
        candidates = left if right is None else right
        if len(left) * len(candidates) <= LEAF_PAIRS:
            is_close = (
                np.bitwise_count(values[left, None] ^ values[candidates])
                <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), len(candidates))
            pair_mask = rows < columns if right is None else slice(None)
            yield left[rows[pair_mask]], candidates[columns[pair_mask]]
            continue
        if len(candidates) > len(left):
            left, right = right, left
        vantage_point = masked[left[rng.integers(len(left))]]
        distances = np.bitwise_count(masked[left] ^ vantage_point)
        split = min(int(np.median(distances)), int(distances.max()) - 1)
        if split < 0:
            first, second = np.array_split(left, 2)
            stack += [(first, right), (second, right)] + [(first, second)] * (
                right is None
            )
            continue
        inner, outer, inner_band, outer_band = _split_branches(
            left, distances, split, tree.radius
        )
        if right is None:
            stack += [(inner, None), (outer, None), (inner_band, outer_band)]
        else:
            right_parts = _split_branches(
                right,
                np.bitwise_count(masked[right] ^ vantage_point),
                split,
                tree.radius,
            )
            stack += [
                (inner, right_parts[0]),
                (outer, right_parts[1]),
                (inner_band, right_parts[3]),
                (outer_band, right_parts[2]),
            ]


def _split_branches(
    indices: np.ndarray, distances: np.ndarray, split: int, radius: int
) -> list[np.ndarray]:
    """Return the inner and outer branches, then the band of each that is close enough to match across the split."""
    is_inner = distances <= split
    in_band = (distances > split - radius) & (distances <= split + radius)
    return [
        indices[is_inner],
        indices[~is_inner],
        indices[is_inner & in_band],
        indices[~is_inner & in_band],
    ]
