"""Connected components of a similarity graph: edges are contracted within each task, then merged across the cluster."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.components import connected_components

Pairs = tuple[np.ndarray, np.ndarray]

MAX_PAIRS_IN_MEMORY = 2**20


def build_spanning_forest(num_nodes: int, pair_batches: Iterable[Pairs]) -> Pairs:
    """Return fewer than `num_nodes` edges over `range(num_nodes)` with the same components as `pair_batches`."""
    roots = np.arange(num_nodes)
    buffer = []
    num_buffered = 0
    for pairs in pair_batches:
        buffer.append(pairs)
        num_buffered += len(pairs[0])
        if num_buffered >= MAX_PAIRS_IN_MEMORY:
            _union_pairs(roots, buffer)
            buffer, num_buffered = [], 0
    _union_pairs(roots, buffer)
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]


def with_component_minimum(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum `first` in its connected component. `edges` has columns `a` and `b`."""
    components_df = nodes.join(connected_components(edges), "node", "left")
    components_df = components_df.selectExpr(
        "node", "first", "coalesce(root, node) AS root"
    )
    component_min_df = aggregate(components_df, ["root"], "min(first) AS first")
    return join_lookup(components_df.drop("first"), component_min_df, ["root"]).drop(
        "root"
    )


def _union_pairs(roots: np.ndarray, pairs: list[Pairs]) -> None:
    """Union the pairs in place, linking larger roots to smaller ones until every node points to its set's minimum."""
    if not pairs:
        return
    left, right = map(np.concatenate, zip(*pairs))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
