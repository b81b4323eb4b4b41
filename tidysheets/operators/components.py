"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Both steps reconnect a node's
neighbours to the minimum node in its neighbourhood, which collapses a path of any length into a star in a logarithmic
number of iterations. Neither step collects a node's adjacency list in one task or increases the edge count.
"""

from pyspark.sql import DataFrame

from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `a`, `b`, map each `node` to `root`, the minimum node of its component. Roots have no row."""
    star_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _has_converged(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    return star_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(edges, ["node"], "min(root) AS least").withColumnRenamed(
        "node", "root"
    )
    return join_lookup(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = join_lookup(
        edges, aggregate(edges, ["node"], "min(root) AS least"), ["node"]
    )
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_member)"
    )
    degrees = aggregate(
        endpoints, ["end"], "count_if(is_member) AS roots", "count(*) AS links"
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
