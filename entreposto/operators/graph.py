"""Graph algorithms whose number of passes is logarithmic in the length of the longest path."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from entreposto.operators.joins import lookup
from entreposto.operators.slices import ROWS_PER_SLICE, map_slices, get_slice_count
from entreposto.scratch import materialize


def find_roots(links: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Link every node of a forest directly to its root, using pointer jumping.

    ``links`` and the result have one ``(node, parent)`` row per non-root node, with
    ``parent < node``. Paths are compressed within each slice and then halved by a self-join. Nodes
    that already point to their root are excluded from later passes, so each pass does less work.
    """
    num_slices = get_slice_count(links, rows_per_slice)
    links = _link_to_slice_roots(links, num_slices)
    if num_slices == 1:
        return links
    links = materialize(links)
    compressed = materialize(_replace_with_parent(links, "parent", links))
    resolved = compressed.filter(~col("_moved")).select("node", "parent")
    ancestors = find_roots(compressed.filter("_moved"), rows_per_slice)
    return resolved.unionByName(
        _replace_with_parent(ancestors, "parent", resolved).drop("_moved")
    )


def connected_components(
    edges: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Find the connected components of an undirected graph given as ``(a, b)`` edges.

    Returns ``(node, parent)``, where the parent is the component's smallest node, which has no row
    of its own. Each iteration links every node to its smallest neighbour and contracts the
    resulting trees to their roots, until the remaining edges fit in one slice. Any two iterations
    at least halve the number of nodes.
    """
    links = materialize(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .distinct()
    )
    if get_slice_count(links, rows_per_slice) == 1:
        return materialize(_link_to_slice_roots(links, 1))
    min_neighbours = materialize(
        links.groupBy("node").agg(F.min("parent").alias("parent"))
    )
    roots = materialize(find_roots(min_neighbours, rows_per_slice))
    contracted = _replace_with_parent(
        _replace_with_parent(links.toDF("a", "b"), "a", roots), "b", roots
    )
    components = connected_components(contracted, rows_per_slice)
    return materialize(
        components.unionByName(
            _replace_with_parent(roots, "parent", components).drop("_moved")
        )
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each ``left[i]`` and ``right[i]`` in place (vectorized union-find).

    Before and after the call, ``labels`` maps each index to the smallest index in its component.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def _replace_with_parent(rows: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    """Replace the node in ``node_col`` with its parent; ``_moved`` flags whether it had one."""
    parents = links.select(col("node").alias(node_col), col("parent").alias("_parent"))
    updates = {
        node_col: coalesce("_parent", node_col),
        "_moved": col("_parent").isNotNull(),
    }
    return lookup(rows, parents, node_col).withColumns(updates).drop("_parent")


def _link_to_slice_roots(links: DataFrame, num_slices: int) -> DataFrame:
    """Link each node to the smallest node it is connected to within its slice."""
    links = links.select("node", "parent")
    return map_slices(links, num_slices, _find_local_roots, links.schema)


def _find_local_roots(links: pa.Table) -> pa.Table:
    nodes = (
        pa.chunked_array(links["node"].chunks + links["parent"].chunks).unique().sort()
    )
    labels = np.arange(len(nodes))
    merge_labels(
        labels,
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in links.columns),
    )
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "parent": nodes.take(labels[non_roots])}
    )
