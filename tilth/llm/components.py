"""Distributed connected components for graphs too large to fit on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import lookup_join
from tilth.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"

_MAX_EDGES_PER_CHUNK = 1_000_000


class UnionFind:
    """Union-find over a bounded array of nodes. Nodes are addressed by array index and may contain duplicates."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing the nodes at each pair of ``left`` and ``right`` indices."""
        pairs = self._numbers[np.stack([left, right])]
        while True:
            pairs = self._roots[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
            if not pairs.size:
                return
            np.minimum.at(self._roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its set's minimum: fewer edges than nodes, even if dense."""
        parents = self._nodes[self._roots]
        return pa.record_batch({"node": self._nodes, "parent": parents}).filter(
            parents != self._nodes
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges, chunk by chunk, with star graphs that have the same connectivity."""

    def contract_chunk(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        endpoints = np.concatenate(edge_arrays, axis=1)
        union_find = UnionFind(endpoints.ravel())
        union_find.unite(*np.arange(endpoints.size).reshape(endpoints.shape))
        return union_find.links()

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= _MAX_EDGES_PER_CHUNK:
            yield contract_chunk(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield contract_chunk(buffer)


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, is_parent)"
    )
    role_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``parent``.

    The smallest node itself is omitted. Each iteration links every node and its parents to its smallest parent's
    smallest parent, as in the star operations of Kiveris et al. (2014), so chain lengths at least halve. A node's
    children are never collected: parents are found by aggregation and looked up with a join that salts hot keys.
    """
    while True:
        edges_df = materialize(
            edges_df.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents_df = lookup_join(
            min_parents_df, min_parents_df.toDF("least", "further"), ["least"]
        )
        targets_df = grandparents_df.select(
            "node", F.coalesce("further", "least").alias("target")
        )
        relinked_df = lookup_join(edges_df, targets_df, ["node"]).select(
            F.explode(F.array("node", "parent")), "target"
        )
        edges_df = relinked_df.toDF("node", "parent").filter("node != parent")
