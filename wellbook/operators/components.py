"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of
a chain, and adjacency lists are never collected, so high-degree nodes are safe. Between iterations
each batch of edges is contracted locally, which resolves most small components immediately.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from wellbook.functions.reshape import explode_variants
from wellbook.operators.joins import lookup
from wellbook.storage.scratch import materialize, materialize_to_parquet


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node id in it."""
    # Nodes with similar ids tend to be linked, so sorting co-locates whole components in one batch.
    links = materialize(
        _contract_batches(
            _orient_edges(edges, src_col, dst_col).orderBy("parent", "node")
        )
    )
    while not _is_star_forest(links):
        links = materialize_to_parquet(
            _contract_batches(_small_star(materialize(_large_star(links))))
        )
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Direct edges from larger ``node`` to smaller ``parent``, without duplicates or self-loops."""
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    ]
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_parents(edges), ["node"])
    members = joined.select(explode(array("node", "parent")).alias("member"), "lowest")
    return _orient_edges(members, "member", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or points directly to exactly one root."""
    endpoints = explode_variants(
        [
            {"end": col("node"), "is_child": True},
            {"end": col("parent"), "is_child": False},
        ]
    )
    is_unconverged = bool_or("is_child") & (count("*") > 1)
    nodes = (
        edges.select(endpoints).groupBy("end").agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Use union-find to replace each Arrow batch of edges with stars connecting the same nodes."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents.clear()
            for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            yield pa.record_batch(
                [list(parents), list(map(find_root, parents))], schema=batch.schema
            )

    return edges.mapInArrow(contract, edges.schema)
