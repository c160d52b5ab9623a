"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count, and the number of steps is logarithmic even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from changeloom.llm.lookups import LookupTable
from changeloom.sources.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node reachable over undirected edges `a`, `b`.

    Roots themselves have no row. Self-loops, duplicate edges and edges with a null endpoint are
    ignored.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    edges = materialize(input_edges.filter("a != b").select(*endpoints).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = LookupTable(min_neighbours, ["root"]).join_to(edges, "node")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = LookupTable(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )
    neighbour_edges = (
        min_neighbours.join_to(edges, "root")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return min_neighbours.rows.union(neighbour_edges).toDF("node", "root").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("leaf"), count("*").alias("n")
    )
    return degrees.filter("leaf = 1 AND n > 1").isEmpty()
