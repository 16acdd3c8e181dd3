"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than its diameter.
The edge count never increases, and no step collects a node's adjacency list.
"""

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
    when,
)

from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.storage.workspace import materialize


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Root nodes have no row of their own. The result is materialized under ``scratch_dir``.
    """
    edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges, scratch_dir)
    lookup = SkewAwareLookup(edges)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges, lookup), lookup), scratch_dir
        )
    return edges


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame, lookup: SkewAwareLookup) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    joined = lookup.join(
        edges, _smallest_neighbours(edges, "root"), ["root"], ["node"], "left"
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, lookup: SkewAwareLookup) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = lookup.join(edges, _smallest_neighbours(edges, "node"), ["node"], ["root"])
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("edges")
    )
    return degrees.filter((col("has_root") == 1) & (col("edges") > 1)).isEmpty()
