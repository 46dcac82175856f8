"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). In practice it converges in a logarithmic number of iterations, even
for long chains. Minimum neighbours are found by aggregation, so high-degree nodes are not a
bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per node, with ``parent`` set to the minimum node in its component.

    ``edges`` has ``node`` and ``parent`` columns. The minimum node itself has no output row.
    """
    oriented_edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    scratch = Scratch(edges.sparkSession)
    edges = scratch.materialize(_remove_self_loops(oriented_edges))
    while not _is_star_forest(edges):
        with scratch as previous_scratch:
            scratch = Scratch(edges.sparkSession)
            edges = scratch.materialize(
                _small_star(_large_star(edges, previous_scratch))
            )
    return edges


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reattach each node to its parent's minimum neighbour."""
    # Spark can split the skewed join on a high-degree node only if both sides are plain scans.
    grandparents = scratch.materialize(_get_min_parents(edges)).withColumnRenamed(
        "node", "parent"
    )
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all of its parents to its minimum parent."""
    endpoints = F.explode(F.array("node", "parent")).alias("node")
    joined = edges.join(_get_min_parents(edges), "node")
    return _remove_self_loops(joined.select(endpoints, F.col("least").alias("parent")))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()
