"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.llm.documents import stored
from mintcurve.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a ``left``/``right`` edge list to ``root``, its component's minimum id.

    Root nodes have no output row. Adjacency lists are never collected, and a long chain converges
    in a number of iterations roughly logarithmic in its length.
    """
    directed_edges = stored(
        edges.filter(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("root"),
        )
        .distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = stored(_small_star(stored(_large_star(directed_edges))))
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0
