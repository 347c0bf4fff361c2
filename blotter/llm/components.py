"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import materialize, aggregate_for_skew_join
from blotter.sources.storage import discard


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `edge_list` to `root`, the smallest node in its component.

    Self-loops are ignored. No step increases the edge count, and a node's neighbours are only aggregated to
    their minimum, never collected.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = materialize(oriented_edges.filter("node > root").distinct(), "links")
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges), "links")
        discard(edges)
        edges = materialize(_small_star(large_star_edges).distinct(), "links")
        discard(large_star_edges)
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_find_min_neighbours(edges), "node").select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.filter("is_larger = 1 AND degree > 1").isEmpty()
