"""Iterative graph algorithms. Each iteration is checkpointed to shared scratch storage to survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import IterationCheckpoints, repartition_for_write


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` in hops for every reachable pair, given directed edges (`source`, `target`).

    A node reaches itself only through a cycle. Each iteration doubles the maximum path length covered.
    """
    paths = edges.select("source", "target", lit(1).alias("distance"))
    checkpoints = IterationCheckpoints("paths")
    search_depth = max_distance = 1
    while max_distance == search_depth:
        # Any shortest path longer than the search depth has a prefix that is a shortest path of exactly that length.
        prefixes = paths.filter(col("distance") == search_depth).select(
            "source", col("target").alias("via")
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"distance + {search_depth} AS distance"
        )
        extended = paths.unionByName(skew_join(prefixes, suffixes, "via").drop("via"))
        shortest = extended.groupBy("source", "target").agg(
            F.min("distance").alias("distance")
        )
        paths, max_distance = checkpoints.write_measuring(shortest, F.max("distance"))
        search_depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component, given undirected edges (`a`, `b`).

    Roots have no row of their own. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): paths shrink geometrically and the edge count never grows.
    """
    links = edges.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    checkpoints = IterationCheckpoints("links")
    links = checkpoints.write(repartition_for_write(links.distinct()))
    while not _is_star_forest(links):
        links = checkpoints.write(
            repartition_for_write(_merge_roots(_compress_paths(links)))
        )
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _compress_paths(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's own minimum root, if it has one."""
    grandparents = _min_root_per_node(links).withColumnRenamed("node", "root")
    return skew_join(links, grandparents, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _merge_roots(links: DataFrame) -> DataFrame:
    """Keep each node's minimum root and attach its other roots to that minimum."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = skew_join(links, _min_root_per_node(links), "node")
    return joined.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (id, roots)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("roots").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
