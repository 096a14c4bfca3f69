"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.combine import join_lookup
from shelfcast.scratch import stage


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable ID) for every ID connected to a smaller one.

    ``id_pairs`` is an edge list with two ID columns. The number of iterations is logarithmic in the
    component size. No iteration collects a node's adjacency list, and each one materializes its result.
    """
    endpoints = (
        F.greatest(*id_pairs.columns).alias("node"),
        F.least(*id_pairs.columns).alias("parent"),
    )
    edges = stage(
        id_pairs.select(*endpoints).filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)).distinct())
    return edges.toDF("doc_id", "component_id")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined_df = join_lookup(
        edges, _min_parents(edges).toDF("parent", "lowest"), ["parent"]
    )
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_lookup(edges, _min_parents(edges), ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "id")
    )
    violation_flags = endpoints.groupBy("id").agg(
        ((F.min("side") == 0) & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
