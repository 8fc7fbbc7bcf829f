"""Connected components over a distributed edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.llm.joins import with_group_aggregates
from hypsotile.operators.skew import salted_join
from hypsotile.sources.parquet import materialize_as_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge connects a ``child`` to a smaller ``parent``. Alternating large-star and small-star
    steps (Kiveris et al., 2014) converge in a polylogarithmic number of iterations and never
    increase the edge count. Each iteration is materialized to shared storage.
    """
    edges = materialize_as_table(
        edges.select("child", "parent", F.lit(True).alias("moved")).distinct()
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize_as_table(_small_star(_large_star(edges)))
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack((nodes, nodes[roots]))[:, nodes != nodes[roots]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return salted_join(edges, grandparents, ["parent"], "child", "left").select(
        "child",
        F.coalesce("grandparent", "parent").alias("parent"),
        F.isnotnull("grandparent").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to the child's smallest parent."""
    with_min_parent = with_group_aggregates(
        edges, "child", "parent", F.min("parent").alias("smallest")
    )
    needs_relink = F.col("parent") != F.col("smallest")
    relinked = with_min_parent.select(
        F.when(needs_relink, F.col("parent")).otherwise(F.col("child")).alias("child"),
        F.col("smallest").alias("parent"),
        (needs_relink | F.col("moved")).alias("moved"),
    )
    return relinked.groupBy("child", "parent").agg(F.max("moved").alias("moved"))
