"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.operators.joins import lookup
from trovemark.runtime import materialise, materialise_to_parquet


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    both_directions = F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")))
    return edges.filter(a != b).select(F.inline(both_directions)).distinct()


def _relabel(df: DataFrame, node_col: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    joined = lookup(
        df, node_mapping.toDF(node_col, "_merged").hint("merge"), [node_col]
    )
    return joined.withColumn(node_col, F.coalesce("_merged", node_col)).drop("_merged")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to another node.

    Each iteration reseeds a hash and merges every node into the lowest-hashed node in its
    neighbourhood. This shrinks any graph by a constant fraction on average, so even a long chain
    takes a logarithmic number of iterations. Fully contracted components drop out along the way.

    Nothing accumulates across iterations: no join is broadcast, and edges are written to Parquet.
    A checkpoint would inherit its joins' size estimate, whose digit count triples every iteration.
    """
    edges = materialise_to_parquet(_symmetrise_edges(edges))
    node_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(node_mappings))
        has_lower_neighbour = F.min(F.xxhash64(seed, "b")) < F.xxhash64(seed, "a")
        representative = F.when(
            has_lower_neighbour, F.min_by("b", F.xxhash64(seed, "b"))
        ).otherwise(F.col("a"))
        node_mapping = materialise(edges.groupBy("a").agg(representative.alias("b")))
        node_mappings.append(node_mapping)
        contracted = _relabel(_relabel(edges, "a", node_mapping), "b", node_mapping)
        edges = materialise_to_parquet(
            contracted.filter(F.col("a") != F.col("b")).distinct()
        )

    labels = edges
    for node_mapping in reversed(node_mappings):
        labels = _relabel(node_mapping, "b", labels)
    return labels.toDF("node", "component")
