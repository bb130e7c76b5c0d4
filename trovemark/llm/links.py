"""Build connected components of documents from candidate lists without materialising every pair.

Long lists are hashed into buckets, and each pair of buckets is a *tile*: a bounded unit of work
that any task can process. A tile emits one row per linked node, with the number of documents it
links to and a representative node from its component.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.llm.slabs import Columns
from trovemark.operators.components import connected_components
from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import materialise, max_shuffle_partitions

LINK_REPORT_SCHEMA = "node bigint, leader bigint, links bigint"


def build_pair_tiles(
    entries: DataFrame, keys: Sequence[str], item: Column, bucket_size: int
) -> DataFrame:
    """Return one row per tile: its ``keys`` and the sorted item arrays ``left`` and ``right``.

    Each array holds up to roughly ``bucket_size`` items. Every pair of items with equal keys is
    covered by exactly one tile: either one item on each side, or both in ``left`` with ``right``
    null. Keys with a single item produce no tile.
    """
    key_counts = entries.groupBy(*keys).count().filter("count > 1")
    bucket_counts = materialise(
        key_counts.select(*keys, F.ceil(F.col("count") / bucket_size).alias("parts"))
    )
    pairable = lookup(
        entries, broadcast_if_small(bucket_counts, bucket_counts.count()), keys, "inner"
    )
    bucket_id = F.pmod(F.xxhash64(item), F.col("parts")).alias("part")
    buckets = pairable.groupBy(*keys, "parts", bucket_id).agg(
        F.collect_list(item).alias("items")
    )
    replicated = buckets.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).select(
        *keys,
        F.least("part", "other").alias("row"),
        F.greatest("part", "other").alias("column"),
        F.sort_array("items").alias("items"),
    )
    tile_keys = [*keys, "row", "column"]
    partitioned = replicated.repartition(
        max_shuffle_partitions(entries.sparkSession), *tile_keys
    )
    tiles = partitioned.groupBy(*tile_keys).agg(F.collect_list("items").alias("sides"))
    complete_tiles = tiles.filter(
        (F.col("row") == F.col("column")) | (F.size("sides") == 2)
    )
    return complete_tiles.select(
        *keys, F.get("sides", 0).alias("left"), F.get("sides", 1).alias("right")
    )


def report(nodes: np.ndarray, copies: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return a tile's link report as the three columns of ``LINK_REPORT_SCHEMA``.

    The rows of ``adjacency`` map to the leading ``nodes`` and its columns to the trailing ones;
    these coincide in a self-comparison. ``copies`` is the number of documents each node represents.
    """
    left = slice(0, adjacency.shape[0])
    right = slice(len(nodes) - adjacency.shape[1], None)
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )

    sort_order = np.argsort(nodes)
    labels = np.argsort(sort_order).astype(np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        sentinel = np.int32(len(nodes))
        row_min = np.where(adjacency, labels[right], sentinel).min(axis=1)
        labels[left] = np.minimum(labels[left], row_min)
        col_min = np.where(adjacency, labels[left, None], sentinel).min(axis=0)
        labels[right] = np.minimum(labels[right], col_min)
        labels = labels[sort_order[labels]]
    return np.stack([nodes, nodes[sort_order[labels]], link_counts])[:, link_counts > 0]


def reports_to_columns(reports: Iterable[np.ndarray]) -> Columns:
    """Concatenate tile reports into a single batch."""
    combined = np.concatenate([np.zeros((3, 0), np.int64), *reports], axis=1)
    return dict(zip(("node", "leader", "links"), combined))


def assign_components(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``class_id``, ``first_node`` and ``n_links`` to ``nodes``.

    ``nodes`` must have ``copies`` and ``least_id`` columns. ``class_id`` is the minimum id in the
    connected component, and ``first_node`` is the node with that id. Exact duplicates count as
    linked to each other.
    """
    reports = materialise(reports)
    node_totals = materialise(
        reports.groupBy("node").agg(
            F.min("leader").alias("hub"), F.sum("links").alias("links")
        )
    )
    # Most components fit in one tile, so contracting nodes into their leaders leaves one vertex.
    hubs = node_totals.select("node", "hub")
    edges = lookup(reports, hubs.toDF("node", "a"), ["node"])
    edges = lookup(edges, hubs.toDF("leader", "b"), ["leader"]).select("a", "b")
    components = connected_components(edges).toDF("hub", "component")
    linked_nodes = lookup(node_totals, components, ["hub"]).join(
        nodes.select("node", "least_id"), "node"
    )
    linked_nodes = materialise(
        linked_nodes.withColumn("component", F.coalesce("component", "hub"))
    )
    min_member = F.min(F.struct(F.col("least_id").isNull(), "least_id", "node")).alias(
        "first"
    )
    representatives = linked_nodes.groupBy("component").agg(min_member)
    assignments = lookup(linked_nodes, representatives, ["component"]).select(
        "node", "first", "links"
    )
    return nodes.join(assignments, "node", "left").select(
        *nodes.columns,
        F.coalesce("first.least_id", "least_id").alias("class_id"),
        F.coalesce("first.node", "node").alias("first_node"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
