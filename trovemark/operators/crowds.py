"""Splitting buckets of nearly equal vectors into leaves that are small enough to search.

Planes through the origin leave such a crowd whole, but planes through its own centre cut it. Two
kinds of guests visit every leaf of their bucket. *Hubs* lie nearest the centre, where no plane
places them reliably, and are close to many members. *Probes* are members picked by chance: having
met everyone, they show how many true neighbours the leaves alone would have missed.

Members have an ``id``, a ``band`` and ``bucket``, and a ``sketch`` of random projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import materialise

SKETCH_DIM = 48
BUCKET_KEYS = ["band", "bucket"]
MEMBER, HUB, PROBE = range(3)

_LEAF_KEYS = [*BUCKET_KEYS, "leaf"]
_SAMPLES_PER_ROLE = 64
_PLANES_PER_LEVEL = 8
_LEVELS = 16


def _with_centroids(members: DataFrame, most: int) -> DataFrame | None:
    """Add ``size`` and ``centre`` in the leaves of over ``most`` members, if there are any."""
    centre = F.array(*(F.avg(F.get("sketch", axis)) for axis in range(SKETCH_DIM)))
    leaves = members.groupBy(_LEAF_KEYS).agg(
        F.count("*").alias("size"), centre.alias("centre")
    )
    large = materialise(leaves.filter(F.col("size") > most))
    count = large.count()
    return (
        lookup(members, broadcast_if_small(large, count), _LEAF_KEYS) if count else None
    )


def _child_leaf_id(level: int, leaf_size: int) -> Column:
    """A member's part of its leaf. What no planes could cut is dealt out by lot in the end."""
    parts = F.ceil(F.col("size") / leaf_size)
    if level >= _LEVELS:
        return F.pmod(F.xxhash64("id", F.lit(level)), parts)

    def side(plane: int) -> Column:
        axis = F.pmod(F.hash("band", F.lit(level), F.lit(plane)), F.lit(SKETCH_DIM))
        return (parts > 2**plane) & (F.get("sketch", axis) > F.get("centre", axis))

    return F.array(*map(side, range(_PLANES_PER_LEVEL)))


def _sample_hubs_and_probes(centred: DataFrame) -> DataFrame:
    """The ``id`` and ``role`` of each bucket's guests. Every task passes on only its first few."""
    squares = F.zip_with(
        "sketch", "centre", lambda own, mean: (own - mean) * (own - mean)
    )
    distance = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)

    def first_by(order: Column, role: int) -> DataFrame:
        place = F.row_number().over(
            Window.partitionBy(BUCKET_KEYS).orderBy("order", "id")
        )
        ranked = centred.select(*BUCKET_KEYS, "id", order.alias("order")).withColumn(
            "place", place
        )
        chosen = ranked.filter(F.col("place") <= _SAMPLES_PER_ROLE)
        return chosen.select(*BUCKET_KEYS, "id", F.lit(role).alias("role"))

    return first_by(distance, HUB).union(first_by(F.xxhash64("id"), PROBE))


def split_skewed_buckets(
    members: DataFrame, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """The rows of all leaves with their ``leaf`` and ``role``, and the rows of the probes.

    Every bucket must have more than twice ``leaf_size`` members, and no leaf will. Each member is
    in one leaf of its bucket, so the rows and the pairs within leaves grow as the members do.
    """
    members = members.withColumn("leaf", F.lit(0).cast("bigint"))
    centred = _with_centroids(members, 2 * leaf_size)
    level = 0
    chosen = materialise(_sample_hubs_and_probes(centred))
    while centred is not None:
        leaf = F.when(
            F.col("size").isNotNull(),
            F.xxhash64("leaf", _child_leaf_id(level, leaf_size)),
        )
        members = centred.withColumn("leaf", F.coalesce(leaf, "leaf")).drop(
            "size", "centre"
        )
        centred = _with_centroids(members, 2 * leaf_size)
        level = level + 1

    members = members.drop("sketch")
    guests = members.join(
        broadcast_if_small(chosen, chosen.count()), [*BUCKET_KEYS, "id"]
    )
    guests = materialise(guests.withColumnRenamed("leaf", "home"))
    visits = lookup(members.select(_LEAF_KEYS).distinct(), guests, BUCKET_KEYS, "inner")
    visits = visits.filter(F.col("leaf") != F.col("home")).drop("home")
    rows = members.withColumn("role", F.lit(MEMBER)).unionByName(visits)
    return rows, guests.filter(F.col("role") == PROBE)
