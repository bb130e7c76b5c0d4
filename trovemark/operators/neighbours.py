"""Cosine nearest neighbours using random-hyperplane LSH (Charikar, 2002).

Each band of hyperplanes hashes the vectors into buckets. Larger inputs use more planes per band to
keep bucket sizes constant, and more bands to maintain recall. Within a bucket, a matrix product
computes exact cosine similarities, and each task emits only the top k matches per vector.

Near-duplicate vectors land in one bucket regardless of the number of planes. Such a skewed bucket
is split around its centroid, at a cost linear in its size. If its probes show that splitting loses
recall, as with vectors that differ only by high-dimensional noise, it is searched exhaustively.
"""

from __future__ import annotations

import math
import sys
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemark.operators.crowds import (
    BUCKET_KEYS,
    HUB,
    MEMBER,
    PROBE,
    SKETCH_DIM,
    split_skewed_buckets,
)
from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import deal_out, materialise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Probability that a pair right at the similarity threshold does not collide in any band.
_MISS_PROBABILITY = 0.03
_MIN_BANDS = 12
_MIN_PLANES = 2
_MEMBERS_PER_TASK = 20_000
# Up to this multiple of the target bucket size, an exhaustive search costs no more than splitting.
_SKEW_FACTOR = 8
# Values and similarities are compared after rounding to this many decimal places.
_DECIMALS = 12

_HASHED_SCHEMA = """id string, shape string, positions array<int>, values array<double>,
    buckets array<bigint>, sketch array<double>"""
_SCORED_SCHEMA = "shape string, neighbour string, similarity double, probed boolean"
_VECTOR_COLUMNS = ("id", "shape", "positions", "values")


def choose_lsh_params(
    num_vectors: int, bucket_size: int, least_similarity: float
) -> tuple[int, int]:
    """Return the number of bands and of planes per band for ``num_vectors`` vectors."""
    planes = max(_MIN_PLANES, math.ceil(math.log2(max(num_vectors, 1) / bucket_size)))
    collision_probability = (1 - math.acos(least_similarity) / math.pi) ** planes
    return (
        max(
            _MIN_BANDS, math.ceil(-math.log(_MISS_PROBABILITY) / collision_probability)
        ),
        planes,
    )


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash shared by duplicate vectors, ignoring floating-point noise."""
    quantised = F.transform("values", lambda value: F.rint(value * 10.0**_DECIMALS))
    return F.concat_ws(
        ":", *(F.xxhash64(F.lit(seed), "positions", quantised) for seed in (1, 2))
    )


def _to_dense(vectors: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse vectors' active positions and a dense, row-normalised matrix over them."""
    positions = vectors.column("positions")
    values = vectors.column("values")
    active_positions, col_idx = np.unique(
        pc.list_flatten(positions).to_numpy(), return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(positions).to_numpy()
    )
    matrix = np.zeros((len(vectors), len(active_positions)))
    matrix[row_idx, col_idx] = pc.list_flatten(values).to_numpy()
    return active_positions, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _add_buckets(bands: int, planes: int, batches):
    """Append each vector's LSH bucket per band and its random-projection sketch.

    Hyperplane components are seeded by position, so all tasks generate the same planes.
    """
    for batch in batches:
        active_positions, matrix = _to_dense(batch)
        rngs = (
            np.random.default_rng(int(position) % 2**32)
            for position in active_positions
        )
        normals = [rng.standard_normal(bands * planes + SKETCH_DIM) for rng in rngs]
        projections, sketches = np.hsplit(matrix @ np.array(normals), [bands * planes])
        buckets = (projections > 0).reshape(-1, bands, planes) @ (
            1 << np.arange(planes)
        )
        for name, values in (("buckets", buckets), ("sketch", sketches)):
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets, values.ravel())
            )
        yield batch


def _top_k_in_tile(tile: pa.Table, keep: int, least_similarity: float) -> pa.Table:
    """Return each vector's top ``keep`` matches in the tile, including itself.

    Hub rows act only as candidates, and probe rows only as queries.
    """
    tile = tile.sort_by("id")
    (_, matrix), roles = _to_dense(tile), tile["role"].to_numpy()
    queries = np.flatnonzero(roles != HUB)
    candidates = np.flatnonzero(roles != PROBE)
    similarity = matrix[queries] @ matrix[candidates].T
    scores = similarity.round(_DECIMALS)
    rows, matches = np.arange(len(queries)), []
    for _ in range(keep):
        best = scores.argmax(axis=1)
        is_match = np.isfinite(scores[rows, best]) & (
            similarity[rows, best] >= least_similarity
        )
        matches.append((rows[is_match], best[is_match]))
        scores[rows, best] = -np.inf
    query_idx, candidate_idx = np.concatenate(matches, axis=1)
    return pa.table(
        {
            "shape": tile["shape"].take(queries[query_idx]),
            "neighbour": tile["id"].take(candidates[candidate_idx]),
            "similarity": np.minimum(similarity[query_idx, candidate_idx], 1.0),
            "probed": roles[queries[query_idx]] == PROBE,
        }
    )


def _find_oversized_buckets(members: DataFrame, chunk_size: int) -> DataFrame:
    """Return the buckets too large for one task, with the number of chunks to split each into.

    Near-duplicates collide in band after band. In later bands, a bucket's ``core`` (its largest
    group of members that shared a first-band bucket) is therefore chunked separately, as those
    chunks need not be compared with each other again.
    """
    is_later_band = F.col("band") > 0
    size = F.col("size")
    core_size = F.when(is_later_band, F.col("largest.count")).otherwise(0)
    return (
        members.groupBy("band", "bucket", F.get("buckets", 0).alias("first"))
        .count()
        .groupBy("band", "bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "first")).alias("largest"),
        )
        .filter(size > chunk_size)
        .select(
            "band",
            "bucket",
            F.when(is_later_band, F.col("largest.first")).alias("core"),
            F.ceil(core_size / chunk_size).alias("core_pieces"),
            F.ceil((size - core_size) / chunk_size).alias("pieces"),
        )
    )


def _assign_tiles(members: DataFrame, max_members: int, chunk_size: int) -> DataFrame:
    """Replicate each member to one tile for every chunk that its own chunk is compared with."""
    oversized = broadcast_if_small(
        _find_oversized_buckets(members, chunk_size), max_members // chunk_size
    )
    num_chunks = F.col("pieces")
    num_core_chunks = F.col("core_pieces")
    id_hash = F.xxhash64("id")
    in_core = F.get("buckets", 0) == F.col("core")
    chunk = F.when(in_core, num_chunks + F.pmod(id_hash, num_core_chunks)).otherwise(
        F.pmod(id_hash, num_chunks)
    )
    num_tiles = F.when(in_core, num_chunks).otherwise(num_chunks + num_core_chunks)
    return (
        lookup(members, oversized, ["band", "bucket"])
        .fillna({"pieces": 1, "core_pieces": 0})
        .filter(num_tiles > 0)
        .withColumn("piece", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            F.struct(
                "band",
                "bucket",
                F.least("piece", "other"),
                F.greatest("piece", "other"),
            ).alias("tile"),
            F.lit(MEMBER).alias("role"),
            *_VECTOR_COLUMNS,
        )
    )


def _score(
    tiles: DataFrame, members: int, keep: int, least_similarity: float
) -> DataFrame:
    """Compute the top matches within each tile. ``members`` is the estimated total row count."""
    return (
        deal_out(tiles, "tile", members, _MEMBERS_PER_TASK)
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _top_k_in_tile(tile, keep, least_similarity), _SCORED_SCHEMA
        )
    )


def _top_k_neighbours(scored: DataFrame, keep: int) -> DataFrame:
    """Return each fingerprint's top matches by ``place``. ``probed`` flags probe-only matches."""
    rank_window = Window.partitionBy("shape").orderBy(
        -F.round("similarity", _DECIMALS), "neighbour"
    )
    return (
        scored.groupBy("shape", "neighbour")
        .agg(F.max("similarity").alias("similarity"), F.every("probed").alias("probed"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= keep)
    )


def _find_high_recall_buckets(probes: DataFrame, top_matches: DataFrame) -> DataFrame:
    """Return the split buckets whose probes found nearly all their neighbours as regular members."""
    probe_matches = probes.select(*BUCKET_KEYS, "id", "shape").join(
        top_matches, "shape"
    )
    miss_rate = F.avg(F.col("probed").cast("int")).alias("missed")
    bucket_stats = (
        probe_matches.filter(F.col("neighbour") != F.col("id"))
        .groupBy(BUCKET_KEYS)
        .agg(miss_rate)
    )
    return bucket_stats.filter(F.col("missed") <= _MISS_PROBABILITY).select(BUCKET_KEYS)


def _search_buckets(
    members: DataFrame,
    max_members: int,
    bucket_size: int,
    keep: int,
    least_similarity: float,
) -> DataFrame:
    """Search skewed buckets leaf by leaf, then all unsplit or low-recall buckets exhaustively."""
    score = partial(
        _score, members=max_members, keep=keep, least_similarity=least_similarity
    )
    sizes = members.groupBy(BUCKET_KEYS).count()
    skewed_buckets = materialise(
        sizes.filter(F.col("count") > _SKEW_FACTOR * bucket_size)
    )
    matches = []
    if num_skewed := skewed_buckets.count():
        skewed_members = members.join(
            broadcast_if_small(skewed_buckets, num_skewed), BUCKET_KEYS, "left_semi"
        )
        leaves, probes = split_skewed_buckets(
            skewed_members.drop("buckets"), bucket_size
        )
        tiles = leaves.select(
            F.struct(*BUCKET_KEYS, "leaf").alias("tile"), "role", *_VECTOR_COLUMNS
        )
        matches.append(materialise(_top_k_neighbours(score(tiles), keep).drop("place")))
        high_recall_buckets = materialise(_find_high_recall_buckets(probes, matches[0]))
        members = members.join(
            broadcast_if_small(high_recall_buckets, num_skewed),
            BUCKET_KEYS,
            "left_anti",
        )
    matches.append(score(_assign_tiles(members, max_members, 2 * bucket_size)))
    return _top_k_neighbours(reduce(DataFrame.unionByName, matches), keep)


def nearest_by_cosine(
    vectors: DataFrame,
    num_neighbours: int,
    least_similarity: float,
    bucket_size: int = 512,
) -> DataFrame:
    """Return each vector's nearest neighbours as ``id``, ``neighbour`` and exact ``similarity``.

    ``vectors`` holds a string ``id`` with the ``positions`` and ``values`` of a sparse, non-zero
    vector. Ties are broken by lowest id. Duplicate vectors share one search that includes only the
    first few ids, since later ones always lose the tie-break. No bucket is truncated, and task
    size is bounded.
    """
    keep = num_neighbours + 1
    vectors = materialise(
        vectors.select(
            "id", _vector_fingerprint().alias("shape"), "positions", "values"
        )
    )
    num_vectors = vectors.count()
    bands, planes = choose_lsh_params(num_vectors, bucket_size, least_similarity)

    duplicate_rank = F.row_number().over(Window.partitionBy("shape").orderBy("id"))
    candidates = vectors.withColumn("copy_no", duplicate_rank).filter(
        F.col("copy_no") <= keep
    )
    hashed = candidates.drop("copy_no").mapInArrow(
        partial(_add_buckets, bands, planes), _HASHED_SCHEMA
    )
    members = materialise(hashed).select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    )
    matches = _search_buckets(
        members, num_vectors * bands, bucket_size, keep, least_similarity
    )

    ranked_match = F.struct("place", "neighbour", "similarity")
    top_matches = matches.groupBy("shape").agg(
        F.sort_array(F.collect_list(ranked_match)).alias("best")
    )
    non_self_matches = F.filter("best", lambda match: match.neighbour != F.col("id"))
    return (
        lookup(vectors.select("id", "shape"), top_matches, ["shape"], "inner")
        .select("id", F.inline(F.slice(non_self_matches, 1, num_neighbours)))
        .drop("place")
    )
