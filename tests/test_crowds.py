"""Tests for nearest-neighbour search recall and cost on dense clusters of near-duplicate vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trovemark.operators import crowds, neighbours

DAYS = 60


def make_correlated_series(num_series: int, num_factors: int) -> np.ndarray:
    """Generate near-duplicates of one series with small random loadings on ``num_factors`` factors."""
    rng = np.random.default_rng(num_series)
    perturbations = rng.standard_normal(
        (num_series, num_factors)
    ) @ rng.standard_normal((num_factors, DAYS))
    return rng.standard_normal(DAYS) + 0.002 * perturbations / num_factors**0.5


@pytest.fixture
def search(spark, monkeypatch):
    """Search a matrix's rows, and return the recall and the number of pairs that were scored."""
    original_score = neighbours._score
    pair_counts = []

    def score_spy(tiles_df, **kwargs):
        tile_sizes_df = tiles_df.groupBy("tile").count()
        pair_counts.append(
            tile_sizes_df.agg(F.sum(F.col("count") ** 2)).first()[0] or 0
        )
        return original_score(tiles_df, **kwargs)

    def run_search(matrix: np.ndarray) -> tuple[float, float]:
        pair_counts.clear()
        ids = [f"{n:05}" for n in range(len(matrix))]
        days = np.arange(DAYS, dtype=np.int32)
        table = pa.table(
            {"id": ids, "positions": [days] * len(ids), "values": list(matrix)}
        )
        rows = neighbours.nearest_by_cosine(
            spark.createDataFrame(table), 3, 0.8, 128
        ).collect()
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
        top3_cutoff = np.partition(cosines, -3, axis=1)[:, -3]
        query_ids, neighbour_ids, similarity = np.array(rows, float).T
        query_ids = query_ids.astype(int)
        neighbour_ids = neighbour_ids.astype(int)
        assert similarity == pytest.approx(cosines[query_ids, neighbour_ids], abs=1e-12)
        assert (
            len(set(zip(query_ids, neighbour_ids))) == len(rows)
            and np.bincount(query_ids).max() == 3
        )
        return (cosines[query_ids, neighbour_ids] >= top3_cutoff[query_ids]).sum() / (
            3 * len(ids)
        ), sum(pair_counts)

    monkeypatch.setattr(neighbours, "_score", score_spy)
    return run_search


def test_scored_pairs_scale_near_linearly_with_cluster_size(search):
    (small_recall, small_pairs), (large_recall, large_pairs) = search(
        make_correlated_series(2000, 8)
    ), search(make_correlated_series(4000, 8))
    assert min(small_recall, large_recall) >= 0.95
    assert large_pairs <= 2.5 * small_pairs


def test_pure_noise_cluster_is_searched_exhaustively(search):
    recall, _ = search(make_correlated_series(2000, 1000))
    assert recall >= 0.99


def test_vectors_inseparable_by_hyperplanes_are_split_randomly(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_LEVELS", 1)
    constant_columns = {
        "band": F.lit(0),
        "bucket": F.lit(0),
        "sketch": F.lit([1.0] * crowds.SKETCH_DIM),
    }
    split_df, _ = crowds.split_skewed_buckets(
        spark.range(1000).withColumns(constant_columns), 100
    )
    leaf_sizes_df = (
        split_df.filter(F.col("role") == crowds.MEMBER).groupBy("leaf").count()
    )
    sizes = [size for _, size in leaf_sizes_df.collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 200
