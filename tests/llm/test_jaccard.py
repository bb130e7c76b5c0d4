"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.corpora import (
    Rows,
    documents,
    mutate_text,
    connected_components,
    edge_case_rows,
    generate_text,
    count_by_columns,
    split_words,
)
from trovemark.llm import jaccard
from trovemark.llm.corpus import DOCUMENTS
from trovemark.llm.jaccard import jaccard_components
from trovemark.llm.queries import near_copies
from trovemark.llm.set_relations import IndexEntry, Family, find_candidate_pairs
from trovemark.llm.shingles import SimilarityConfig

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links", "kept")


def brute_force(rows: Rows, shingle_size: int = 5, threshold_pct: int = 80) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in (split_words(text) for _, text in rows)
    ]

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    representatives = list(map(min, connected_components(len(rows), edges)))
    return Counter(
        (
            doc_id,
            len(shingles[n]),
            rows[representatives[n]][0],
            degrees[n],
            representatives[n] == n,
        )
        for n, (doc_id, _) in enumerate(rows)
    )


def test_large_clusters_chains_threshold_boundaries_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_FAMILY_SETS", 8)
    monkeypatch.setattr(jaccard, "_TILE_ENTRIES", 4)
    base = generate_text(1, 120)
    words = generate_text(2, 900).split()
    rows = edge_case_rows() + [
        (n, mutate_text(base, n % 130, n % 5)) for n in range(160)
    ]
    rows += [(200 + n, " ".join(words[9 * n : 9 * n + 100])) for n in range(60)]
    rows += [
        (300 + n, f"{generate_text(3, 100)} {generate_text(300 + n, n)}")
        for n in range(40)
    ]
    # Sets of 100, 80 and 63 shingles: the first two match exactly at the similarity threshold.
    rows += [(400 + size, generate_text(4, size + 4)) for size in (100, 80, 63)]
    rows += [
        (600, "A b"),
        (601, "a\tB"),
        (602, "a b c"),
        (603, "É"),
        (604, "é"),
        (None, base),
    ]
    assert count_by_columns(
        jaccard_components(documents(spark, rows, 5)), *COLUMNS
    ) == brute_force(rows)


@pytest.mark.parametrize(("length", "percent"), [(1, 70), (3, 45)])
def test_short_texts_with_small_vocabulary(spark, length, percent):
    rng = random.Random(length)
    letters = "abcdefghijklmnopqrstuvwx"[: 24 // length**2 + 1]
    rows = [
        (n, " ".join(rng.choices(letters, k=rng.randrange(14)))) for n in range(200)
    ]
    actual_df = jaccard_components(
        documents(spark, rows), SimilarityConfig(length, percent)
    )
    assert count_by_columns(actual_df, *COLUMNS) == brute_force(rows, length, percent)


def test_sample_matches_brute_force(spark, sample):
    rows = DOCUMENTS.read(spark, sample).select("doc_id", "text").collect()
    assert count_by_columns(near_copies(spark, sample), *COLUMNS) == brute_force(rows)


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_index_skipping_preserves_all_candidate_pairs():
    rng = random.Random(1)
    entries = sorted(
        IndexEntry(rng.randint(8, 12), -rng.randint(5, 15), n) for n in range(60)
    )
    assert set(find_candidate_pairs(entries, entries)) == {
        (a.family, b.family)
        for a, b in product(entries, entries)
        if a.family < b.family and a.size <= -b.lateness and b.size <= -a.lateness
    }


def test_derived_overlaps_are_exact():
    rng = np.random.default_rng(1)
    sets = [
        rng.choice(6000, size, replace=False)
        for size in (5000, 4000, 3000, 2500, 2000, 1)
    ]
    left, right = (
        Family.of(*np.zeros((3, 3), int), half) for half in (sets[::2], sets[1::2])
    )
    expected = [[len(set(a) & set(b)) for b in sets[1::2]] for a in sets[::2]]
    assert left.overlaps(right).tolist() == expected
