"""Tests for SimHash fingerprints and Hamming radius search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    mutate_text,
    connected_components,
    edge_case_rows,
    generate_text,
    count_by_columns,
    split_words,
)
from trovemark.llm import simhash
from trovemark.llm.simhash import (
    fingerprint,
    assign_hamming_classes,
    find_hamming_pairs,
    hamming_similarity,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(map(str.encode, split_words(text))).items():
        word_hash = xxhash.xxh3_64_intdigest(word)
        weight = min(len(word), 12) * count.bit_length()
        for bit in range(64):
            votes[bit] += weight if word_hash >> bit & 1 else -weight
    return signed(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_fingerprints_match_reference_implementation(spark):
    rows = edge_case_rows() + [(1, "To be to BE to be")]
    result_df = fingerprint(documents(spark, rows), score="text")
    assert count_by_columns(result_df, "doc_id", "score") == Counter(
        (n, brute_force(text)) for n, text in rows
    )


def test_other_columns_pass_through_unless_overwritten_by_output(spark):
    docs_df = documents(spark, [(1, "word")])
    (result_row,) = fingerprint(docs_df, simhash="text").collect()
    passthrough_values = docs_df.drop("text", "SimHash").first().asDict()
    assert result_row.asDict() == {**passthrough_values, "simhash": brute_force("word")}


def test_similarity_decreases_as_texts_diverge(spark):
    text = generate_text(1, 600)
    pairs = [
        (text, other)
        for other in (text, mutate_text(text, 1, 30), generate_text(2, 600))
    ]
    fingerprints_df = fingerprint(
        spark.createDataFrame(pairs, "a string, b string"), a="a", b="b"
    )
    identical, similar, unrelated = (
        value
        for (value,) in fingerprints_df.select(hamming_similarity("a", "b")).collect()
    )
    assert identical == 1 > similar > 0.8 > 0.7 > unrelated


@pytest.mark.parametrize(("radius", "leading"), [(3, 2), (5, 1)])
def test_hamming_search_matches_brute_force(spark, monkeypatch, radius, leading):
    monkeypatch.setattr(simhash, "_TILE_FINGERPRINTS", 16)
    rng = random.Random(radius)
    hashes = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        hashes.append(rng.choice([hashes[0], rng.choice(hashes)]) ^ flip_mask)
    fingerprints = list(map(signed, hashes))
    edges = [
        (a, b)
        for a, b in combinations(range(len(hashes)), 2)
        if hamming_distance(hashes[a], hashes[b]) <= radius
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_components(len(hashes), edges)

    df = spark.createDataFrame(list(enumerate(fingerprints)), FINGERPRINT_SCHEMA)
    classes = count_by_columns(
        assign_hamming_classes(df, radius, leading), "doc_id", "class_id", "n_links"
    )
    assert classes == Counter(
        (n, min(components[n]), degrees[n]) for n in range(len(hashes))
    )
    expected_pairs = {
        tuple(sorted((fingerprints[a], fingerprints[b])))
        for a, b in edges
        if hashes[a] != hashes[b]
    }
    assert count_by_columns(
        find_hamming_pairs(df, radius, leading), "low", "high"
    ) == Counter(expected_pairs)


def test_handles_edge_case_fingerprints_and_empty_input(spark):
    df = spark.createDataFrame(
        [(None, 1), (4, 0), (4, 0), (2, None), (None, -1)], FINGERPRINT_SCHEMA
    )
    assert count_by_columns(
        assign_hamming_classes(df), "doc_id", "class_id", "n_links"
    ) == {
        (None, 4, 2): 1,
        (4, 4, 2): 2,
        (2, None, None): 1,
        (None, None, 0): 1,
    }
    assert (
        assign_hamming_classes(
            fingerprint(documents(spark, []), fingerprint="text")
        ).collect()
        == []
    )
