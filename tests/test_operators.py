"""Test generic operators against brute-force results on skewed keys, duplicates and long chains."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import tuples
from trovemark.operators import running
from trovemark.operators.calendar import forward_fill_months
from trovemark.operators.components import connected_components
from trovemark.operators.edits import links_within_one_edit, nearest_within_two_edits
from trovemark.operators.joins import as_of, lookup
from trovemark.operators.latest import get_latest_by_key
from trovemark.operators.neighbours import nearest_by_cosine
from trovemark.operators.quality import QualityError, require_passed, run_tests
from trovemark.operators.regression import fit_least_absolute
from trovemark.operators.spells import (
    STEPS_PER_MASK,
    pack_steps,
    find_top_ranked_intervals,
)


def test_latest_by_key_returns_whole_row_regardless_of_order_and_duplicates(spark):
    rows = [
        ("a", 1, 9, "z"),
        ("a", 2, None, "y"),
        ("a", 2, 1, None),
        (None, None, None, None),
    ]
    for input_rows in (rows, rows[::-1] * 3):
        df = spark.createDataFrame(
            input_rows, "key string, time int, first int, second string"
        )
        assert tuples(get_latest_by_key(df, ["key"], ["time"])) == rows[2:]


def test_lookup_is_null_safe_only_when_requested(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert tuples(lookup(df, lookup_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        (None, None),
    ]
    assert tuples(lookup(df, lookup_df, ["key"], "inner", nulls_match=True)) == [
        ("a", 1),
        (None, 2),
    ]


def test_as_of_join_ignores_future_rows_and_preserves_explicit_nulls(spark):
    days = [date(2025, 1, day) for day in range(1, 6)]
    requested_df = spark.createDataFrame(
        [("a", day) for day in days * 2], "key string, day date"
    )
    observations = [("a", days[1], 7), ("a", days[3], None), ("b", days[0], 1)]
    series_df = spark.createDataFrame(observations, "key string, day date, value int")
    assert tuples(
        as_of(requested_df, series_df, ["key"], "day"), "day", "known_on", "value"
    ) == [
        (days[0], None, None),
        (days[1], days[1], 7),
        (days[2], days[1], 7),
        (days[3], days[3], None),
        (days[4], days[3], None),
    ]


def test_forward_fill_months_uses_last_value_regardless_of_age(spark):
    months = [date(2025, month, 1) for month in (1, 2, 5, 6)]
    requested_df = spark.createDataFrame(
        [("a", month) for month in months * 2], "key string, month date"
    )
    observations = {
        date(2025, 2, 3): 7,
        date(2025, 3, 31): 8,
        date(2025, 6, 1): 9,
        date(2025, 6, 3): None,
    }
    rows = [("a", day, value) for day, value in observations.items()]
    series_df = spark.createDataFrame(rows, "key string, day date, value int")
    assert tuples(
        forward_fill_months(requested_df, series_df, ["key"], "value"),
        "month",
        "by_day",
    ) == [
        (months[0], [None] * 31),
        (months[1], [None] * 2 + [7] * 29),
        (months[2], [8] * 31),
        (months[3], [9] * 2 + [None] * 29),
    ]


def test_intervals_merge_consecutive_steps_with_same_top_ranked_value(spark):
    rng = Random(1)
    rows = [("steady", None, step) for step in range(STEPS_PER_MASK)] * 2
    rows += [
        ("hot", rng.randrange(10**6), rng.randrange(STEPS_PER_MASK))
        for _ in range(5000)
    ]
    rows += [
        (key, rng.choice([None, 1, 2]), rng.randrange(STEPS_PER_MASK))
        for key in "abcdef" * 50
    ]
    df = spark.createDataFrame(rows, "key string, value int, step int")
    intervals_df = find_top_ranked_intervals(
        pack_steps(df, ["key", "value"], F.col("step")), ["key"], ["value"]
    )

    sorted_rows = sorted(rows, key=lambda row: -1 if row[1] is None else row[1])
    top_values = {(key, step): value for key, value, step in sorted_rows}
    expected = []
    for (key, step), value in sorted(top_values.items()):
        extends_interval = top_values.get((key, step - 1), "absent") == value
        expected.append(
            (key, value, expected.pop()[2] if extends_interval else step, step)
        )
    assert sorted(tuples(intervals_df), key=lambda interval: interval[::2]) == expected


@pytest.mark.parametrize("most_per_key", [None, 600], ids=["blocks", "window"])
def test_window_columns_are_correct_across_block_boundaries(large, most_per_key):
    rng = Random(1)
    keys = ["hot"] * 12 + [None, None, "a", "z"]
    values = [None, None, *range(-5, 50)]
    rows = [(rng.choice(keys), step, rng.choice(values)) for step in range(600)]
    columns = {
        "before": running.previous(F.col("step")),
        "after": running.lead(F.col("step")),
        "peak": running.max_before(F.col("value")),
        "total": running.sum_before(F.col("value")),
    }
    df = large.createDataFrame(rows, "key string, step int, value int")
    result_df = running.with_window_columns(
        df, ["key"], ["step"], columns, most_per_key
    )

    def compute_expected(key, step, value):
        steps = [s for k, s, _ in rows if k == key]
        preceding_values = [
            v for k, s, v in rows if k == key and s < step and v is not None
        ]
        previous_step = max((s for s in steps if s < step), default=None)
        next_step = min((s for s in steps if s > step), default=None)
        total = sum(preceding_values) if preceding_values else None
        return (
            key,
            step,
            value,
            previous_step,
            next_step,
            max(preceding_values, default=None),
            total,
        )

    assert sorted(tuples(result_df), key=lambda row: row[1]) == [
        compute_expected(*row) for row in rows
    ]


def test_connected_components_on_long_chain_star_and_isolated_pairs(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges = [*chain, *star, (2000, 2001), (2001, 2000), (2002, 2003), (2002, 2002)]
    actual = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in tuples(connected_components(edges_df)):
        actual[component].add(node)
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def generate_similar_texts(seed: int) -> list[str]:
    """Generate short strings from a small alphabet and variants of a long string (0-3 edits)."""
    rng = Random(seed)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "🐢"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    short_texts = [
        "".join(rng.choices("abż🐢 ", k=rng.randrange(9))) for _ in range(300)
    ]
    return [
        *short_texts,
        *(apply_random_edits("ab" * 10 + "aaaa crate " * 2) for _ in range(60)),
    ]


def test_links_within_one_edit_yield_same_components_as_brute_force(spark):
    texts = list(enumerate(generate_similar_texts(1)))
    links = tuples(
        links_within_one_edit(spark.createDataFrame(texts, "number long, text string"))
    )
    expected_links = [
        (a, b)
        for (a, s), (b, t) in combinations(texts, 2)
        if brute_force.within_edit_distance(s, t, 1)
    ]
    nodes = range(len(texts))
    assert brute_force.components(nodes, links) == brute_force.components(
        nodes, expected_links
    )


def test_nearest_within_two_edits_matches_brute_force(spark):
    texts = [
        (text_id, text, text_id % 5 == 0)
        for text_id, text in enumerate(generate_similar_texts(2))
    ]
    df = spark.createDataFrame(texts, "number long, text string, known boolean")
    nearest = {
        text_id: min((brute_force.edit_distance(text, t), n) for n, t, k in texts if k)
        for text_id, text, is_known in texts
        if not is_known
    }
    expected = [(text_id, *best) for text_id, best in nearest.items() if best[0] <= 2]
    assert {distance for _, distance, _ in expected} == {0, 1, 2}
    assert sorted(tuples(nearest_within_two_edits(df))) == expected


def test_nearest_by_cosine_handles_duplicate_vectors_and_oversized_buckets(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 40))
    dense_cluster = [centres[0] + 0.1 * rng.standard_normal(40) for _ in range(100)]
    scattered_points = [
        centres[i % 30] + 0.4 * rng.standard_normal(40) for i in range(100)
    ]
    vectors = {
        f"v{i:03}": dict(enumerate(values.tolist(), -5))
        for i, values in enumerate(
            [*dense_cluster, *scattered_points, *[centres[1]] * 100]
        )
    }
    rows = [
        (name, list(vector), list(vector.values())) for name, vector in vectors.items()
    ]
    df = spark.createDataFrame(
        rows, "id string, positions array<int>, values array<double>"
    )
    actual = tuples(nearest_by_cosine(df, 3, 0.8, bucket_size=16))

    similarity = brute_force.pairwise_cosine_similarities(vectors)
    expected = brute_force.top_k_neighbors(similarity, 3, 0.8)
    assert len(expected & {row[:2] for row in actual}) >= 0.97 * len(expected)
    assert all(
        0.8 <= score == pytest.approx(similarity[a][b]) for a, b, score in actual
    )
    assert (
        max(len(list(group)) for _, group in groupby(actual, lambda row: row[0])) == 3
    )


def test_regression_is_robust_to_label_outliers(spark):
    rows = [(x / 100, 0.0, x / 50 + 20 * (x % 20 == 0)) for x in range(1, 200)]
    df = spark.createDataFrame(rows, "x double, idle double, y double")
    coefficients = fit_least_absolute(df, ["x", "idle"], "y")
    assert coefficients == pytest.approx({"x": 2, "idle": 0}, abs=0.02)


def test_unique_check_counts_duplicated_values_and_not_null_check_counts_rows(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), (None, 4), (None, 5), ("", None)]
    df = spark.createDataFrame(rows, "key string, number int")
    report_df = run_tests(df, "model", unique=["key", "number"], not_null=["key"])
    assert tuples(report_df) == [
        ("model", "key", "not_null", 6, 2, False),
        ("model", "key", "unique", 6, 1, False),
        ("model", "number", "unique", 6, 0, True),
    ]
    with pytest.raises(
        QualityError, match="model.key not_null: 2; model.key unique: 1"
    ):
        require_passed(report_df)
