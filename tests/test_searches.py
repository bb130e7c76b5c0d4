"""Tests comparing fuzzy matching, similarity search and root finding with brute-force results."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests import brute_force
from tests.definitions import run_reference_query
from tests.support import run_query, tuples
from trovemark.plans.names.spellings import item_spelling_groups, unpriced_name_matches
from trovemark.plans.portfolio.purchases import money_weighted_return
from trovemark.plans.prices.market import comoving_items
from trovemark.sql_definitions import load_sql_definition


def normalize_name(name: str) -> str:
    return re.sub(" +", " ", name.strip(" ")).lower()


def count_assets_by_name(folder: str) -> dict[str, int]:
    query = "SELECT item_id, count(DISTINCT asset_id) FROM assets_history GROUP BY ALL"
    return dict(tuples(run_query(folder, query)))


def test_suggests_nearest_priced_name_by_edit_distance(spark, folder):
    priced_names = run_query(folder, "SELECT DISTINCT item_id FROM prices_history")[
        "item_id"
    ].to_pylist()
    known_names = {name: normalize_name(name) for name in priced_names}

    def find_nearest(text: str) -> tuple:
        candidates = [
            name
            for name, normalized in known_names.items()
            if brute_force.within_edit_distance(text, normalized, 2)
        ]
        scored_candidates = [
            (brute_force.edit_distance(text, known_names[name]), name)
            for name in candidates
        ]
        return min(scored_candidates, default=(None, None))[::-1]

    asset_counts = count_assets_by_name(folder).items()
    expected = [
        (name, count, *find_nearest(normalize_name(name)))
        for name, count in asset_counts
        if name not in known_names
    ]
    assert expected and tuples(unpriced_name_matches(spark, folder)) == expected


def test_spellings_within_one_edit_are_grouped_transitively(spark, folder):
    asset_counts = count_assets_by_name(folder)
    normalized = {name: normalize_name(name) for name in asset_counts}
    pairs = combinations(asset_counts, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if brute_force.within_edit_distance(normalized[a], normalized[b], 1)
    ]
    expected = [
        (
            name,
            asset_counts[name],
            min(group, key=lambda x: (-asset_counts[x], x)),
            len(group),
        )
        for name, group in brute_force.components(asset_counts, edges).items()
    ]
    assert edges and tuples(item_spelling_groups(spark, folder)) == expected


def test_comoving_items_has_high_recall_and_exact_similarity(spark, sample):
    returns_by_item = defaultdict(dict)
    daily_returns = run_query(sample, load_sql_definition("daily_returns"))
    for item, day, log_return in tuples(
        daily_returns, "item_id", "price_day", "log_return"
    ):
        if log_return:
            returns_by_item[item][day] = log_return
    similarity = brute_force.pairwise_cosine_similarities(
        {item: series for item, series in returns_by_item.items() if len(series) >= 30}
    )
    expected = brute_force.top_k_neighbors(similarity, 3, 0.8)

    actual = tuples(comoving_items(spark, sample))
    assert len(expected & {row[:2] for row in actual}) >= 0.9 * len(expected) > 0
    assert all(
        0.8 <= score == pytest.approx(similarity[a][b]) for a, b, score in actual
    )


def growth_by_bisection(lots: list[tuple[float, int]], target_value: float) -> float:
    low, high = -200.0, 200.0
    for _ in range(200):
        mid = (low + high) / 2
        compounded_value = sum(
            cost * math.exp(min(mid * age, 500)) for cost, age in lots
        )
        low, high = (mid, high) if compounded_value < target_value else (low, mid)
    return math.exp(low)


def test_money_weighted_return_matches_bisection(spark, folder):
    [(as_of_date,)] = tuples(
        run_query(folder, "SELECT max(last_updated)::DATE FROM assets_history")
    )
    columns = "item_id", "buy_date", "buy_price_pln", "quantity", "current_value_pln"
    lots_by_item = defaultdict(list)
    value_by_item = defaultdict(int)
    for item, buy_date, *amounts in tuples(
        run_reference_query("fct_portfolio_build", folder), *columns
    ):
        if (
            buy_date
            and buy_date < as_of_date
            and all(amount and amount > 0 for amount in amounts)
        ):
            price, quantity, value = amounts
            lots_by_item[item].append(
                (float(price * quantity), (as_of_date - buy_date).days)
            )
            value_by_item[item] += value

    expected = [
        (
            item,
            len(lots),
            pytest.approx(sum(cost for cost, _ in lots), rel=1e-12),
            value_by_item[item],
            pytest.approx(
                growth_by_bisection(lots, float(value_by_item[item])), rel=1e-12
            ),
        )
        for item, lots in lots_by_item.items()
    ]
    assert expected and tuples(money_weighted_return(spark, folder)) == expected
