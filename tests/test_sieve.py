"""Tests that the Bloom filter has no false negatives and lets backfills skip unmatched history."""

from __future__ import annotations

import json
import math

import pytest

from tests.support import parse_datetime, create_df, read_output_table, tuples
from tests.test_work_done import count_shuffled_rows
from trovemark.operators import sieve
from trovemark.plans.ingest.backfill import history_backfill_merge
from trovemark.sources.tables import PRICES_HISTORY

NOON = parse_datetime("2025-05-01 12:00")


@pytest.mark.parametrize("words", [1, 64, 2**19])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    candidates, non_matches = map(
        tuples, sieve.split_by_bloom_filter(spark.range(5000), spark.range(0, 5000, 10))
    )
    assert sorted(candidates + non_matches) == [(n,) for n in range(5000)]
    assert all(n % 10 for (n,) in non_matches)


def test_nulls_nans_and_signed_zeros_match(spark):
    df, keys_df = (
        create_df(spark, PRICES_HISTORY, [("Axe", price, NOON) for price in prices])
        for prices in ([None, math.nan, 0.0, 7.0], [None, -math.nan, -0.0])
    )
    assert tuples(sieve.split_possible_duplicates(df, keys_df, "timestamp")[1]) == [
        ("Axe", 7.0, NOON)
    ]


def test_backfill_does_not_shuffle_entire_day_for_late_event(spark, tables, out):
    events = [
        {"item_id": "7", "price_usd": usd, "timestamp": NOON.isoformat()}
        for usd in (1, 2)
    ]
    input_dir = tables(
        topic_records=[
            ("market-price-events", 0, offset, None, json.dumps(event), NOON)
            for offset, event in enumerate(events)
        ],
        prices_history=[(str(n), 1.0, NOON) for n in range(20_000)],
    )
    assert (
        count_shuffled_rows(
            spark, lambda: history_backfill_merge(spark, input_dir, out)
        )
        < 200
    )
    assert tuples(PRICES_HISTORY.read(spark, out)) == [("7", 2.0, NOON)]
    assert ("prices_history", 1, 1) in tuples(
        read_output_table(spark, out, "backfill_report")
    )
