"""Tests that counts expand into rows evenly across tasks, avoiding skew on heavily quoted items."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import parse_datetime, tuples
from tests.test_work_done import count_shuffled_rows
from trovemark.operators.counts import expand_counts
from trovemark.plans.prices.market import approx_price_distribution

NOON = parse_datetime("2025-05-01 12:00")


def test_expand_counts_is_exact_and_spreads_large_counts_across_partitions(spark):
    counts = list(enumerate([1, 9_999, 10_000, 10_001, 9_000_000]))
    expanded_df = expand_counts(
        spark.createDataFrame(counts, "key long, count long"), "count"
    )
    assert tuples(expanded_df.groupBy(expanded_df.columns).count()) == counts
    assert max(tuples(expanded_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        2_500_000,
    )


def test_identical_quotes_are_aggregated_before_shuffle(large, tables):
    asset = {
        "asset_id": "a",
        "item_id": "Axe",
        "category": "Tool",
        "last_updated": NOON,
    }
    quotes = [("Axe", 1.0 + n % 3, NOON) for n in range(60_000)]
    input_dir = tables(assets_history=[asset], prices_history=quotes)
    actual = []

    def run_job() -> None:
        actual.extend(tuples(approx_price_distribution(large, input_dir)))

    assert count_shuffled_rows(large, run_job) < 600
    assert actual == [("Tool", NOON.date(), 60_000, 1.0, 2.0, 3.0)]
