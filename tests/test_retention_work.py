"""Tests that the retention job archives old rows without shuffling them."""

from __future__ import annotations

from datetime import timedelta

from tests.support import parse_datetime, tuples
from tests.test_work_done import count_shuffled_rows
from trovemark.operators import sieve
from trovemark.plans.history.retention import history_retention_archive
from trovemark.sources.tables import PRICES_HISTORY

START = parse_datetime("2025-01-01 07:00")
OLD_ROWS = [
    (str(n), 1.0, START + timedelta(days=day)) for day in range(100) for n in range(200)
]
RECENT_ROW = ("0", 2.0, START + timedelta(days=200))


def assert_only_latest_rows_retained(spark, output_dir: str) -> None:
    assert sorted(tuples(PRICES_HISTORY.read(spark, output_dir))) == sorted(
        [*OLD_ROWS[-199:], RECENT_ROW]
    )
    assert sorted(
        tuples(PRICES_HISTORY.read(spark, f"{output_dir}/archive"))
    ) == sorted(OLD_ROWS[:-199])


def test_superseded_rows_are_not_shuffled(large, tables, out):
    input_dir = tables(prices_history=[*OLD_ROWS, RECENT_ROW])
    assert (
        count_shuffled_rows(
            large, lambda: history_retention_archive(large, input_dir, out)
        )
        < 2000
    )
    assert_only_latest_rows_retained(large, out)


def test_saturated_bloom_filter_does_not_change_results(
    spark, tables, out, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    history_retention_archive(
        spark, tables(prices_history=[*OLD_ROWS, RECENT_ROW]), out
    )
    assert_only_latest_rows_retained(spark, out)
