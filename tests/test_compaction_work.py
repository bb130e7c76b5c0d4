"""Tests for compaction shuffle volume and output file layout."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

from tests.support import append_file, parse_datetime, tuples
from tests.test_work_done import count_shuffled_rows
from trovemark.plans.history import compaction
from trovemark.plans.history.compaction import history_compaction
from trovemark.sources.tables import PRICES_HISTORY

MONDAY = parse_datetime("2025-03-10 07:00")


def test_shuffles_once_and_writes_one_compressed_file_per_day(spark, tables, out):
    rows = [(f"item {n}", 1.0, MONDAY + timedelta(days=n % 10)) for n in range(5000)]
    input_dir = tables(prices_history=[*rows, *rows[:100]])
    assert (
        count_shuffled_rows(spark, lambda: history_compaction(spark, input_dir, out))
        < 5500
    )
    assert sorted(tuples(PRICES_HISTORY.read(spark, out))) == sorted(rows)
    assert len(list(Path(out).glob("prices_history.parquet/*/*/*.zstd.parquet"))) == 10


def test_large_daily_partition_is_split_and_deduplicated(
    spark, tables, out, monkeypatch
):
    monkeypatch.setattr(compaction, "_ROWS_PER_TASK", 500)
    rows = [(f"item {n}", 1.0, MONDAY) for n in range(3000)]
    history_compaction(spark, tables(prices_history=rows * 2), out)
    assert sorted(tuples(PRICES_HISTORY.read(spark, out))) == sorted(rows)
    assert len(list(Path(out).glob("prices_history.parquet/*/*/*.parquet"))) >= 12


def test_unique_rows_in_daily_files_skip_full_row_comparison(
    spark, tables, out, monkeypatch
):
    monday_rows, tuesday_rows = (
        [(f"item {n}", 1.0 if n % 2 else None, fetched_at) for n in range(12_000)]
        for fetched_at in (MONDAY, MONDAY + timedelta(days=1))
    )
    zero_price_row = ("free", 0.0, MONDAY)
    late_row = ("late", 2.0, MONDAY)
    input_dir = tables(
        prices_history=[
            *monday_rows,
            *monday_rows[:50],
            zero_price_row,
            ("free", -0.0, MONDAY),
        ]
    )
    append_file(
        input_dir, PRICES_HISTORY, [*tuesday_rows, *monday_rows[25:75], late_row]
    )
    compared_counts = []
    original_distinct = compaction._distinct_by_time

    def distinct_spy(df, history):
        compared_counts.append(df.count())
        return original_distinct(df, history)

    monkeypatch.setattr(compaction, "_distinct_by_time", distinct_spy)
    history_compaction(spark, input_dir, out)
    actual = tuples(PRICES_HISTORY.read(spark, out))
    assert len(actual) == 24_002 and set(actual) == {
        *monday_rows,
        *tuesday_rows,
        zero_price_row,
        late_row,
    }
    assert sum(compared_counts) < 200
