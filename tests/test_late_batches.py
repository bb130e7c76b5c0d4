"""Test that late rows are merged into a large compacted partition without shuffling it."""

from __future__ import annotations

from pathlib import Path

from tests.support import parse_datetime, create_df, tuples
from tests.test_work_done import count_shuffled_rows
from trovemark.plans.history.compaction import compact_in_place
from trovemark.sources.sinks import append_history
from trovemark.sources.tables import PRICES_HISTORY

MONDAY = parse_datetime("2025-03-10 07:00")


def test_compacting_late_rows_avoids_full_shuffle_and_limits_file_count(spark, out):
    partition_dir = Path(
        out, "prices_history.parquet/history_day=2025-03-10/batch=compacted"
    )
    spark.range(0, 50_000, 1, 1).selectExpr(
        "sha2(string(id), 256) AS item_id",
        "if(id % 2 = 0, 1d, null) AS price_usd",
        f"timestamp_ntz'{MONDAY}' AS timestamp",
    ).write.parquet(str(partition_dir))
    expected = tuples(PRICES_HISTORY.read(spark, out))
    for item_id in ("Axe", "Bow", "Cap"):
        late_row = (item_id, 2.0, MONDAY)
        batch_df = create_df(
            spark, PRICES_HISTORY, [late_row, late_row, *expected[:20]]
        )
        append_history(batch_df, out, PRICES_HISTORY, item_id)
        expected.append(late_row)
        assert count_shuffled_rows(spark, lambda: compact_in_place(spark, out)) < 1000
    actual = tuples(PRICES_HISTORY.read(spark, out))
    assert len(actual) == len(expected) and set(actual) == set(expected)
    assert len(list(partition_dir.glob("*.parquet"))) <= 2
