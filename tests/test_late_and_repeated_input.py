"""Test that streams read late files of any age and that duplicate rows do not change results."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.definitions import REFERENCE_QUERIES, run_reference_query
from tests.rough_tables import generate_dirty_rows
from tests.support import append_file, assert_same_rows, write_tables
from trovemark.jobs import JOBS
from trovemark.plans.monitoring.runs import active_holdings
from trovemark.sources.tables import RUN_LOG, TOPIC_RECORDS

SECONDS_PER_YEAR = 365 * 24 * 3600
STREAMING_JOBS = [job for job in REFERENCE_QUERIES if "stream" in job]
UNIQUE_KEY_TABLES = {"inventory", "inventory_puts", "event_envelopes"}
DUPLICATE_INSENSITIVE_JOBS = (
    """alarm_episodes asset_version_history category_price_index
    channel_purchase_premium closed_position_pnl converted_cost_pnl event_schema_drift
    fct_portfolio_build function_alarms fx_lookup_outcomes fx_rate_calendar inventory_daily_changes
    inventory_dim_reconciliation item_market_beta item_positions lookup_retry_list
    portfolio_daily_value portfolio_rollup portfolio_value_at_risk price_daily_filled
    price_gap_streaks price_lookup_health price_lookup_outcomes price_max_drawdown price_outliers
    price_rolling_stats price_weekly_bars producer_run_summary run_completeness stale_valuations
    stream_dim_assets stream_latest_exchange_rates stream_latest_prices stream_price_daily_bars
    stream_price_move_alerts stream_run_valuation time_weighted_return top_gainers_losers
    value_change_attribution""".split()
)


@pytest.fixture(scope="module")
def run_case(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("input")
    table_rows = generate_dirty_rows()
    duplicated_rows = {
        name: rows * (1 if name in UNIQUE_KEY_TABLES else 2)
        for name, rows in table_rows.items()
    }
    duplicated_dir = write_tables(base_dir / "doubled", **duplicated_rows)

    def run_with_backdated_files(stream: str):
        source_tables = (TOPIC_RECORDS, RUN_LOG)
        output_dir = str(base_dir / f"{stream}_out")
        input_dir = write_tables(
            base_dir / stream,
            **table_rows | {t.name: table_rows[t.name][::2] for t in source_tables},
        )
        JOBS[stream](spark, input_dir, output_dir)
        for table in source_tables:
            append_file(input_dir, table, table_rows[table.name][1::2])
        for file in Path(input_dir).glob("*/part-001.parquet"):
            os.utime(file, (file.stat().st_mtime - SECONDS_PER_YEAR,) * 2)
        return JOBS[stream](spark, input_dir, output_dir)

    def run(job: str | None = None, stream: str | None = None):
        return (
            run_with_backdated_files(stream)
            if stream
            else JOBS[job](spark, duplicated_dir)
        ).toArrow()

    return run


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_stream_reads_file_backdated_by_one_year(outcome, rough, stream):
    assert_same_rows(outcome, run_reference_query(stream, rough))


@pytest.mark.parametrize("job", DUPLICATE_INSENSITIVE_JOBS)
def test_duplicate_rows_do_not_change_result(outcome, rough, job):
    assert_same_rows(outcome, run_reference_query(job, rough))


def test_approximate_distinct_counts_ignore_duplicates_and_partitioning(spark):
    history_df = spark.range(200_000).selectExpr(
        "string(id) AS asset_id",
        "string(id % 9001) AS item_id",
        "timestamp_ntz'2025-03-01' + make_dt_interval(int(id % 2)) AS last_updated",
    )
    baseline = active_holdings(history_df).drop("history_rows").toArrow()
    actual_df = active_holdings(history_df.union(history_df).repartition(7)).drop(
        "history_rows"
    )
    assert_same_rows(actual_df, baseline)
    assert sorted(baseline["assets_30d"].to_pylist()) == pytest.approx(
        [100_000, 200_000], rel=0.03
    )
