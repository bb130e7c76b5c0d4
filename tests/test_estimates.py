"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from tests.support import parse_datetime, create_df, run_query, tuples
from trovemark.plans.monitoring.alarms import approx_duration_headroom, weekly_durations
from trovemark.plans.monitoring.runs import approx_active_holdings
from trovemark.plans.monitoring.traffic import approx_hot_topic_keys, approx_ingest_lag
from trovemark.plans.prices.market import approx_price_distribution
from trovemark.sources.tables import RUN_LOG
from trovemark.sql_definitions import load_sql_definition

NOON = parse_datetime("2025-05-01 12:00")


def index_by_key(rows) -> dict[tuple, tuple]:
    """Index result rows by their first two columns."""
    return {row[:2]: row[2:] for row in tuples(rows)}


def assert_quantiles(estimates, probabilities, values) -> None:
    sorted_values = sorted(values)

    def exact_quantile(probability: float) -> float:
        return sorted_values[math.ceil(round(probability * len(sorted_values), 6)) - 1]

    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (
            exact_quantile(probability - 0.005)
            <= estimate
            <= exact_quantile(probability + 0.005)
        )


def test_duration_percentiles(spark, folder):
    durations_sql = """
        SELECT function_name, date_trunc('week', ts)::DATE, list(duration_ms)
        FROM (SELECT DISTINCT * FROM run_log)
        WHERE function_name IN ('producer', 'consumer') AND isfinite(duration_ms) GROUP BY ALL"""
    exact = index_by_key(run_query(folder, durations_sql))
    approx = index_by_key(approx_duration_headroom(spark, folder))
    assert approx and approx.keys() == exact.keys()
    for key, (invocations, timeouts, *estimates) in approx.items():
        values, timeout_ms = (
            exact[key][0],
            {"producer": 60000, "consumer": 30000}[key[0]],
        )
        assert (invocations, timeouts) == (
            len(values),
            sum(value >= timeout_ms for value in values),
        )
        assert_quantiles(estimates, (0.5, 0.95, 0.99), values)


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    rng = Random(1)
    values = [rng.lognormvariate(7, 2) for _ in range(120_000)]
    run_log_df = create_df(
        spark, RUN_LOG, [(n, "consumer", NOON, 0, ms) for n, ms in enumerate(values)]
    )
    [estimates] = tuples(weekly_durations(run_log_df), "p50_ms", "p95_ms", "p99_ms")
    assert_quantiles(estimates, (0.5, 0.95, 0.99), values)


def test_lag_percentiles(spark, folder):
    lags_sql = f"""
        SELECT topic, appended_at::DATE, list((epoch_us(appended_at) - epoch_us(event_ts)) / 1e6)
        FROM (
            SELECT DISTINCT topic, partition_no, offset_no, appended_at, event_ts
            FROM ({load_sql_definition("loaded_topic_events")})
            JOIN topic_records USING (topic, partition_no, offset_no)
        ) GROUP BY ALL"""
    exact = index_by_key(run_query(folder, lags_sql))
    approx = index_by_key(approx_ingest_lag(spark, folder))
    assert approx and approx.keys() == exact.keys()
    for key, (event_count, max_lag, *estimates) in approx.items():
        values = exact[key][0]
        assert (event_count, max_lag) == (len(values), max(values))
        assert_quantiles(estimates, (0.5, 0.95, 0.99), values)


def test_price_percentiles(spark, folder):
    prices_sql = f"""
        SELECT category, date_trunc('month', fetched_at)::DATE, list(price_usd)
        FROM ({load_sql_definition("usable_prices")})
        JOIN (SELECT DISTINCT item_id, category FROM ({load_sql_definition("asset_dimension")}))
        USING (item_id) WHERE category IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_query(folder, prices_sql))
    approx = index_by_key(approx_price_distribution(spark, folder))
    assert approx and approx.keys() == exact.keys()
    for key, (quote_count, *estimates) in approx.items():
        assert quote_count == len(exact[key][0])
        assert_quantiles(estimates, (0.05, 0.5, 0.95), map(float, exact[key][0]))


@pytest.fixture
def many_keys(tables) -> str:
    """Write tables whose asset and message key cardinalities exceed sketch capacity."""
    keys = (
        ["hot"] * 20_000
        + ["edge"] * 600
        + ["cool"] * 299
        + list(map(str, range(39_101)))
    )
    Random(1).shuffle(keys)
    timestamps = [NOON + timedelta(days=days) for days in (0, 29, 30)]
    return tables(
        topic_records=[
            ("topic", 0, n, key, None, NOON) for n, key in enumerate([*keys, None])
        ],
        assets_history=[
            {"asset_id": key, "item_id": key[-2:], "last_updated": timestamps[n % 3]}
            for n, key in enumerate(keys)
        ],
    )


@pytest.mark.parametrize("folder", ["sample", "rough", "many_keys"], indirect=True)
def test_distinct_holdings(spark, folder):
    counts_sql = """
        SELECT day, count(*) FILTER (own),
            count(DISTINCT asset_id) FILTER (own), count(DISTINCT item_id) FILTER (own),
            count(DISTINCT asset_id), count(DISTINCT item_id)
        FROM (
            SELECT *, last_updated::DATE = day AS own
            FROM (SELECT DISTINCT last_updated::DATE AS day FROM assets_history)
            JOIN assets_history ON last_updated::DATE BETWEEN day - 29 AND day
        ) GROUP BY day"""
    exact = index_by_key(run_query(folder, counts_sql))
    approx = index_by_key(approx_active_holdings(spark, folder))
    assert approx == {
        key: pytest.approx(expected, rel=0.05, abs=2) for key, expected in exact.items()
    }


@pytest.mark.parametrize("folder", ["sample", "rough", "many_keys"], indirect=True)
def test_hot_keys(spark, folder):
    topic_keys = tuples(
        run_query(
            folder, "SELECT topic, msg_key FROM topic_records WHERE msg_key NOTNULL"
        )
    )
    exact = Counter(topic_keys)
    topic_totals = Counter(topic for topic, _ in topic_keys)
    approx = index_by_key(approx_hot_topic_keys(spark, folder))

    def get_frequent_keys(min_share: float) -> set:
        return {
            key
            for key, count in exact.items()
            if count >= min_share * topic_totals[key[0]]
        }

    assert set() < get_frequent_keys(0.01) <= approx.keys() <= get_frequent_keys(0.005)
    for key, (total, estimate) in approx.items():
        assert total == topic_totals[key[0]]
        assert abs(estimate - exact[key]) <= 0.005 * total
