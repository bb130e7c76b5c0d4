"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import inspect
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import parse_datetime, create_df
from trovemark.jobs import JOBS
from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.plans.history.compaction import history_compaction
from trovemark.plans.history.holdings import holding_intervals, snapshot_days
from trovemark.plans.marts.fact import portfolio_fact
from trovemark.plans.producer.publish import RunInputs, build_run_events, run_name
from trovemark.sources.events import RATE_EVENTS, decode_valid_events
from trovemark.sources.sinks import append_batch
from trovemark.sources.tables import (
    ASSETS_HISTORY,
    EXCHANGE_RATES,
    FX_RESPONSES,
    PRICE_RESPONSES,
    PRICES_HISTORY,
    TOPIC_RECORDS,
    Histories,
)

REPORT_JOBS = [
    job for job in JOBS if "output_dir" not in inspect.signature(JOBS[job]).parameters
]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run_case(large, empty):
    return lambda job: get_physical_plan(JOBS[job](large, empty))


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_report_uses_only_equi_joins_and_no_python_udfs(outcome, job):
    assert not re.findall("CartesianProduct|NestedLoopJoin|EvalPython", outcome)


def test_lookup_uses_skew_join_for_hot_key(large):
    df = large.range(0, 90_000, 1, 8).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    counts_df = df.groupBy("key").count()
    result_df = (
        lookup(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert len(result_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(result_df)


def test_broadcasts_only_when_size_bound_is_small(large):
    df = large.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(broadcast_if_small(df, 10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(broadcast_if_small(df, 10**9), "id")
    )


def test_latest_prices_partially_aggregates_before_single_shuffle(large, sample):
    operators = re.findall(
        "Exchange|partial_max", get_physical_plan(JOBS["latest_prices"](large, sample))
    )
    assert operators == ["Exchange", "partial_max"]


def test_top_gainers_losers_limits_before_shuffle_and_pushes_down_currency_filter(
    large, sample
):
    plan = get_physical_plan(JOBS["top_gainers_losers"](large, sample))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert "EqualTo(from_currency,USD), EqualTo(to_currency,PLN)" in plan


def test_unused_columns_are_pruned(large, sample):
    read_schema = "struct<asset_id:string,item_id:string,last_updated:timestamp_ntz>"
    assert f"ReadSchema: {read_schema}" in get_physical_plan(
        JOBS["stale_valuations"](large, sample)
    )


def test_payload_is_parsed_once_without_shuffle(large, sample):
    events_df = decode_valid_events(TOPIC_RECORDS.read(large, sample)).filter(
        "price_usd > 0"
    )
    assert re.findall("from_json|Exchange", get_physical_plan(events_df)) == [
        "from_json"
    ]


def test_topic_filter_is_pushed_down(large, sample):
    rates_df = decode_valid_events(TOPIC_RECORDS.read(large, sample), [RATE_EVENTS])
    assert "StringContains(topic,exchange-rate-events)" in get_physical_plan(rates_df)


def test_holding_intervals_have_far_fewer_rows_than_snapshots(spark, sample):
    history_df = ASSETS_HISTORY.read(spark, sample)
    assert (
        holding_intervals(history_df, snapshot_days(history_df)).count()
        < history_df.count() / 5
    )


def test_date_filter_is_pushed_down_and_prunes_compacted_partitions(large, tables, out):
    input_dir = tables(
        prices_history=[("Axe", 1.0, parse_datetime("2025-03-01 07:00"))]
    )
    day = date(2025, 3, 1)
    assert "GreaterThanOrEqual(timestamp" in get_physical_plan(
        PRICES_HISTORY.read_days(large, input_dir, day, day)
    )
    history_compaction(large, input_dir, out)
    plan = get_physical_plan(PRICES_HISTORY.read_days(large, out, day, day))
    assert re.search(r"PartitionFilters: \[[^]]*history_day#\d+ >= 2025-03-01", plan)


def test_run_reads_only_its_own_batch_partition(large, empty, out):
    run_time = parse_datetime("2025-05-07 07:00")
    for table in (PRICE_RESPONSES, FX_RESPONSES):
        append_batch(create_df(large, table, []), out, table.name, run_name(run_time))
    plan = get_physical_plan(
        build_run_events(RunInputs.read(large, empty, out), run_time)
    )
    assert (
        len(re.findall(rf"PartitionFilters: \[[^]]*= {run_name(run_time)}", plan)) == 2
    )


def test_portfolio_fact_uses_skew_join_for_hot_item(large):
    df = large.range(0, 60_000, 1, 8).selectExpr(
        "string(id) AS asset_id",
        "string(if(id % 3 = 0, 0, id)) AS item_id",
        "timestamp_ntz'2025-03-01' AS last_updated",
    )
    assets_df = df.unionByName(
        create_df(large, ASSETS_HISTORY, []), allowMissingColumns=True
    )
    prices_df = df.selectExpr("item_id", "1d AS price_usd", "last_updated AS timestamp")
    fact_df = portfolio_fact(
        Histories(assets_df, prices_df, create_df(large, EXCHANGE_RATES, []))
    )
    total_df = fact_df.agg(F.sum("current_price_usd"), F.max("asset_sk"))
    assert total_df.collect()[0][0] == 60_000 and "skew=true" in get_physical_plan(
        total_df
    )
