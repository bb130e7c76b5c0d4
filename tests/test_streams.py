"""Tests for how streaming jobs apply late and duplicate records to their output tables."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from tests.support import append_file, parse_datetime, tuples
from trovemark.plans.marts.incremental import dim_assets_incremental_merge
from trovemark.sources.keyed_table import KeyedTable
from trovemark.sources.tables import RUN_LOG, TOPIC_RECORDS
from trovemark.streaming.ingest import consumer_stream_ingest, stream_replay_dedupe
from trovemark.streaming.latest import (
    stream_dim_assets,
    stream_latest_exchange_rates,
    stream_latest_prices,
)
from trovemark.streaming.monitoring import (
    stream_function_alarms,
    stream_ingest_sessions,
)
from trovemark.streaming.portfolio import (
    LiveMarts,
    stream_portfolio_refresh,
    stream_run_valuation,
)
from trovemark.streaming.prices import stream_price_daily_bars, stream_price_move_alerts

START = parse_datetime("2025-05-01 23:55")
OFFSETS = count()


def make_event(topic: str, day: int, seconds: int = 0, **fields) -> tuple:
    """Build a topic record for an event on ``day`` of May, appended ``seconds`` after ``START``."""
    payload = json.dumps({**fields, "timestamp": f"2025-05-{day:02}T07:00:00Z"})
    return topic, 0, next(OFFSETS), None, payload, START + timedelta(seconds=seconds)


def make_price_event(day: int, price: float, seconds: int = 0) -> tuple:
    return make_event(
        "market-price-events", day, seconds, item_id="Axe", price_usd=price
    )


def holding(day: int, asset_id: str, item_id: str = "Axe", **fields) -> tuple:
    return make_event(
        "db-inventory-events", day, asset_id=asset_id, item_id=item_id, **fields
    )


def make_rate_event(day: int, rate: float, currency: str = "USD") -> tuple:
    return make_event(
        "exchange-rate-events",
        day,
        from_currency=currency,
        to_currency="PLN",
        rate=rate,
    )


def read_latest_upserts(spark, out: str, name: str, *columns: str) -> list[tuple]:
    """Return the rows written by the latest upsert step of a keyed table."""
    latest_step_dir = max(
        Path(out, name).glob("*/step=*"), key=lambda path: int(path.name[5:])
    )
    return tuples(spark.read.parquet(str(latest_step_dir)), *columns)


@pytest.fixture
def feed(spark, tables, out):
    """Return a function that appends rows to a streaming source and runs a job to process them."""
    asset = {"asset_id": "a", "item_id": "Axe", "quantity": 2, "last_updated": START}
    input_dir = tables(assets_history=[asset])

    def append_and_run(job, *rows, table=TOPIC_RECORDS, **options):
        append_file(input_dir, table, list(rows))
        return job(spark, input_dir, out, **options)

    return append_and_run


def test_upserts_keep_highest_version_and_at_most_two_snapshots(spark, out):
    def make_df(*rows: tuple):
        return spark.createDataFrame(list(rows), "key string, version int")

    table = KeyedTable.like(make_df(), out, "table", ["key"], ["version"])
    table.upsert(make_df())
    assert table.is_new() and table.read().isEmpty()
    for step, version in enumerate([5, 7, 6, 1, 2, 3], 8):
        table.upsert(make_df(("a", version), ("b", step)))
    table.upsert(make_df(("a", 3), ("b", 13)), fold=False)
    assert tuples(table.read()) == [("a", 7), ("b", 13)]
    assert len(list(Path(table.path).iterdir())) == 2
    assert ("a", 7) in tuples(spark.read.parquet(table.path), "key", "version")


def test_small_upserts_defer_compaction_until_max_pending_is_exceeded(spark, out):
    df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS version")
    table = replace(
        KeyedTable.like(df, out, "table", ["key"], ["version"]), max_pending=3
    )
    table.upsert(df)
    for expected_steps in ([0, 1], [0, 1, 2], [0, 1, 2, 3], [4]):
        table.upsert(df.limit(1))
        assert tuples(table.versions().select("step").distinct()) == list(
            zip(expected_steps)
        )


def test_late_quote_adds_and_retracts_alerts(feed):
    def run_alerts(*quotes) -> list[tuple]:
        rows = tuples(
            feed(stream_price_move_alerts, *quotes), "previous_ts", "event_ts"
        )
        return [(previous_ts.day, event_ts.day) for previous_ts, event_ts in rows]

    assert run_alerts(make_price_event(1, 100), make_price_event(4, 110)) == [(1, 4)]
    assert run_alerts(make_price_event(6, 99)) == [(1, 4), (4, 6)]
    assert run_alerts(make_price_event(3, 105)) == [(4, 6)]
    assert run_alerts(make_price_event(5, 50)) == [(4, 5), (5, 6)]
    assert run_alerts(make_price_event(5, 104), make_price_event(9, 10)) == [(6, 9)]


def test_alert_uses_late_arriving_quote_as_previous_price(feed):
    def make_other_quote(day: int) -> tuple:
        return make_event("market-price-events", day, item_id="Bow", price_usd=1)

    for batch in (
        [make_price_event(2, 100)],
        [make_other_quote(6)],
        [make_other_quote(1), make_price_event(5, 105)],
        [make_other_quote(8)],
    ):
        feed(stream_price_move_alerts, *batch)
    assert tuples(
        feed(stream_price_move_alerts, make_price_event(8, 50)), "previous_usd"
    ) == [(105,)]


def test_late_record_merges_two_sessions_across_midnight(feed):
    first = make_price_event(1, 1, seconds=0)
    last = make_price_event(1, 1, seconds=600)
    assert tuples(feed(stream_ingest_sessions, first, last), "record_count") == [
        (1,),
        (1,),
    ]
    merged_df = feed(stream_ingest_sessions, make_price_event(1, 1, seconds=300), first)
    assert tuples(merged_df, "first_at", "last_at", "record_count") == [
        (first[-1], last[-1], 3)
    ]


def test_late_invocation_raises_and_clears_an_alarm(feed):
    def run_alarms(*invocations) -> list[tuple]:
        alarms_df = feed(stream_function_alarms, *invocations, table=RUN_LOG)
        return tuples(alarms_df, "metric", "observed", "invocations")

    failed_invocation = (1, "producer", START, 1, 47999.9)
    assert run_alarms(
        failed_invocation, (2, "producer", START + timedelta(days=30), 0, 1.0)
    ) == [("errors", 1, 1)]
    assert run_alarms(failed_invocation, (3, "producer", START, -1, 48000.0)) == [
        ("duration", 48000, 2)
    ]


def test_new_rate_revalues_assets_without_events(spark, feed, out):
    def run_refresh(*records) -> list[tuple]:
        feed(stream_portfolio_refresh, *records)
        return tuples(
            LiveMarts(spark, out).fact.read(), "current_value_usd", "current_value_pln"
        )

    assert run_refresh(make_price_event(3, 10)) == [(20, None)]
    assert run_refresh(make_rate_event(3, 4), make_price_event(2, 99)) == [(20, 80)]


def test_dedupe_drops_redelivery_but_keeps_unseen_lower_offset(feed):
    earlier = make_price_event(1, 5)
    later = make_price_event(1, 5)
    assert tuples(feed(stream_replay_dedupe, later, later)) == [later]
    assert sorted(tuples(feed(stream_replay_dedupe, earlier, later))) == [
        earlier,
        later,
    ]


def test_consumer_deduplicates_within_redelivery_horizon(feed):
    first = make_price_event(1, 5)
    second = make_price_event(1, 6)
    feed(consumer_stream_ingest, first, first, redelivery_horizon="1 hour")
    ingested_df = feed(
        consumer_stream_ingest, first, second, redelivery_horizon="1 hour"
    )
    assert tuples(ingested_df, "price_usd") == [(5.0,), (6.0,)]


def test_quote_three_weeks_late_upserts_only_changed_alerts(spark, feed, out):
    def make_price_series(item: str) -> list[tuple]:
        days = range(1, 28, 2)
        return [
            make_event("market-price-events", day, item_id=item, price_usd=day)
            for day in days
        ]

    feed(stream_price_move_alerts, *make_price_series("Axe"), *make_price_series("Bow"))
    feed(stream_price_move_alerts, make_price_event(4, 5))
    upserted = read_latest_upserts(
        spark, out, "price_move_alerts", "item_id", "event_ts", "direction"
    )
    assert [
        (item, event_ts.day, direction) for item, event_ts, direction in upserted
    ] == [
        ("Axe", 4, "up"),
        ("Axe", 5, None),
    ]


def test_only_affected_assets_are_revalued_when_rate_is_unchanged(spark, feed, out):
    feed(
        stream_portfolio_refresh,
        holding(2, "b", "Bow"),
        holding(2, "c", "Cap"),
        make_rate_event(2, 4),
    )
    feed(
        stream_portfolio_refresh,
        make_price_event(3, 10),
        holding(3, "c", quantity=1),
        make_rate_event(1, 9),
    )
    feed(stream_portfolio_refresh, make_event("market-price-events", 4))
    upserted = read_latest_upserts(
        spark, out, "fct_portfolio", "asset_id", "current_value_pln"
    )
    assert upserted == [("a", 80), ("c", 40)]


def test_daily_bars_ignore_redeliveries_but_count_identical_events_at_new_offsets(feed):
    first = make_price_event(1, 10)
    feed(
        stream_price_daily_bars,
        first,
        first,
        make_price_event(2, 5),
        make_price_event(2, 0),
    )
    bars_df = feed(
        stream_price_daily_bars, first, make_price_event(1, 10), make_price_event(1, 40)
    )
    assert [row[2:] for row in tuples(bars_df)] == [
        (3, 10, 40, 20, 40),
        (1, 5, 5, 5, 5),
    ]


def test_valuation_uses_only_same_run_price_and_rate_regardless_of_arrival_order(feed):
    def run_valuation(*records) -> list[tuple]:
        return [row[3:] for row in tuples(feed(stream_run_valuation, *records))]

    holdings = holding(1, "a", quantity=2), holding(2, "a", quantity=3)
    assert run_valuation(*holdings, make_rate_event(1, 4)) == [
        (2, None, 4, None),
        (3, None, None, None),
    ]
    assert run_valuation(make_price_event(1, 10), make_price_event(2, 7)) == [
        (2, 10, 4, 80),
        (3, 7, None, None),
    ]
    assert run_valuation(
        make_price_event(1, 9), make_rate_event(2, 5), holding(1, "a")
    ) == [(2, 10, 4, 80), (3, 7, 5, 105)]


def test_older_events_are_ignored_and_highest_value_breaks_ties(feed):
    feed(
        stream_latest_prices,
        make_price_event(2, 5),
        make_rate_event(2, 4),
        make_rate_event(1, 9, "usd"),
    )
    assert tuples(
        feed(stream_latest_prices, make_price_event(1, 9), make_price_event(2, 6)),
        "price_usd",
    ) == [(6,)]
    rates_df = feed(
        stream_latest_exchange_rates, make_rate_event(1, 7), make_rate_event(2, 3)
    )
    assert tuples(rates_df, "from_currency", "rate") == [("USD", 4), ("usd", 9)]


def test_stream_resumes_from_incrementally_merged_dimension(feed):
    feed(dim_assets_incremental_merge)
    records = (
        holding(2, "b", category="old KEY"),
        holding(3, "b", quantity=0.5),
        holding(1, "a"),
    )
    dim_rows = tuples(
        feed(stream_dim_assets, *records), "asset_id", "quantity", "category"
    )
    assert dim_rows == [("a", 2, None), ("b", None, "Old Key")]
