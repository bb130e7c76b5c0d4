"""Test report jobs against small, hand-computed examples that cover boundary values."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.support import tuples, write_tables
from trovemark.jobs import JOBS

ONE_MICROSECOND = timedelta(microseconds=1)
PRICE_BODY = '{"success":true,"lowest_price":"$1,000.50"}'


def run_timestamp(day_of_month: int, seconds: int = 0) -> datetime:
    """Return 07:00 plus ``seconds`` on the given day of September 2025, which starts on a Monday."""
    return datetime(2025, 9, 1, 7) + timedelta(days=day_of_month - 1, seconds=seconds)


def day(day_of_month: int) -> date:
    return run_timestamp(day_of_month).date()


def make_daily_prices(item: str, *prices: float | None) -> list[tuple]:
    """Build one price row per day, starting on day 1. A price of None skips that day."""
    return [
        (item, float(price), run_timestamp(n))
        for n, price in enumerate(prices, 1)
        if price is not None
    ]


def make_asset_row(
    asset_id: str, item: str = "A", on: int = 1, quantity: int = 1, **more
) -> dict:
    ids = {"asset_id": asset_id, "item_id": item}
    return {**ids, "quantity": quantity, "last_updated": run_timestamp(on), **more}


def make_rate_row(rate: float, on: int = 1, currency: str = "USD") -> tuple:
    return currency, "PLN", float(rate), None, run_timestamp(on)


def make_inventory_row(asset_id: str, item: str | None = "A", **more) -> dict:
    return {"asset_id": asset_id, "item_id": item, **more}


def answer(
    response_id: int, item: str, status: int | None, body: str | None, on: int = 1
) -> tuple:
    return (
        response_id,
        run_timestamp(on),
        f"asset {response_id}",
        item,
        1,
        status,
        body,
        10 * response_id,
    )


def record(offset: int, on: int, **more) -> tuple:
    payload = json.dumps(
        {"item_id": "A", "timestamp": run_timestamp(on).isoformat(), **more}
    )
    return "market-price-events", 0, offset, None, payload, run_timestamp(9, offset)


class Example(NamedTuple):
    tables: dict[str, list]
    columns: str
    rows: list[tuple]


# Day 1: two units at $10 and an exchange rate of 4. Day 3: three at $12 and 5, plus a new asset.
TWO_DAYS = {
    "assets_history": [
        make_asset_row("a", quantity=2),
        make_asset_row("a", on=3, quantity=3),
        make_asset_row("b", on=3),
    ],
    "prices_history": make_daily_prices("A", 10, 12, None, 99),
    "exchange_rates": [make_rate_row(4), make_rate_row(5, 3)],
}
PLN = {"buy_currency": "pln", "buy_price": 50.0}

EXAMPLES = {
    "price_conflicts": Example(
        {
            "prices_history": [
                ("A", price, run_timestamp(1))
                for price in (1.0, 1.0, 2.0, 2.0, 3.0, 0.0)
            ]
        },
        "quotes distinct_prices low_usd high_usd usual_usd",
        [(5, 3, 1, 3, 2)],
    ),
    "price_gap_streaks": Example(
        {"prices_history": make_daily_prices("A", 1, None, 1, 0, None, 1, None, -1)},
        "gap_start gap_end gap_days is_open",
        [(day(4), day(5), 2, False), (day(7), day(8), 2, True)],
    ),
    "price_outliers": Example(
        {
            "prices_history": make_daily_prices("A", 2, 2, 4, 4, None, None, None, 9)
            + make_daily_prices("B", 3, 3, 3, 3, 1)
            + make_daily_prices("nearly", 3, 3, 3, 3, 8.999999999)
            + make_daily_prices("too far", 3, 3, 3, 3, None, None, None, None, 90)
        },
        "item_id price_day median_usd neighbours direction",
        [("A", day(8), 3, 4, "spike"), ("B", day(5), 3, 4, "dip")],
    ),
    "price_weekly_bars": Example(
        {
            "prices_history": make_daily_prices("A", 4, 9, None, None, None, None, 2, 7)
            + make_daily_prices("A", 1)
        },
        "week_start open_usd high_usd low_usd close_usd mean_usd quotes",
        [(day(1), 4, 9, 2, 2, 5, 3), (day(8), 7, 7, 7, 7, 7, 1)],
    ),
    "price_daily_filled": Example(
        {"prices_history": make_daily_prices("A", 0, 5, None, 6, -1)},
        "price_day close_usd age_days",
        [(day(2), 5, 0), (day(3), 5, 1), (day(4), 6, 0), (day(5), 6, 1)],
    ),
    "price_rolling_stats": Example(
        {"prices_history": make_daily_prices("A", 1, 2, None, None, None, None, 6, 3)},
        "price_day mean_7d mean_30d returns_30d volatility_30d",
        [
            (day(1), 1, 1, 0, None),
            (day(2), 1.5, 1.5, 1, None),
            (day(7), 3, 3, 1, None),
            (day(8), 11 / 3, 3, 2, math.log(2) * math.sqrt(2)),
        ],
    ),
    "price_max_drawdown": Example(
        {
            "prices_history": make_daily_prices("A", 8, 8, 2, 7, 8, 2)
            + make_daily_prices("B", 1, 2)
        },
        "item_id max_drawdown peak_day trough_day recovery_day",
        [("A", 0.75, day(1), day(3), day(5)), ("B", 0, None, None, None)],
    ),
    "category_price_index": Example(
        {
            "assets_history": [
                make_asset_row(asset_id, item, category="key")
                for asset_id, item in zip("abc", "AAB")
            ],
            "prices_history": make_daily_prices("A", 1, 8, 4)
            + make_daily_prices("B", 2, 1),
        },
        "category price_day priced_items daily_factor index_level",
        [("Key", day(2), 2, 2, 200), ("Key", day(3), 1, 0.5, 100)],
    ),
    "item_market_beta": Example(
        {
            "prices_history": make_daily_prices("A", *[1, 8] * 10, 1)
            + make_daily_prices("B", *[1, 2] * 10, 1)
            + make_daily_prices("a return short", *[1, 4] * 10)
        },
        "item_id return_days beta correlation",
        [("A", 20, 1.5, 1), ("B", 20, 0.5, 1)],
    ),
    "portfolio_rollup": Example(
        {
            "assets_history": [
                make_asset_row("a", buy_price=32.0),
                make_asset_row("no cost"),
            ],
            "prices_history": make_daily_prices("A", 10),
            "exchange_rates": [make_rate_row(4)],
        },
        "grouped_by assets valued_assets value_pln cost_pln pnl_pln return_pct",
        [
            (grouping, 2, 1, 40, 32, 8, 25)
            for grouping in ("both", "category", "channel", "total")
        ],
    ),
    "item_positions": Example(
        {
            "assets_history": [
                make_asset_row("a", buy_price=8.0),
                make_asset_row("b", quantity=3, buy_price=4.0),
                make_asset_row("c", "B", quantity=4),
                make_asset_row("none left", "C", quantity=0),
            ],
            "prices_history": make_daily_prices("A", 1) + make_daily_prices("B", 1),
            "exchange_rates": [make_rate_row(2)],
        },
        "item_id lots units average_cost_pln value_pln value_rank cumulative_share",
        [("A", 2, 4, 5, 8, 1, 0.5), ("B", 1, 4, None, 8, 2, 1)],
    ),
    "top_gainers_losers": Example(
        {
            "assets_history": [
                make_asset_row(asset_id, buy_price=0.995) for asset_id in "abcdefghijk"
            ]
            + [
                make_asset_row("even", buy_price=1.004),
                make_asset_row("loser", buy_price=1.005),
            ],
            "prices_history": make_daily_prices("A", 1),
            "exchange_rates": [make_rate_row(1)],
        },
        "asset_id side rank_no pnl_total_pln",
        [
            (asset_id, "gain", rank, 0.01)
            for rank, asset_id in enumerate("abcdefghij", 1)
        ]
        + [("loser", "loss", 1, -0.01)],
    ),
    "portfolio_daily_value": Example(
        TWO_DAYS,
        "valuation_day assets value_pln change_pln peak_value_pln",
        [(day(1), 1, 80, None, 80), (day(3), 2, 240, 160, 240)],
    ),
    "value_change_attribution": Example(
        TWO_DAYS,
        "carried_assets change_pln price_effect_pln rate_effect_pln holdings_effect_pln",
        [(1, 160, 16, 24, 120)],
    ),
    "time_weighted_return": Example(
        TWO_DAYS,
        "valuation_day daily_factor index_level",
        [(day(1), 1, 100), (day(3), 1.5, 150)],
    ),
    "closed_position_pnl": Example(
        {**TWO_DAYS, "inventory": [make_inventory_row("b")]},
        "asset_id last_held_day exit_value_pln",
        [("a", day(3), 180)],
    ),
    "converted_cost_pnl": Example(
        {
            "assets_history": [
                make_asset_row(
                    "a",
                    quantity=3,
                    buy_price=0.375,
                    buy_currency=" eur",
                    buy_date=day(2),
                ),
                make_asset_row("b", buy_price=1.0, buy_currency="EUR", buy_date=day(1)),
                make_asset_row("c", buy_price=7.0),
            ],
            "exchange_rates": [
                make_rate_row(4, 2, "EUR"),
                make_rate_row(5, 2, "EUR"),
                make_rate_row(9, 3, "EUR"),
            ],
        },
        "asset_id cost_currency purchase_rate cost_pln",
        [("a", "EUR", 5, 5.63), ("b", "EUR", None, None), ("c", "PLN", 1, 7)],
    ),
    "channel_purchase_premium": Example(
        {
            "assets_history": [
                make_asset_row(str(n), quantity=2, buy_date=day(n), **PLN)
                for n in (8, 9)
            ],
            "prices_history": make_daily_prices("A", 10),
            "exchange_rates": [make_rate_row(4), make_rate_row(0, 2)],
        },
        "buy_month purchases paid_pln market_pln paid_ratio",
        [(day(1), 1, 100, 80, 1.25)],
    ),
    "portfolio_value_at_risk": Example(
        {
            "assets_history": [make_asset_row("a")],
            "prices_history": make_daily_prices("A", 250, 125, *[100] * 20),
            "exchange_rates": [make_rate_row(1)],
        },
        "exposure_pln observed_days var_pln shortfall_pln",
        [(100, 21, 20, 35)],
    ),
    "stale_valuations": Example(
        {
            "assets_history": [
                make_asset_row(item.lower(), item, on=3) for item in "ABCD"
            ],
            "prices_history": make_daily_prices("A", 1)
            + [("B", 2.0, run_timestamp(1) - ONE_MICROSECOND)]
            + make_daily_prices("C", 3, 0),
        },
        "item_id problem fallback_price_usd",
        [("B", "stale", 2), ("C", "bad_price", 3), ("D", "never_priced", None)],
    ),
    "producer_run_summary": Example(
        {
            "price_responses": [answer(n, "A", 200, PRICE_BODY) for n in (1, 1, 2)]
            + [answer(3, "A", 500, PRICE_BODY)],
            "fx_responses": [
                (
                    n,
                    run_timestamp(n),
                    "USD",
                    "today",
                    1,
                    200,
                    '{"rates":[{"mid":3.9},{"mid":1,"mid":2}]}',
                    5,
                )
                for n in (1, 2)
            ],
        },
        "inventory_events_sent price_events_sent prices_skipped exchange_rate_usd_pln",
        [(3, 2, 1, 3.9)],
    ),
    "price_lookup_health": Example(
        {
            "price_responses": [
                answer(n, "A", 200, body) for n, body in enumerate([PRICE_BODY, "{"])
            ]
            + [
                answer(n, "A", status, "{}")
                for n, status in enumerate([200, 429, 404], 2)
            ]
            + [answer(n, "A", None, None) for n in (5, 6, 7, 7)]
        },
        "outcome responses total_ms run_share",
        [
            ("http_error", 1, 40, 0.125),
            ("malformed", 1, 10, 0.125),
            ("no_price", 1, 20, 0.125),
            ("priced", 1, 0, 0.125),
            ("throttled", 1, 30, 0.125),
            ("timeout", 3, 180, 0.375),
        ],
    ),
    "lookup_retry_list": Example(
        {
            "inventory": [make_inventory_row("a"), make_inventory_row("b", "B")],
            "price_responses": [
                answer(1, "A", 200, PRICE_BODY),
                answer(2, "A", 429, None, on=2),
                answer(3, "B", 200, '{"success":false}'),
                answer(4, "sold", 429, None),
            ],
        },
        "item_id last_priced_at failed_runs worth_retrying",
        [("A", run_timestamp(1), 1, True), ("B", None, 1, False)],
    ),
    "topic_offset_audit": Example(
        {
            "topic_records": [
                record(*args) for args in ((3, 2), (4, 2), (6, 1), (6, 1), (10, 3))
            ]
        },
        "deliveries distinct_records gaps missing_offsets largest_gap late_events",
        [(5, 4, 2, 4, 3, 1)],
    ),
    "event_schema_drift": Example(
        {
            "topic_records": [record(n, 1, fee=1) for n in (1, 1, 2)]
            + [record(3, 1, price_usd=1)]
        },
        "payload_field event_count first_seen last_seen",
        [("fee", 2, run_timestamp(9, 1), run_timestamp(9, 2))],
    ),
    "asset_version_history": Example(
        {
            "assets_history": [
                make_asset_row("a", on=n, category=category)
                for n, category in ((1, "key"), (3, "KEY"), (4, "case"), (5, "key"))
            ]
        },
        "version_no category valid_from valid_to last_seen",
        [
            (1, "Key", run_timestamp(1), run_timestamp(4), run_timestamp(3)),
            (2, "Case", run_timestamp(4), run_timestamp(5), run_timestamp(4)),
            (3, "Key", run_timestamp(5), None, run_timestamp(5)),
        ],
    ),
    "inventory_daily_changes": Example(
        {
            "assets_history": [
                make_asset_row("a"),
                make_asset_row("b", on=3),
                make_asset_row("a", on=4),
                make_asset_row("b", "B", 4, 2),
            ]
        },
        "snapshot_day asset_id change_type old_quantity new_quantity",
        [
            (day(3), "a", "removed", 1, None),
            (day(3), "b", "added", None, 1),
            (day(4), "a", "returned", None, 1),
            (day(4), "b", "resized", 1, 2),
        ],
    ),
    "inventory_dim_reconciliation": Example(
        {
            "inventory": [
                make_inventory_row("a", quantity=Decimal("1.9")),
                make_inventory_row("b"),
                make_inventory_row("c"),
            ],
            "assets_history": [
                make_asset_row("a", buy_price=0.0),
                make_asset_row("b"),
                make_asset_row("d"),
            ],
        },
        "asset_id status source_buy_price",
        [("b", "differs", 0), ("c", "not_loaded", 0), ("d", "removed", None)],
    ),
    "inventory_preflight": Example(
        {
            "inventory": [
                (
                    "a",
                    "A",
                    Decimal(1),
                    " pln",
                    "2025-02-30",
                    "",
                    "",
                    Decimal("0.5"),
                    None,
                    None,
                ),
                ("b", None, Decimal(1), "USD", None, None, "", Decimal(1), None, None),
            ]
        },
        "asset_id field_name effect",
        [
            ("a", "buy_date", "rejected"),
            ("a", "quantity", "not_positive"),
            ("a", "quantity", "truncated"),
            ("b", "buy_currency", "unconverted"),
            ("b", "category", "defaulted"),
            ("b", "item_id", "unpublished"),
        ],
    ),
    "inventory_upsert": Example(
        {
            "inventory_puts": [
                (
                    n,
                    run_timestamp(1),
                    json.dumps({"asset_id": {"S": key}, "item_id": {"S": 7}}),
                )
                for n, key in enumerate([5, True, {"a": 1}, "", "5"])
            ]
        },
        "asset_id item_id outcome",
        [("5", None, "inserted")],
    ),
    "inventory_audit_trail": Example(
        {
            "inventory": [make_inventory_row("a", quantity=Decimal(1000))],
            "inventory_puts": [
                (
                    n,
                    run_timestamp(1),
                    '{"asset_id":{"S":"a"},"quantity":{"N":"0"},"category":{"S":""}}',
                )
                for n in (1, 2)
            ],
        },
        "put_id field_name change_type old_value new_value",
        [
            (1, "category", "set", None, ""),
            (1, "item_id", "cleared", "A", None),
            (1, "quantity", "changed", "1000.000000000", "0.000000000"),
        ],
    ),
    "duplicate_purchases": Example(
        {
            "inventory": [
                make_inventory_row(asset_id, buy_date="today") for asset_id in "ab"
            ]
            + [make_inventory_row("c", buy_date="today", quantity=Decimal(1))]
            + [make_inventory_row(asset_id, buy_date="") for asset_id in "de"]
        },
        "asset_id group_size duplicate_of",
        [("a", 3, None), ("b", 3, "a"), ("c", 3, None)],
    ),
    "run_completeness": Example(
        {
            "assets_history": [
                make_asset_row(str(n), on=on) for on in (1, 2, 3) for n in range(6 - on)
            ],
            "prices_history": make_daily_prices("A", 1, 0)
            + make_daily_prices("not held", 1),
            "exchange_rates": [make_rate_row(4, 2), make_rate_row(4, 3, "usd")],
        },
        "run_ts assets priced_items has_rate looks_cut",
        [
            (run_timestamp(1), 5, 1, False, False),
            (run_timestamp(2), 4, 0, True, False),
            (run_timestamp(3), 3, 0, False, True),
        ],
    ),
    "alarm_episodes": Example(
        {
            "run_log": [
                (n, "consumer", run_timestamp(1, n), 0, 24_000.0 + n)
                for n in (0, 599, 900)
            ]
        },
        "raised_at cleared_at periods peak",
        [
            (run_timestamp(1), run_timestamp(1, 600), 2, 24_599),
            (run_timestamp(1, 900), run_timestamp(1, 1200), 1, 24_900),
        ],
    ),
    "source_freshness": Example(
        {
            "assets_history": [make_asset_row("a")],
            "prices_history": make_daily_prices("A", 1, 0),
            "exchange_rates": [make_rate_row(4)],
        },
        "usable_rows newest_at status",
        [(1, run_timestamp(1), "error")] * 3,
    ),
}


@pytest.fixture(scope="module")
def run_case(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    return lambda job: JOBS[job](
        spark, write_tables(base_dir / job, **EXAMPLES[job].tables)
    ).toArrow()


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_hand_computed_rows(outcome, job):
    def to_comparable(value: object) -> object:
        return (
            pytest.approx(float(value)) if isinstance(value, float | Decimal) else value
        )

    rows = tuples(outcome, *EXAMPLES[job].columns.split())
    assert [tuple(map(to_comparable, row)) for row in rows] == EXAMPLES[job].rows


def test_source_freshness_warns_after_one_missed_run_and_errors_after_two(
    spark, tables
):
    data_dir = tables(**EXAMPLES["source_freshness"].tables)
    for hours, status in ((26, "pass"), (50, "warn"), (50.01, "error")):
        freshness_df = JOBS["source_freshness"](
            spark, data_dir, run_timestamp(1) + timedelta(hours=hours)
        )
        assert tuples(freshness_df, "status") == [(status,)] * 3
