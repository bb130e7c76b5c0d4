"""Test the dimension and fact tables on cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.definitions import run_reference_query
from tests.support import (
    append_file,
    assert_same_rows,
    parse_datetime,
    create_df,
    read_output_table,
    tuples,
)
from trovemark.operators.quality import QualityError
from trovemark.plans.history.compaction import history_compaction
from trovemark.plans.marts.build import fct_portfolio_build, portfolio_as_of
from trovemark.plans.marts.fact import portfolio_fact
from trovemark.plans.marts.incremental import dim_assets_incremental_merge
from trovemark.plans.portfolio.timeline import asset_daily_valuation
from trovemark.sources.tables import (
    ASSETS_HISTORY,
    HISTORIES,
    PRICES_HISTORY,
    Histories,
)

MONDAY, TUESDAY, WEDNESDAY = (
    parse_datetime(f"2025-03-{day} 07:00") for day in (10, 11, 12)
)
AMOUNT_COLUMNS = (
    "current_price_pln",
    "current_value_usd",
    "current_value_pln",
    "pnl_per_unit_pln",
    "pnl_total_pln",
    "pnl_pct",
)


def make_asset_row(
    asset_id="a", item_id="Axe", buy_price=30.0, quantity=2, last_updated=MONDAY, **more
):
    fields = {
        "asset_id": asset_id,
        "item_id": item_id,
        "buy_price": buy_price,
        "quantity": quantity,
    }
    return {**fields, "last_updated": last_updated, **more}


def make_rate_row(rate=4.0, timestamp=MONDAY, from_currency="USD"):
    return from_currency, "PLN", rate, None, timestamp


@pytest.fixture
def fact(spark):
    def build(
        assets=(make_asset_row(),),
        prices=(("Axe", 10.0, MONDAY),),
        rates=(make_rate_row(),),
    ):
        inputs = zip(HISTORIES, (assets, prices, rates))
        return portfolio_fact(
            Histories(*(create_df(spark, table, rows) for table, rows in inputs))
        )

    return build


@pytest.mark.parametrize(
    "case, amounts",
    [
        pytest.param({}, "40 20 80 10 20 33.33", id="plain"),
        pytest.param({"rates": []}, "- 20 - - - -", id="no rate at all"),
        pytest.param(
            {"prices": [("axe", 10.0, MONDAY)]}, "- - - - - -", id="other spelling"
        ),
        pytest.param(
            {"assets": [make_asset_row(buy_price=0.0)]}, "40 20 80 40 80 -", id="a gift"
        ),
        pytest.param(
            {"assets": [make_asset_row(buy_currency="usd")]},
            "40 20 80 10 20 33.33",
            id="cost unconverted",
        ),
        pytest.param(
            {
                "rates": [
                    make_rate_row(),
                    make_rate_row(5.0, TUESDAY, "EUR"),
                    make_rate_row(6.0, TUESDAY, "usd"),
                ]
            },
            "40 20 80 10 20 33.33",
            id="newer rates of other pairs",
        ),
        pytest.param(
            {"prices": [("Axe", 10.0, MONDAY), ("Axe", None, TUESDAY)]},
            "- - - - - -",
            id="newest price is null",
        ),
        pytest.param(
            {
                "prices": [
                    ("Axe", price, MONDAY)
                    for price in (9.0, 10.0, None, float("nan"), 1e9)
                ]
            },
            "40 20 80 10 20 33.33",
            id="highest price of a run",
        ),
        pytest.param(
            {
                "assets": [make_asset_row(buy_price=0.001, quantity=3)],
                "prices": [("Axe", 0.005, MONDAY)],
                "rates": [make_rate_row(1.0)],
            },
            "0.01 0.02 0.02 0 0.01 400",
            id="totals are rounded once",
        ),
        pytest.param(
            {"assets": [make_asset_row(quantity=2**62)]},
            "40 - - 10 - 33.33",
            id="too large",
        ),
    ],
)
def test_fact_amounts_for_single_asset(fact, case, amounts):
    expected = tuple(
        None if amount == "-" else Decimal(amount) for amount in amounts.split()
    )
    assert tuples(fact(**case), *AMOUNT_COLUMNS) == [expected]


def test_fact_uses_latest_snapshot_and_retains_removed_assets(fact):
    assets = [
        make_asset_row(quantity=None, last_updated=TUESDAY),
        make_asset_row(quantity=9),
        make_asset_row("gone"),
    ]
    assert tuples(fact(assets), "asset_id", "quantity") == [("a", None), ("gone", 2)]


def test_ties_are_broken_on_staged_values(fact):
    assets = [
        make_asset_row(buy_currency="eur", quantity=9),
        make_asset_row(buy_currency="PLN"),
    ]
    assets.append(make_asset_row(buy_price=float("nan"), buy_currency="USD"))
    assert tuples(fact(assets), "buy_currency", "quantity") == [("PLN", 2)]


def test_quality_check_failure_preserves_marts_report_and_views(spark, tables, out):
    input_dir = tables(
        assets_history=[make_asset_row(), make_asset_row("b", "")],
        exchange_rates=[make_rate_row()],
    )
    with pytest.raises(QualityError, match="current_price_usd not_null: 2"):
        fct_portfolio_build(spark, input_dir, out, strict=True)
    table_counts = {"dim_assets": 2, "fct_portfolio": 2, "test_report": 8}
    assert {
        name: read_output_table(spark, out, name).count() for name in table_counts
    } == table_counts
    view_counts = {"stg_assets": 2, "stg_prices": 0, "stg_exchange_rates": 1}
    view_counts |= {"latest_prices": 0, "latest_exchange_rates": 1, "fct_portfolio": 2}
    assert {name: spark.table(name).count() for name in view_counts} == view_counts


def test_cutoff_is_exclusive_and_supports_time_zones(spark, tables):
    input_dir = tables(
        assets_history=[make_asset_row(), make_asset_row("late", last_updated=TUESDAY)],
        prices_history=[("Axe", 10.0, MONDAY), ("Axe", 11.0, TUESDAY)],
    )
    snapshot_df = portfolio_as_of(
        spark, input_dir, parse_datetime("2025-03-11T09:00+02:00")
    )
    assert tuples(snapshot_df, "asset_id", "current_price_usd") == [("a", 10)]


def test_incremental_merge_resumes_with_appended_data(spark, tables, out):
    initial_rows = [make_asset_row(asset_id) for asset_id in ("idle", "same", "grown")]
    updated_row, new_row = (
        make_asset_row(asset_id, quantity=3, last_updated=WEDNESDAY)
        for asset_id in ("grown", "new")
    )
    input_dir = tables(
        assets_history=[
            *initial_rows,
            make_asset_row("same", last_updated=TUESDAY),
            new_row,
        ]
    )
    dim_assets_incremental_merge(spark, input_dir, out, TUESDAY.date(), days=1)
    append_file(
        input_dir,
        ASSETS_HISTORY,
        [updated_row, make_asset_row("late", last_updated=TUESDAY)],
    )
    for _ in range(2):
        merged_df = dim_assets_incremental_merge(spark, input_dir, out)
        assert tuples(merged_df, "asset_id", "outcome") == [
            ("grown", "updated"),
            ("idle", "untouched"),
            ("late", "inserted"),
            ("new", "inserted"),
            ("same", "refreshed"),
        ]


def test_incremental_merge_handles_late_rows_reruns_and_out_of_order_days(
    spark, tables, out
):
    input_dir = tables(assets_history=[make_asset_row(last_updated=WEDNESDAY)])
    dim_assets_incremental_merge(spark, input_dir, out)
    timestamps = {
        "early": TUESDAY,
        "old": parse_datetime("2024-01-01 07:00"),
        "rerun": parse_datetime("2025-03-12 19:00"),
    }
    append_file(
        input_dir,
        ASSETS_HISTORY,
        [
            make_asset_row(asset_id, last_updated=timestamps[asset_id])
            for asset_id in timestamps
        ],
    )
    merged_df = dim_assets_incremental_merge(spark, input_dir, out)
    assert_same_rows(
        merged_df.drop("outcome"), run_reference_query("dim_assets_build", input_dir)
    )


def test_overwriting_one_valuation_day_preserves_other_days(spark, tables, out):
    input_dir = tables(
        assets_history=[
            make_asset_row(last_updated=ts) for ts in (MONDAY, TUESDAY, WEDNESDAY)
        ],
        prices_history=[("Axe", 10.0, MONDAY)],
    )
    asset_daily_valuation(spark, input_dir, out)
    append_file(input_dir, PRICES_HISTORY, [("Axe", 12.0, MONDAY)])
    valuations_df = asset_daily_valuation(
        spark, input_dir, out, TUESDAY.date(), TUESDAY.date()
    )
    assert tuples(valuations_df, "valuation_day", "current_price_usd") == [
        (date(2025, 3, 10), 10),
        (date(2025, 3, 11), 12),
        (date(2025, 3, 12), 10),
    ]


def test_compaction_is_idempotent_and_preserves_mart_results(spark, rough, out):
    history_compaction(spark, rough, out, last_day=TUESDAY.date())
    history_compaction(spark, rough, out, first_day=MONDAY.date())
    assert history_compaction(spark, out).filter("rows_removed != 0").isEmpty()
    fact_df = portfolio_fact(Histories.read(spark, out))
    assert_same_rows(fact_df, run_reference_query("fct_portfolio_build", rough))
    assert_same_rows(
        portfolio_as_of(spark, out), run_reference_query("portfolio_as_of", rough)
    )
