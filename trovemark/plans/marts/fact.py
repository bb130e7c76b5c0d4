"""Portfolio fact table: current value and unrealised profit of each asset."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.functions.money import convert, ratio, to_cents, value_of
from trovemark.operators.joins import lookup
from trovemark.plans.marts.dimension import asset_dimension
from trovemark.plans.marts.latest import is_valuation_pair, newest_prices, newest_rates
from trovemark.sources.tables import Histories

FCT_PORTFOLIO = "fct_portfolio"


@cache
def _measures() -> tuple[Column, ...]:
    """Return the fact table's measure columns, cached for reuse across micro-batches."""
    price_usd = F.col("price_usd")
    price_pln = F.col("price_pln")
    gain_pln = F.col("gain_pln")
    quantity = F.col("quantity")
    return (
        price_usd.alias("current_price_usd"),
        to_cents(price_pln).alias("current_price_pln"),
        F.col("price_fetched_at"),
        F.col("fx.rate").alias("usd_pln_rate"),
        F.col("fx.rate_fetched_at").alias("rate_fetched_at"),
        value_of(price_usd, quantity).alias("current_value_usd"),
        value_of(price_pln, quantity).alias("current_value_pln"),
        to_cents(gain_pln).alias("pnl_per_unit_pln"),
        value_of(gain_pln, quantity).alias("pnl_total_pln"),
        to_cents(ratio(gain_pln, F.col("buy_price_pln")) * 100).alias("pnl_pct"),
    )


def value_assets(
    dimension_df: DataFrame, prices_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Value each asset using the given latest prices and exchange rates.

    Assets without a price or rate are kept, with nulls in the dependent columns. The purchase
    price is treated as PLN regardless of its currency. Totals are rounded once, not derived from
    rounded unit amounts. Only one rate is needed, so a scalar subquery is used to avoid a join.
    """
    assets_df = dimension_df.drop("last_updated").withColumnRenamed(
        "buy_price", "buy_price_pln"
    )
    valuation_rate_df = rates_df.filter(is_valuation_pair()).select(
        F.struct("rate", "rate_fetched_at")
    )
    return (
        lookup(assets_df, prices_df, ["item_id"])
        .withColumn("fx", valuation_rate_df.scalar())
        .withColumn("price_pln", convert(F.col("price_usd"), F.col("fx.rate")))
        .withColumn("gain_pln", F.col("price_pln") - F.col("buy_price_pln"))
        .select(*assets_df.columns, *_measures())
    )


def portfolio_fact(histories: Histories, through: str | None = None) -> DataFrame:
    """Build the fact table directly from the history tables as a single lazy plan.

    Asset attributes after ``through`` are pruned from both the scan and the result.
    """
    return value_assets(
        asset_dimension(histories.assets, through),
        newest_prices(histories.prices),
        newest_rates(histories.rates.filter(is_valuation_pair())),
    )
