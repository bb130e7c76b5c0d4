"""Disposed assets, valued as of the last day they were held.

Sales are not recorded: an asset simply stops appearing, while the fact table keeps valuing it at
the current price. Its market value on its last snapshot day is the best proxy for sale proceeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import convert, value_of
from trovemark.functions.times import to_utc_date
from trovemark.operators.joins import as_of, lookup, join_calendar
from trovemark.plans.marts.dimension import asset_dimension
from trovemark.plans.prices.rates import valuation_rates_on
from trovemark.plans.prices.series import daily_last_prices
from trovemark.runtime import materialise
from trovemark.sources.tables import INVENTORY, Histories


def exit_values(inventory_df: DataFrame, histories: Histories) -> DataFrame:
    """Compute exit value and realised profit for assets in the history but not the inventory."""
    disposed_df = materialise(
        asset_dimension(histories.assets, through="quantity")
        .join(inventory_df, "asset_id", "left_anti")
        .withColumn("day", to_utc_date("last_updated"))
        .select("asset_id", "item_id", "buy_date", "day", "quantity", "buy_price")
    )
    prices_df = as_of(
        disposed_df, daily_last_prices(histories.prices), ["item_id"], "day"
    )
    rates_df = valuation_rates_on(disposed_df, histories.rates)
    price_pln = convert(F.col("price_usd"), F.col("rate"))
    quantity = F.col("quantity")
    return join_calendar(
        lookup(disposed_df, prices_df, ["item_id", "day"]), rates_df, "day"
    ).select(
        "asset_id",
        "item_id",
        "buy_date",
        F.col("day").alias("last_held_day"),
        F.datediff("day", "buy_date").alias("days_held"),
        "quantity",
        value_of(price_pln, quantity).alias("exit_value_pln"),
        value_of(price_pln - F.col("buy_price"), quantity).alias("realised_pnl_pln"),
    )


def closed_position_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disposed asset's profit, based on its market value on the last day held."""
    return exit_values(INVENTORY.read(spark, data_dir), Histories.read(spark, data_dir))
