"""Purchase-date analytics: cost basis in PLN, premium over market and internal rate of return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.growth import daily_growth
from trovemark.functions.money import (
    MONEY,
    convert,
    is_usable,
    to_cents,
    total,
    value_of,
)
from trovemark.functions.times import truncate_to_month
from trovemark.operators.joins import as_of, lookup, join_calendar
from trovemark.plans.marts.dimension import asset_dimension
from trovemark.plans.marts.fact import portfolio_fact
from trovemark.plans.marts.latest import HOME_CURRENCY
from trovemark.plans.prices.rates import daily_rates, valuation_rates_on
from trovemark.plans.prices.series import daily_closes
from trovemark.runtime import materialise
from trovemark.sources.tables import Histories


def converted_costs(fact: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Convert each asset's cost to PLN at the direct purchase-date rate and compute its P&L."""
    currency = F.coalesce(F.trim("buy_currency"), F.lit(HOME_CURRENCY))
    assets = materialise(
        fact.select(
            "asset_id",
            currency.alias("cost_currency"),
            F.col("buy_date").alias("day"),
            "buy_price_pln",
            "quantity",
            "current_value_pln",
        )
    )
    is_home_currency = F.col("cost_currency") == HOME_CURRENCY
    rate_series = daily_rates(
        exchange_rates.filter(F.col("to_currency") == HOME_CURRENCY)
    ).select(F.col("from_currency").alias("cost_currency"), "day", "rate")
    rates = as_of(
        assets.filter(~is_home_currency), rate_series, ["cost_currency"], "day"
    )
    unit_cost = convert(F.col("buy_price_pln"), F.col("purchase_rate"))
    return (
        lookup(assets, rates, ["cost_currency", "day"])
        .withColumn(
            "purchase_rate",
            F.when(is_home_currency, F.lit(1).cast(MONEY)).otherwise(F.col("rate")),
        )
        .withColumn("cost_pln", value_of(unit_cost, F.col("quantity")))
        .select(
            "asset_id",
            "cost_currency",
            "purchase_rate",
            "cost_pln",
            "current_value_pln",
            to_cents(F.col("current_value_pln") - F.col("cost_pln")).alias(
                "converted_pnl_pln"
            ),
        )
    )


def purchase_premiums(histories: Histories, max_price_age_days: int = 7) -> DataFrame:
    """Compare PLN purchase costs with purchase-date market prices, per channel and month.

    Purchases without a recent close or an exchange rate cannot be compared and are excluded.
    """
    price = F.col("buy_price")
    quantity = F.col("quantity")
    purchases = materialise(
        asset_dimension(histories.assets)
        .filter(F.col("buy_currency") == HOME_CURRENCY)
        .filter(F.col("buy_date").isNotNull() & (price > 0) & (quantity > 0))
        .groupBy("item_id", F.col("buy_date").alias("day"), "purchase_channel")
        .agg(
            F.count("*").alias("purchases"),
            F.sum(quantity.cast("double")).alias("units"),
            F.sum(price.cast("double") * quantity).alias("paid_pln"),
        )
    )
    closes = daily_closes(histories.prices).withColumnRenamed("price_day", "day")
    recent_closes = as_of(purchases, closes, ["item_id"], "day").filter(
        F.datediff("day", "known_on") <= max_price_age_days
    )
    rates = valuation_rates_on(
        purchases, histories.rates.filter(is_usable(F.col("rate")))
    ).dropna()
    market_value = (F.col("close_usd") * F.col("rate")).cast("double") * F.col("units")
    return (
        join_calendar(
            lookup(purchases, recent_closes, ["item_id", "day"], "inner"),
            rates,
            "day",
            "inner",
        )
        .groupBy("purchase_channel", truncate_to_month("day").alias("buy_month"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("paid_pln").alias("paid_pln"),
            F.sum(market_value).alias("market_pln"),
        )
        .withColumn("paid_ratio", F.col("paid_pln") / F.col("market_pln"))
    )


def internal_rates_of_return(fact: DataFrame, valuation_day: Column) -> DataFrame:
    """Compute each item's daily internal rate of return (IRR) as of ``valuation_day``.

    Lots are pre-aggregated by purchase date, so an item has at most one cash flow per day
    regardless of its lot count and the IRR equation can be solved within a single row.
    """
    price = F.col("buy_price_pln")
    quantity = F.col("quantity")
    value = F.col("current_value_pln")
    return (
        fact.withColumn("age", F.datediff(valuation_day, "buy_date"))
        .filter((price > 0) & (quantity > 0) & (value > 0) & (F.col("age") > 0))
        .groupBy("item_id", "age")
        .agg(
            F.count("*").alias("lots"),
            F.sum(price.cast("double") * quantity).alias("cost"),
            total(value).alias("value_pln"),
        )
        .groupBy("item_id")
        .agg(
            F.sum("lots").alias("lots"),
            F.sum("cost").alias("cost_pln"),
            total("value_pln").alias("value_pln"),
            F.sort_array(F.collect_list(F.struct("age", "cost"))).alias("flows"),
        )
        .withColumn(
            "daily_growth",
            daily_growth(F.col("flows"), F.col("value_pln").cast("double")),
        )
        .drop("flows")
    )


def converted_cost_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrealised P&L, converting foreign-currency costs at the purchase-date rate."""
    histories = Histories.read(spark, data_dir)
    return converted_costs(
        portfolio_fact(histories, through="quantity"), histories.rates
    )


def channel_purchase_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase channel's premium over the purchase-date market price."""
    return purchase_premiums(Histories.read(spark, data_dir))


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's internal rate of return as of the latest snapshot day."""
    histories = Histories.read(spark, data_dir)
    valuation_day = histories.assets.select(F.max("last_updated").cast("date")).scalar()
    return internal_rates_of_return(
        portfolio_fact(histories, through="quantity"), valuation_day
    )
