"""Latest price per item and latest exchange rate per currency pair.

The latest row is selected regardless of its age, even if its amount is null. Timestamp ties are
broken by the highest amount, so the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import money_sort_key
from trovemark.operators.latest import get_latest_by_key
from trovemark.plans.marts.staging import register_view, stage_prices, stage_rates
from trovemark.sources.tables import EXCHANGE_RATES, PRICES_HISTORY

MARKET_CURRENCY = "USD"
HOME_CURRENCY = "PLN"
CURRENCY_PAIR = ("from_currency", "to_currency")


def is_valuation_pair() -> Column:
    """Return a predicate matching rates from the market currency to the home currency."""
    return (F.col("from_currency") == MARKET_CURRENCY) & (
        F.col("to_currency") == HOME_CURRENCY
    )


def newest_prices(prices_history: DataFrame, *within: str) -> DataFrame:
    """Return the latest ``price_usd`` and ``price_fetched_at`` per item and ``within`` group."""
    sortable_df = prices_history.withColumn(
        "price_usd", money_sort_key(F.col("price_usd"))
    )
    latest_df = get_latest_by_key(
        sortable_df, ["item_id", *within], ["timestamp", "price_usd"]
    )
    return stage_prices(latest_df).withColumnRenamed("fetched_at", "price_fetched_at")


def newest_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return the latest ``rate`` and ``rate_fetched_at`` per currency pair across all sources."""
    latest_df = get_latest_by_key(
        stage_rates(exchange_rates).drop("rate_source"), CURRENCY_PAIR, ["fetched_at"]
    )
    return latest_df.withColumnRenamed("fetched_at", "rate_fetched_at")


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per item and register the ``latest_prices`` view."""
    return register_view(
        newest_prices(PRICES_HISTORY.read(spark, data_dir)), "latest_prices"
    )


def latest_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate per currency pair and register the ``latest_exchange_rates`` view."""
    return register_view(
        newest_rates(EXCHANGE_RATES.read(spark, data_dir)), "latest_exchange_rates"
    )
