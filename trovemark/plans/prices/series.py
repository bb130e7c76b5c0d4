"""Base price series shared by all price analytics.

The history has one row per asset and run, so it is skewed toward popular items. Quotes and closes
are aggregated before any shuffle. Closes and the series derived from them have at most one row
per item and calendar day, so windows can safely partition by item.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trovemark.functions.money import is_usable, to_money
from trovemark.functions.times import to_utc_date
from trovemark.operators.latest import get_latest_by_key
from trovemark.plans.marts.latest import newest_prices
from trovemark.plans.marts.staging import stage_prices


def daily_last_prices(
    prices_history: DataFrame, since: date | None = None
) -> DataFrame:
    """Return the latest ``price_usd`` per item and ``day``, usable or not, as in the fact table.

    For days up to and including ``since``, only each item's latest record is returned.
    """
    day = F.greatest(to_utc_date("timestamp"), F.lit(since))
    latest_prices = newest_prices(prices_history.withColumn("day", day), "day")
    return latest_prices.select(
        "item_id", to_utc_date("price_fetched_at").alias("day"), "price_usd"
    )


def usable_prices(prices_history: DataFrame) -> DataFrame:
    """Return staged rows with a positive price, including duplicates."""
    return stage_prices(prices_history.filter(is_usable(F.col("price_usd"))))


def deduplicated_quotes(prices_history: DataFrame) -> DataFrame:
    """Deduplicate quotes by item and run timestamp, keeping the highest usable price."""
    return (
        prices_history.filter(is_usable(F.col("price_usd")))
        .groupBy("item_id", F.col("timestamp").alias("fetched_at"))
        .agg(to_money(F.max("price_usd")).alias("price_usd"))
    )


def daily_closes(prices_history: DataFrame) -> DataFrame:
    """Return the latest usable quote per item and day as ``price_day`` and ``close_usd``.

    Rounding preserves price order, so the decimal cast is deferred until after deduplication.
    """
    price = F.col("price_usd")
    dated_prices = prices_history.filter(is_usable(price)).withColumn(
        "price_day", to_utc_date("timestamp")
    )
    closes = get_latest_by_key(dated_prices, ["item_id", "price_day"], ["timestamp"])
    return closes.select("item_id", "price_day", to_money(price).alias("close_usd"))


def item_day_window() -> WindowSpec:
    """Return a per-item window ordered by day. Range frames are measured in calendar days."""
    return Window.partitionBy("item_id").orderBy(F.unix_date("price_day"))


def with_growth(closes: DataFrame) -> DataFrame:
    """Add ``growth`` (close divided by the previous calendar day's close) and ``log_return``."""
    is_consecutive = (
        F.datediff("price_day", F.lag("price_day").over(item_day_window())) == 1
    )
    prev_close = F.when(is_consecutive, F.lag("close_usd").over(item_day_window()))
    growth = F.col("close_usd").cast("double") / prev_close.cast("double")
    return closes.withColumn("growth", growth).withColumn("log_return", F.ln("growth"))


def daily_returns(prices_history: DataFrame) -> DataFrame:
    """Compute ``growth`` and ``log_return`` between closes on consecutive calendar days."""
    returns = with_growth(daily_closes(prices_history)).filter(
        F.col("growth").isNotNull()
    )
    return returns.select("item_id", "price_day", "growth", "log_return")


def last_price_day(prices_history: DataFrame) -> Column:
    """Return the history's latest date, including unusable rows, as a scalar subquery."""
    return prices_history.select(F.max("timestamp").cast("date")).scalar()
