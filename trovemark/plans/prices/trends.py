"""Per-item price trends: OHLC bars, forward-filled closes, rolling statistics and drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.money import ratio, to_money
from trovemark.functions.times import truncate_to_week
from trovemark.operators.calendar import forward_fill
from trovemark.plans.prices.series import (
    daily_closes,
    item_day_window,
    last_price_day,
    deduplicated_quotes,
    with_growth,
)
from trovemark.sources.tables import PRICES_HISTORY


def weekly_bars(prices_history: DataFrame) -> DataFrame:
    """Aggregate each item's quotes into weekly OHLC bars and means. Weeks start on Monday."""
    return (
        deduplicated_quotes(prices_history)
        .groupBy("item_id", truncate_to_week("fetched_at").alias("week_start"))
        .agg(
            F.min_by("price_usd", "fetched_at").alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            F.max_by("price_usd", "fetched_at").alias("close_usd"),
            (F.sum("price_usd").cast("double") / F.count("*")).alias("mean_usd"),
            F.count("*").alias("quotes"),
        )
    )


def filled_closes(prices_history: DataFrame) -> DataFrame:
    """Forward-fill each item's closes to the history's last day and add their age in days."""
    closes = daily_closes(prices_history)
    filled = forward_fill(
        closes, ["item_id"], "price_day", last_price_day(prices_history)
    )
    return filled.select(
        *closes.columns, F.datediff("price_day", "known_on").alias("age_days")
    )


def rolling_statistics(prices_history: DataFrame) -> DataFrame:
    """Compute means and volatility over trailing calendar-day windows, skipping missing days."""
    window_7d = item_day_window().rangeBetween(-6, 0)
    window_30d = item_day_window().rangeBetween(-29, 0)
    close = F.col("close_usd").cast("double")
    return with_growth(daily_closes(prices_history)).select(
        "item_id",
        "price_day",
        "close_usd",
        F.avg(close).over(window_7d).alias("mean_7d"),
        F.avg(close).over(window_30d).alias("mean_30d"),
        F.count("log_return").over(window_30d).cast("int").alias("returns_30d"),
        F.stddev_samp("log_return").over(window_30d).alias("volatility_30d"),
    )


def worst_falls(prices_history: DataFrame) -> DataFrame:
    """Compute each item's maximum drawdown and the day it recovered to the prior peak."""
    running_window = item_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close = F.col("close_usd")
    day = F.col("price_day")
    max_drawdown = F.col("worst")
    tie_breaker = (-F.unix_date(day)).alias("earliest")
    peak = F.struct(close.alias("peak_usd"), tie_breaker, day.alias("peak_day"))
    drawdown = F.struct(
        to_money(ratio(F.col("peak.peak_usd") - close, F.col("peak.peak_usd"))).alias(
            "depth"
        ),
        tie_breaker,
        "peak.peak_day",
        "peak.peak_usd",
        day.alias("trough_day"),
        close.alias("trough_usd"),
    )
    is_recovered = (
        (max_drawdown.depth > 0)
        & (day > max_drawdown.trough_day)
        & (close >= max_drawdown.peak_usd)
    )
    detail_cols = ["peak_day", "peak_usd", "trough_day", "trough_usd"]
    return (
        daily_closes(prices_history)
        .withColumn("peak", F.max(peak).over(running_window))
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("item_id")))
        .groupBy("item_id", "worst")
        .agg(F.min(F.when(is_recovered, day)).alias("recovery_day"))
        .select(
            "item_id",
            max_drawdown.depth.alias("max_drawdown"),
            *(
                F.when(max_drawdown.depth > 0, max_drawdown[name]).alias(name)
                for name in detail_cols
            ),
            "recovery_day",
        )
    )


def price_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly open, high, low, close and mean price of every item."""
    return weekly_bars(PRICES_HISTORY.read(spark, data_dir))


def price_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices per item, forward-filling the last usable one over missed lookups."""
    return filled_closes(PRICES_HISTORY.read(spark, data_dir))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and volatility of every item's daily price."""
    return rolling_statistics(PRICES_HISTORY.read(spark, data_dir))


def price_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every item's maximum drawdown with its peak, trough and recovery dates."""
    return worst_falls(PRICES_HISTORY.read(spark, data_dir))
