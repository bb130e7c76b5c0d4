"""Data quality checks for price conflicts, gaps and outliers that would distort valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.times import to_utc_date
from trovemark.operators.documents import with_column_once
from trovemark.plans.prices.series import (
    daily_closes,
    item_day_window,
    last_price_day,
    usable_prices,
)
from trovemark.sources.tables import PRICES_HISTORY


def conflicting_quotes(prices_history: DataFrame) -> DataFrame:
    """Find runs in which an item had multiple distinct prices, with their range and mode."""
    return (
        usable_prices(prices_history)
        .groupBy("item_id", "fetched_at", "price_usd")
        .agg(F.count("*").alias("quotes"))
        .groupBy("item_id", "fetched_at")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.count("*").alias("distinct_prices"),
            F.min("price_usd").alias("low_usd"),
            F.max("price_usd").alias("high_usd"),
            F.max(F.struct("quotes", "price_usd")).price_usd.alias("usual_usd"),
        )
        .filter("distinct_prices > 1")
    )


def unpriced_stretches(prices_history: DataFrame, min_gap_days: int = 2) -> DataFrame:
    """Find date ranges with no usable price. Open gaps extend to the history's last day."""
    next_price_day = F.col("resumed")
    return (
        usable_prices(prices_history)
        .select("item_id", to_utc_date("fetched_at").alias("price_day"))
        .distinct()
        .withColumn("resumed", F.lead("price_day").over(item_day_window()))
        .withColumn(
            "gap_end",
            F.coalesce(F.date_sub(next_price_day, 1), last_price_day(prices_history)),
        )
        .select(
            "item_id",
            F.date_add("price_day", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "price_day").alias("gap_days"),
            next_price_day.isNull().alias("is_open"),
        )
        .filter(F.col("gap_days") >= min_gap_days)
    )


def outlying_closes(
    prices_history: DataFrame,
    factor: int = 3,
    radius_days: int = 7,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find closes at least ``factor`` times above or below the median of neighbouring closes.

    The comparison uses twice the median (the sum of the two middle values) to stay exact.
    """
    preceding = F.collect_list("close_usd").over(
        item_day_window().rangeBetween(-radius_days, -1)
    )
    following = F.collect_list("close_usd").over(
        item_day_window().rangeBetween(1, radius_days)
    )
    candidates = (
        daily_closes(prices_history)
        .withColumns({"before": preceding, "after": following})
        .withColumn("neighbours", F.array_size("before") + F.array_size("after"))
        .filter(F.col("neighbours") >= min_neighbours)
    )
    ranked = with_column_once(
        candidates, "ranked", F.sort_array(F.concat("before", "after"))
    )

    num_neighbours = F.col("neighbours")
    twice_close = F.col("close_usd") * 2
    lower_idx = F.shiftright(num_neighbours - 1, 1)
    upper_idx = F.shiftright(num_neighbours, 1)
    twice_median = F.get("ranked", lower_idx) + F.get("ranked", upper_idx)
    direction = F.when(twice_close >= twice_median * factor, "spike").when(
        twice_close * factor <= twice_median, "dip"
    )
    return ranked.select(
        "item_id",
        "price_day",
        "close_usd",
        (twice_median.cast("double") / 2).alias("median_usd"),
        "neighbours",
        direction.alias("direction"),
    ).filter(F.col("direction").isNotNull())


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs in which an item's latest price depends on a tie-break."""
    return conflicting_quotes(PRICES_HISTORY.read(spark, data_dir))


def price_gap_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of two or more consecutive days in an item's price history."""
    return unpriced_stretches(PRICES_HISTORY.read(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily prices that are outliers relative to the item's prices on nearby days."""
    return outlying_closes(PRICES_HISTORY.read(spark, data_dir))
