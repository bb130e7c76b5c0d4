"""Staging layer: cast raw amounts to decimals and normalise case. No rows are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import to_money
from trovemark.functions.text import capitalise_words
from trovemark.sources.tables import ASSETS_HISTORY, EXCHANGE_RATES, PRICES_HISTORY

_ASSET_TRANSFORMS = {
    "buy_price": to_money,
    "buy_currency": F.upper,
    "category": capitalise_words,
}


def stage_assets(assets_history: DataFrame) -> DataFrame:
    """Return asset snapshots with a decimal price, upper-case currency and capitalised category."""
    cols_to_transform = [
        name for name in assets_history.columns if name in _ASSET_TRANSFORMS
    ]
    return assets_history.withColumns(
        {name: _ASSET_TRANSFORMS[name](F.col(name)) for name in cols_to_transform}
    )


def stage_prices(prices_history: DataFrame) -> DataFrame:
    """Return price records with a decimal price and fetch timestamp."""
    return prices_history.select(
        "item_id",
        to_money(F.col("price_usd")).alias("price_usd"),
        F.col("timestamp").alias("fetched_at"),
    )


def stage_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return exchange rate records with a decimal rate, source and fetch timestamp."""
    return exchange_rates.select(
        "from_currency",
        "to_currency",
        to_money(F.col("rate")).alias("rate"),
        F.col("source").alias("rate_source"),
        F.col("timestamp").alias("fetched_at"),
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session-scoped temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def stg_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged asset history and register the ``stg_assets`` view."""
    return register_view(
        stage_assets(ASSETS_HISTORY.read(spark, data_dir)), "stg_assets"
    )


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged price history and register the ``stg_prices`` view."""
    return register_view(
        stage_prices(PRICES_HISTORY.read(spark, data_dir)), "stg_prices"
    )


def stg_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rate history and register the ``stg_exchange_rates`` view."""
    return register_view(
        stage_rates(EXCHANGE_RATES.read(spark, data_dir)), "stg_exchange_rates"
    )
