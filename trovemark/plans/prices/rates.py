"""Effective daily exchange rates: each day's latest rate, forward-filled over missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.times import to_utc_date
from trovemark.operators.joins import as_of
from trovemark.operators.latest import get_latest_by_key
from trovemark.plans.marts.latest import CURRENCY_PAIR, is_valuation_pair
from trovemark.plans.marts.staging import stage_rates
from trovemark.sources.tables import EXCHANGE_RATES


def daily_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return the latest rate per currency pair and ``day``, without filling gaps."""
    dated_rates = stage_rates(exchange_rates).select(
        *CURRENCY_PAIR, to_utc_date("fetched_at").alias("day"), "rate", "fetched_at"
    )
    return get_latest_by_key(dated_rates, [*CURRENCY_PAIR, "day"], ["fetched_at"])


def valuation_rates_on(days: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Return the valuation currency pair's effective ``rate`` for each distinct ``day``."""
    rate_series = daily_rates(exchange_rates.filter(is_valuation_pair())).select(
        "day", "rate"
    )
    return as_of(days, rate_series, [], "day").select("day", "rate")


def rate_calendar(exchange_rates: DataFrame) -> DataFrame:
    """Forward-fill each pair over the table's date range, with nulls before its first rate."""
    date_range = exchange_rates.select(
        F.sequence(
            F.unix_date(F.min(to_utc_date("timestamp"))),
            F.unix_date(F.max(to_utc_date("timestamp"))),
        )
    )
    calendar = (
        exchange_rates.select(*CURRENCY_PAIR)
        .distinct()
        .withColumn("days", date_range.scalar())
        .select(*CURRENCY_PAIR, F.explode("days").alias("day"))
        .withColumn("day", F.date_from_unix_date("day"))
    )
    return as_of(calendar, daily_rates(exchange_rates), CURRENCY_PAIR, "day").select(
        *CURRENCY_PAIR,
        F.col("day").alias("rate_day"),
        "rate",
        F.col("fetched_at").alias("rate_fetched_at"),
        F.datediff("day", "known_on").alias("age_days"),
    )


def fx_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective rate for every currency pair on every calendar day."""
    return rate_calendar(EXCHANGE_RATES.read(spark, data_dir))
