"""Source freshness checks for the history tables.

The marts use the latest price and rate regardless of age, so their data quality tests still pass
when a feed stalls. This check detects stalled feeds.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import is_usable
from trovemark.functions.times import seconds_between, time_literal
from trovemark.plans.marts.latest import is_valuation_pair
from trovemark.sources.tables import HISTORIES, Histories

_SECONDS_PER_HOUR = 3600


def check_feed_freshness(
    histories: Histories,
    now: datetime | None = None,
    warn_hours: int = 26,
    error_hours: int = 50,
) -> DataFrame:
    """Return each history table's freshness, based on its latest row usable for valuation.

    The defaults warn after one missed daily run and report an error after two, or if there are no
    usable rows. ``now`` defaults to wall-clock time because the tables' own timestamps cannot
    reveal that all feeds have stalled.
    """
    usable_dfs = [
        histories.assets,
        histories.prices.filter(is_usable(F.col("price_usd"))),
        histories.rates.filter(is_valuation_pair() & is_usable(F.col("rate"))),
    ]
    summary_dfs = [
        df.agg(
            F.lit(history.name).alias("table_name"),
            F.count("*").alias("usable_rows"),
            F.max(history.time).alias("newest_at"),
        )
        for history, df in zip(HISTORIES, usable_dfs, strict=True)
    ]
    reference_time = time_literal(now or datetime.now(UTC))
    age = F.col("age_hours")
    status = (
        F.when(age <= warn_hours, "pass")
        .when(age <= error_hours, "warn")
        .otherwise("error")
    )
    age_seconds = seconds_between(F.col("newest_at"), reference_time).cast("double")
    return (
        reduce(DataFrame.union, summary_dfs)
        .withColumn("age_hours", age_seconds / _SECONDS_PER_HOUR)
        .withColumn("status", status)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report the age of the latest row usable for valuation in each history table."""
    return check_feed_freshness(Histories.read(spark, data_dir), now)
