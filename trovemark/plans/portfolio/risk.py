"""One-day value at risk (VaR) of current holdings, estimated by historical simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import total
from trovemark.operators.joins import lookup
from trovemark.plans.marts.fact import portfolio_fact
from trovemark.plans.prices.series import daily_returns
from trovemark.runtime import materialise, run_concurrently
from trovemark.sources.tables import Histories


def value_at_risk(
    fact: DataFrame, prices_history: DataFrame, return_period: int = 20
) -> DataFrame:
    """Compute VaR and expected shortfall per category at tail probability ``1 / return_period``.

    Every day on which any item has a return is a scenario; missing returns are treated as zero.
    A category has at most one P&L value per calendar day, so they are sorted in a single array.
    """
    holdings = (
        fact.filter(F.col("current_value_pln") > 0)
        .groupBy("category", "item_id")
        .agg(total("current_value_pln").alias("exposure_pln"))
    )
    returns = daily_returns(prices_history).select("item_id", "price_day", "growth")
    holdings, returns = run_concurrently(
        fact.sparkSession, lambda: materialise(holdings), lambda: materialise(returns)
    )
    scenarios = (
        lookup(returns, holdings, ["item_id"], "inner")
        .groupBy("category", "price_day")
        .agg(
            F.sum(F.col("exposure_pln").cast("double") * (F.col("growth") - 1)).alias(
                "result"
            )
        )
        .groupBy("category")
        .agg(F.collect_list("result").alias("results"))
    )
    exposures = holdings.groupBy("category").agg(
        total("exposure_pln").alias("exposure_pln")
    )

    num_days = F.col("observed_days")
    tail = F.col("tail")
    pnls = F.coalesce("results", F.array())
    zeros = F.array_repeat(F.lit(0.0), (num_days - F.array_size(pnls)).cast("int"))
    worst_pnls = F.slice(
        F.sort_array(F.concat(pnls, zeros)),
        1,
        F.ceil(num_days / return_period).cast("int"),
    )
    tail_loss = F.aggregate(tail, F.lit(0.0), lambda acc, pnl: acc - pnl)
    return (
        lookup(exposures, scenarios, ["category"], nulls_match=True)
        .withColumn(
            "observed_days", returns.select(F.count_distinct("price_day")).scalar()
        )
        .withColumn("tail", worst_pnls)
        .select(
            "category",
            "exposure_pln",
            "observed_days",
            (0.0 - F.array_max(tail)).alias("var_pln"),
            F.try_divide(tail_loss, F.array_size(tail)).alias("shortfall_pln"),
        )
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day 95% value at risk and expected shortfall for each category."""
    histories = Histories.read(spark, data_dir)
    return value_at_risk(
        portfolio_fact(histories, through="category"), histories.prices
    )
