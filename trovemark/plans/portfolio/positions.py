"""Portfolio summaries: totals, positions, top gainers and losers, and unreliable valuations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.money import TOTAL, total
from trovemark.functions.times import seconds_between
from trovemark.operators.joins import lookup
from trovemark.operators.running import sum_before, with_window_columns
from trovemark.plans.marts.dimension import asset_dimension
from trovemark.plans.marts.fact import portfolio_fact
from trovemark.plans.marts.staging import stage_prices
from trovemark.runtime import materialise
from trovemark.sources.tables import ASSETS_HISTORY, PRICES_HISTORY, Histories

# Cube level names, indexed by the grouping ID over category and purchase channel.
_LEVELS = ["both", "category", "channel", "total"]


def totals_by_group(fact_df: DataFrame) -> DataFrame:
    """Aggregate value, cost and profit by category and channel, with subtotals and a grand total.

    Only assets with both a value and a profit are summed, so the derived cost is consistent.
    """
    is_valued = (
        F.col("current_value_pln").isNotNull() & F.col("pnl_total_pln").isNotNull()
    )
    group_totals_df = fact_df.groupBy("category", "purchase_channel").agg(
        F.count("*").alias("assets"),
        F.count_if(is_valued).alias("valued_assets"),
        total(F.when(is_valued, F.col("current_value_pln"))).alias("value_pln"),
        total(F.when(is_valued, F.col("pnl_total_pln"))).alias("pnl_pln"),
    )
    # Add a zero-count placeholder row, because a cube over empty input has no grand total.
    placeholder_df = fact_df.sparkSession.range(0, 1, 1, 1).select(
        F.col("id").alias("assets"), F.col("id").alias("valued_assets")
    )
    profit = F.col("pnl_pln").cast("double")
    cost = F.col("cost_pln").cast("double")
    return (
        group_totals_df.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("category", "purchase_channel")
        .agg(
            F.get(F.lit(_LEVELS), F.grouping_id().cast("int")).alias("grouped_by"),
            F.sum("assets").alias("assets"),
            F.sum("valued_assets").alias("valued_assets"),
            total("value_pln").alias("value_pln"),
            total("pnl_pln").alias("pnl_pln"),
        )
        .select(
            "grouped_by",
            "category",
            "purchase_channel",
            "assets",
            "valued_assets",
            "value_pln",
            (F.col("value_pln") - F.col("pnl_pln")).cast(TOTAL).alias("cost_pln"),
            "pnl_pln",
        )
        .filter((F.col("assets") > 0) | (F.col("grouped_by") == "total"))
        .withColumn("return_pct", F.try_divide(100 * profit, cost))
    )


def ranked_positions(fact_df: DataFrame) -> DataFrame:
    """Return one position per item, ranked by value, with its share and cumulative share."""
    quantity = F.col("quantity")
    price = F.col("buy_price_pln")
    value = F.col("value_pln")
    total_cost = F.sum(price.cast("double") * quantity)
    positions_df = materialise(
        fact_df.filter(quantity > 0)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("lots"),
            F.sum(quantity.cast("decimal(19,0)")).try_cast("bigint").alias("units"),
            (
                total_cost / F.sum(F.when(price.isNotNull(), quantity.cast("double")))
            ).alias("average_cost_pln"),
            total(
                F.when(F.col("current_value_pln") > 0, F.col("current_value_pln"))
            ).alias("value_pln"),
        )
    )
    portfolio_value = positions_df.select(F.sum(value).cast("double")).scalar()
    ranked_df = with_window_columns(
        positions_df,
        keys=[],
        order=[value.desc(), F.col("item_id")],
        columns={"ahead": sum_before(F.lit(1)), "value_ahead": sum_before(value)},
    )
    cumulative_value = (F.zeroifnull("value_ahead") + value).cast("double")
    return ranked_df.select(
        *positions_df.columns,
        (F.zeroifnull("ahead") + 1).alias("value_rank"),
        F.try_divide(value.cast("double"), portfolio_value).alias("value_share"),
        F.try_divide(cumulative_value, portfolio_value).alias("cumulative_share"),
    )


def top_gainers_and_losers(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest gains and ``top_n`` largest losses in each category.

    Spark applies the row number limit within each task first, so only each task's top candidates
    are shuffled, even for a large category.
    """
    profit = F.col("pnl_total_pln")
    rank_window = Window.partitionBy("category", "side").orderBy(
        F.abs(profit).desc(), "asset_id"
    )
    return (
        fact_df.filter(profit != 0)
        .withColumn("side", F.when(profit > 0, "gain").otherwise("loss"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "category",
            "side",
            "rank_no",
            "asset_id",
            "item_id",
            "pnl_total_pln",
            "pnl_pct",
        )
    )


def doubtful_valuations(
    assets_history: DataFrame,
    prices_history: DataFrame,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Find assets whose latest price is missing, invalid or older than ``max_age``.

    Price age is measured as of the latest run.
    """
    price_record = F.struct("fetched_at", "price_usd")
    valid_price_record = F.when(F.col("price_usd") > 0, price_record)
    prices_df = (
        stage_prices(prices_history)
        .groupBy("item_id")
        .agg(
            F.max(price_record).alias("latest"), F.max(valid_price_record).alias("good")
        )
    )
    last_run_ts = assets_history.select(F.max("last_updated")).scalar()
    latest = F.col("latest")
    problem = (
        F.when(latest.isNull(), "never_priced")
        .when(~latest.eqNullSafe(F.col("good")), "bad_price")
        .when(
            seconds_between(latest.fetched_at, last_run_ts) > max_age.total_seconds(),
            "stale",
        )
    )
    return (
        lookup(
            asset_dimension(assets_history, through="item_id"), prices_df, ["item_id"]
        )
        .select(
            "asset_id",
            "item_id",
            problem.alias("problem"),
            latest.fetched_at.alias("price_fetched_at"),
            F.col("good.price_usd").alias("fallback_price_usd"),
            F.col("good.fetched_at").alias("fallback_fetched_at"),
        )
        .filter(F.col("problem").isNotNull())
    )


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value, cost and profit by category and purchase channel, with subtotals."""
    return totals_by_group(portfolio_fact(Histories.read(spark, data_dir)))


def item_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one position per item, with its average cost and portfolio weight."""
    return ranked_positions(
        portfolio_fact(Histories.read(spark, data_dir), through="quantity")
    )


def top_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest unrealised gains and losses in each category."""
    return top_gainers_and_losers(
        portfolio_fact(Histories.read(spark, data_dir), through="category")
    )


def stale_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets with a missing, invalid or stale price, along with the last valid price."""
    return doubtful_valuations(
        ASSETS_HISTORY.read(spark, data_dir), PRICES_HISTORY.read(spark, data_dir)
    )
