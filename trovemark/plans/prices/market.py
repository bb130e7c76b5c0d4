"""Cross-item analytics: category indices, price bands, market beta and co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.quantiles import approx_quantiles
from trovemark.functions.times import truncate_to_month
from trovemark.operators.counts import expand_counts
from trovemark.operators.joins import lookup, join_calendar
from trovemark.operators.neighbours import nearest_by_cosine
from trovemark.plans.marts.dimension import asset_dimension, item_categories
from trovemark.plans.prices.series import daily_returns, usable_prices
from trovemark.sources.tables import ASSETS_HISTORY, PRICES_HISTORY

INDEX_BASE = 100


def category_indices(dimension: DataFrame, prices_history: DataFrame) -> DataFrame:
    """Compute an equal-weighted, chain-linked daily price index for each category."""
    returns = daily_returns(prices_history)
    running_window = Window.partitionBy("category").orderBy("price_day")
    return (
        lookup(returns, item_categories(dimension), ["item_id"], "inner")
        .groupBy("category", "price_day")
        .agg(
            F.count("*").alias("priced_items"), F.avg("log_return").alias("mean_return")
        )
        .select(
            "category",
            "price_day",
            "priced_items",
            F.exp("mean_return").alias("daily_factor"),
            (INDEX_BASE * F.exp(F.sum("mean_return").over(running_window))).alias(
                "index_level"
            ),
        )
    )


def category_price_bands(dimension: DataFrame, prices_history: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 prices per category and month over all usable rows.

    Identical quotes are pre-aggregated into counts before the join, then expanded evenly across
    the quantile sketches. Raw duplicate rows compress so well that a skewed item would otherwise
    stay in a single task.
    """
    prices = usable_prices(prices_history).select(
        "item_id",
        truncate_to_month("fetched_at").alias("price_month"),
        F.col("price_usd").cast("double"),
    )
    item_counts = prices.groupBy(prices.columns).count()
    category_counts = (
        lookup(item_counts, item_categories(dimension), ["item_id"], "inner")
        .groupBy("category", "price_month", "price_usd")
        .agg(F.sum("count").alias("count"))
    )
    return (
        expand_counts(category_counts, "count")
        .groupBy("category", "price_month")
        .agg(
            F.count("*").alias("quotes"),
            *approx_quantiles(
                F.col("price_usd"), p05_usd=0.05, p50_usd=0.5, p95_usd=0.95
            ),
        )
    )


def market_betas(prices_history: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each item's beta and correlation against the equal-weighted market return."""
    returns = daily_returns(prices_history)
    market_returns = returns.groupBy("price_day").agg(
        F.avg("log_return").alias("market_return")
    )
    covariance = F.covar_pop("log_return", "market_return")
    stddev_product = F.sqrt(F.var_pop("log_return") * F.var_pop("market_return"))
    return (
        join_calendar(returns, market_returns, "price_day")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("return_days"),
            F.try_divide(covariance, F.var_pop("market_return")).alias("beta"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(F.col("return_days") >= min_returns)
    )


def find_similar_movers(
    prices_history: DataFrame,
    top_k: int = 3,
    least_similarity: float = 0.8,
    min_nonzero_returns: int = 30,
) -> DataFrame:
    """Find each item's nearest neighbours by cosine similarity of daily log returns."""
    entry = F.struct(
        F.unix_date("price_day").alias("position"), F.col("log_return").alias("value")
    )
    sparse_vectors = (
        daily_returns(prices_history)
        .filter(F.col("log_return") != 0)
        .groupBy(F.col("item_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list(entry)).alias("moves"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_nonzero_returns)
        .selectExpr("id", "moves.position AS positions", "moves.value AS values")
    )
    neighbours = nearest_by_cosine(sparse_vectors, top_k, least_similarity)
    return neighbours.toDF("item_id", "partner_item_id", "similarity")


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index for each category as a portfolio benchmark."""
    dimension = asset_dimension(
        ASSETS_HISTORY.read(spark, data_dir), through="category"
    )
    return category_indices(dimension, PRICES_HISTORY.read(spark, data_dir))


def approx_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price percentiles for each category."""
    dimension = asset_dimension(
        ASSETS_HISTORY.read(spark, data_dir), through="category"
    )
    return category_price_bands(dimension, PRICES_HISTORY.read(spark, data_dir))


def item_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's beta relative to the overall market."""
    return market_betas(PRICES_HISTORY.read(spark, data_dir))


def comoving_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three co-moving items per item to reveal holdings that add no diversification."""
    return find_similar_movers(PRICES_HISTORY.read(spark, data_dir))
