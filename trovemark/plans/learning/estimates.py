"""Estimate market prices for unpriced holdings with a model trained on priced items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import is_usable
from trovemark.functions.text import tokenize_name
from trovemark.operators.joins import lookup
from trovemark.operators.regression import fit_least_absolute, predict
from trovemark.plans.learning.holdout import HOLDOUT, TRAIN, item_set
from trovemark.plans.marts.dimension import asset_dimension
from trovemark.plans.marts.latest import newest_prices
from trovemark.runtime import materialise, output_folder
from trovemark.sources.sinks import replace_table, write_report
from trovemark.sources.tables import ASSETS_HISTORY, PRICES_HISTORY

ESTIMATES = "price_estimates"
ESTIMATE_ERRORS = "price_estimate_errors"

_FEATURES = ("has_cost", "by_cost", "by_name_with_cost", "by_name_alone")

# Natural logs of the minimum and maximum usable prices.
_LOG_RANGE = (-20.7, 20.7)
# Smoothing prior: each token is treated as appearing in this many extra items of average price.
_WORD_PRIOR = 3


def _cost_features(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate each item's centred log price from its costs and a learned per-currency offset."""
    labelled = lookup(purchases, items.select("item_id", "label"), ["item_id"])
    median_offset = F.percentile_approx(F.col("label") - F.col("log_cost"), 0.5)
    currency_offsets = labelled.groupBy("currency").agg(median_offset.alias("offset"))
    implied_log_price = F.col("log_cost") + F.col("offset")
    return (
        lookup(purchases, currency_offsets, ["currency"], nulls_match=True)
        .filter(implied_log_price.isNotNull())
        .groupBy("item_id")
        .agg(
            (F.sum(implied_log_price * F.col("lots")) / F.sum("lots")).alias("by_cost")
        )
    )


def _name_features(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Sum the leave-one-out target encodings of each item's name tokens and categories."""
    tokens = F.array_append(
        tokenize_name(F.col("item_id")), F.concat_ws(":", F.lit("#"), "category")
    )
    item_tokens = purchases.select(
        "item_id", F.explode(tokens).alias("word")
    ).distinct()
    item_tokens = lookup(item_tokens, items.select("item_id", "label"), ["item_id"])
    token_stats = item_tokens.groupBy("word").agg(
        F.sum("label").alias("sum"), F.count("label").alias("count")
    )
    other_item_count = F.col("count") - F.col("label").isNotNull().cast("int")
    encoding = (F.col("sum") - F.zeroifnull("label")) / (other_item_count + _WORD_PRIOR)
    return (
        lookup(item_tokens, token_stats, ["word"])
        .groupBy("item_id")
        .agg(F.sum(encoding).alias("by_name"))
    )


def estimate_prices(dimension: DataFrame, prices_history: DataFrame) -> DataFrame:
    """Estimate a USD price for every item from its purchase cost and name.

    The model is trained on log prices centred on the training mean. Holdout items have a null
    ``label``, which prevents their prices from leaking into the features or the model.
    """
    log_cost = F.ln(F.when(F.col("buy_price") > 0, F.col("buy_price")))
    group_columns = [
        F.trim("buy_currency").alias("currency"),
        F.trim("category").alias("category"),
    ]
    purchases = materialise(
        dimension.groupBy("item_id", *group_columns).agg(
            F.avg(log_cost).alias("log_cost"), F.count(log_cost).alias("lots")
        )
    )
    prices = newest_prices(prices_history.filter(is_usable(F.col("price_usd"))))
    price = F.col("price_usd")
    items = materialise(
        purchases.select("item_id")
        .distinct()
        .join(prices, "item_id", "left")
        .select(
            "item_id",
            item_set(price, "unpriced").alias("item_set"),
            price.alias("actual_usd"),
        )
    )
    log_price = F.when(F.col("item_set") == TRAIN, F.ln("actual_usd"))
    mean_log_price = items.agg(F.avg(log_price)).first()[0]
    if mean_log_price is None:
        return items.withColumn("estimated_usd", F.lit(None).cast("double"))

    labelled = items.withColumn("label", log_price - mean_log_price)
    has_cost = F.col("by_cost").isNotNull().cast("double")
    name_encoding = F.zeroifnull("by_name")
    features = materialise(
        labelled.join(_cost_features(purchases, labelled), "item_id", "left")
        .join(_name_features(purchases, labelled), "item_id", "left")
        .withColumns(
            {
                "has_cost": has_cost,
                "by_cost": F.zeroifnull("by_cost"),
                "by_name_with_cost": name_encoding * has_cost,
                "by_name_alone": name_encoding * (1 - has_cost),
            }
        )
    )
    model = fit_least_absolute(features.filter("label is not null"), _FEATURES, "label")
    lower_bound, upper_bound = map(F.lit, _LOG_RANGE)
    estimate = F.exp(
        F.greatest(F.least(predict(model) + mean_log_price, upper_bound), lower_bound)
    )
    return features.select(*items.columns, estimate.alias("estimated_usd"))


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the holdout median absolute log error for the model and a median-price baseline."""
    actual_price = F.col("actual_usd").cast("double")
    median_price = estimates.filter(F.col("item_set") == TRAIN).select(
        F.percentile_approx(actual_price, 0.5)
    )

    def median_abs_log_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.ln(F.col(prediction_col) / actual_price)), 0.5
        )

    return (
        estimates.filter(F.col("item_set") == HOLDOUT)
        .withColumn("usual_usd", median_price.scalar())
        .agg(
            F.count("*").alias("rows_tested"),
            median_abs_log_error("estimated_usd").alias("model_error"),
            median_abs_log_error("usual_usd").alias("baseline_error"),
        )
    )


def unpriced_item_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an estimated price for every held item, along with holdout error metrics."""
    folder = output_folder(spark, data_dir, output_dir)
    dimension = asset_dimension(
        ASSETS_HISTORY.read(spark, data_dir), through="category"
    )
    estimates = estimate_prices(dimension, PRICES_HISTORY.read(spark, data_dir))
    stored = replace_table(estimates, folder, ESTIMATES)
    write_report(evaluate_estimates(stored), folder, ESTIMATE_ERRORS)
    return stored
