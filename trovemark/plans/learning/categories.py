"""Predict an item's category from its name to improve on the fixed default.

The model is a decision list (Yarowsky, 1994): each token in a name maps to its most frequent
category, and the most reliable token determines the prediction. The model is a table with one
rule per token, so training is an aggregation and inference is a join. Both scale to any number
of tokens and categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.text import tokenize_name
from trovemark.operators.joins import lookup
from trovemark.operators.latest import get_latest_by_key
from trovemark.plans.learning.holdout import HOLDOUT, TRAIN, item_set
from trovemark.runtime import output_folder
from trovemark.sources.sinks import replace_table, write_report
from trovemark.sources.tables import INVENTORY

CATEGORY_PREDICTIONS = "category_guesses"
CATEGORY_ERRORS = "category_guess_errors"

# Added to every name, so names with no known tokens fall back to the most frequent category.
_WILDCARD_TOKEN = "*"
# Marks the first word of a name, which usually indicates the item type.
_LEADING_WORD_PREFIX = "^"
# Additive smoothing: each token is treated as having this much extra weight in other categories.
_WORD_SMOOTHING = 2.0
_LEADING_WORD_SMOOTHING = 0.2


def _with_name_features(items: DataFrame) -> DataFrame:
    tokens = tokenize_name(F.col("item_id"))
    special_tokens = F.array(
        F.concat_ws("", F.lit(_LEADING_WORD_PREFIX), F.get(tokens, 0)),
        F.lit(_WILDCARD_TOKEN),
    )
    return items.withColumn("clue", F.explode(F.array_union(tokens, special_tokens)))


def learn_rules(training_data: DataFrame) -> DataFrame:
    """Learn a ``predicted_category`` and ``reliability`` score for each token (``clue``).

    Each name is weighted by the log of its asset count, so one popular item cannot dominate
    the rules for its tokens.
    """
    label_counts = training_data.groupBy("item_id", "known_category").count()
    majority_labels = get_latest_by_key(label_counts, ["item_id"], ["count"])
    smoothing = F.when(
        F.col("clue").startswith(_LEADING_WORD_PREFIX), _LEADING_WORD_SMOOTHING
    ).otherwise(_WORD_SMOOTHING)
    return (
        _with_name_features(majority_labels)
        .groupBy("clue", "known_category")
        .agg(F.sum(F.log1p("count").cast("decimal(9,6)")).alias("weight"))
        .groupBy("clue")
        .agg(
            F.max(F.struct("weight", "known_category")).known_category.alias(
                "predicted_category"
            ),
            (F.max("weight") / (F.sum("weight") + smoothing)).alias("reliability"),
        )
    )


def predict_categories(inventory: DataFrame) -> DataFrame:
    """Predict a category for every named asset. Holdout labels are excluded from training."""
    known_category = F.nullif(F.lower(F.trim("category")), F.lit(""))
    assets = inventory.filter(F.col("item_id").isNotNull()).select(
        "asset_id",
        "item_id",
        item_set(known_category, "unlabelled").alias("asset_set"),
        known_category.alias("known_category"),
    )
    rules = learn_rules(assets.filter(F.col("asset_set") == TRAIN))
    matched_rules = lookup(
        _with_name_features(assets.select("item_id").distinct()),
        rules,
        ["clue"],
        "inner",
    )
    predictions = get_latest_by_key(
        matched_rules.drop("clue"), ["item_id"], ["reliability"]
    )
    return lookup(assets, predictions.drop("reliability"), ["item_id"])


def evaluate_category_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the holdout error rate for the model and a majority-class baseline."""
    class_counts = (
        predictions.filter(F.col("asset_set") == TRAIN)
        .groupBy("known_category")
        .count()
    )
    majority_class = class_counts.select(
        F.max(F.struct("count", "known_category")).known_category
    )

    def error_rate(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) != F.col("known_category")).cast("double"))

    return (
        predictions.filter(F.col("asset_set") == HOLDOUT)
        .withColumn("commonest", majority_class.scalar())
        .agg(
            F.count("*").alias("rows_tested"),
            error_rate("predicted_category").alias("model_error"),
            error_rate("commonest").alias("baseline_error"),
        )
    )


def category_from_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a predicted category for every named asset, along with holdout error metrics."""
    folder = output_folder(spark, data_dir, output_dir)
    predictions = predict_categories(INVENTORY.read(spark, data_dir))
    stored = replace_table(predictions, folder, CATEGORY_PREDICTIONS)
    write_report(evaluate_category_predictions(stored), folder, CATEGORY_ERRORS)
    return stored
