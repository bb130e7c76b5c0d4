"""Fuzzy matching of misspelled item names to market names, and clustering of spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.text import fold_name
from trovemark.operators.components import connected_components
from trovemark.operators.edits import links_within_one_edit, nearest_within_two_edits
from trovemark.operators.joins import lookup
from trovemark.operators.running import with_ordered_id
from trovemark.sources.tables import ASSETS_HISTORY, PRICES_HISTORY


def _count_assets_by_name(assets_history: DataFrame) -> DataFrame:
    return assets_history.groupBy("item_id").agg(
        F.count_distinct("asset_id").alias("assets")
    )


def _normalise_and_number(names_df: DataFrame) -> DataFrame:
    return with_ordered_id(
        names_df.withColumn("text", fold_name(F.col("item_id"))), ["item_id"], "number"
    )


def suggest_names(assets_history: DataFrame, prices_history: DataFrame) -> DataFrame:
    """Suggest the closest market name for each held item missing from the price history.

    Matching ignores case and extra spaces. The suggestion is null if the edit distance exceeds 2.
    """
    held_names_df = _count_assets_by_name(assets_history).withColumn(
        "known", F.lit(False)
    )
    market_names_df = prices_history.select("item_id", F.lit(True).alias("known"))
    names_df = _normalise_and_number(
        held_names_df.unionByName(market_names_df, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(F.max("assets").alias("assets"), F.bool_or("known").alias("known"))
    )
    matches_df = names_df.filter("not known").join(
        nearest_within_two_edits(names_df), "number", "left"
    )
    suggestions_df = names_df.select(
        F.col("number").alias("nearest"), F.col("item_id").alias("suggested_item_id")
    )
    return lookup(matches_df, suggestions_df, ["nearest"]).select(
        "item_id",
        "assets",
        "suggested_item_id",
        F.col("distance").alias("edit_distance"),
    )


def group_spellings(assets_history: DataFrame) -> DataFrame:
    """Cluster held item names into connected components, linking names within one edit.

    The canonical name of each cluster is the spelling used by the most assets.
    """
    names_df = _normalise_and_number(_count_assets_by_name(assets_history))
    components_df = connected_components(links_within_one_edit(names_df)).toDF(
        "number", "component"
    )
    clustered_df = names_df.join(components_df, "number", "left").withColumn(
        "component", F.coalesce("component", "number")
    )
    canonical_name = F.min(
        F.struct((-F.col("assets")).alias("fewer"), "item_id")
    ).item_id
    canonical_names_df = clustered_df.groupBy("component").agg(
        canonical_name.alias("canonical_item_id"), F.count("*").alias("spellings")
    )
    return lookup(clustered_df, canonical_names_df, ["component"]).select(
        "item_id", "assets", "canonical_item_id", "spellings"
    )


def unpriced_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely market name for each manually entered item with no price history."""
    return suggest_names(
        ASSETS_HISTORY.read(spark, data_dir), PRICES_HISTORY.read(spark, data_dir)
    )


def item_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each held item name to its canonical spelling so that split positions can be merged."""
    return group_spellings(ASSETS_HISTORY.read(spark, data_dir))
