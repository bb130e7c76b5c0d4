"""Upserts and data quality checks for the inventory, which is the source of truth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.parsing import parse_money
from trovemark.functions.text import percent_encode
from trovemark.operators.documents import with_json_object
from trovemark.operators.joins import lookup
from trovemark.operators.latest import get_latest_by_key
from trovemark.runtime import cached, output_folder, run_concurrently
from trovemark.sources.sinks import replace_table
from trovemark.sources.tables import INVENTORY, INVENTORY_PUTS, create_empty_df

REJECTED_PUTS = "rejected_puts"
LISTINGS_URL = "https://market.example/listings/"

# Default values published for missing inventory attributes.
DEFAULTS = {
    "buy_price": 0,
    "buy_currency": "PLN",
    "quantity": 1,
    "category": "Skin",
    "purchase_channel": "Unknown",
}

# A put tags these attributes as numbers ("N") and all others as strings ("S").
NUMERIC_FIELDS = ("buy_price", "quantity")


def with_defaults(inventory: DataFrame) -> DataFrame:
    """Fill nulls with defaults and truncate the quantity toward zero for publishing."""
    return inventory.fillna(DEFAULTS).withColumn(
        "quantity", F.col("quantity").cast("bigint")
    )


def _attribute(item: Column, name: str) -> Column:
    if name in NUMERIC_FIELDS:
        return parse_money(F.try_variant_get(item[name], "$.N", "string"))
    value = F.try_variant_get(item[name], "$.S", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def decode_puts(puts: DataFrame) -> DataFrame:
    """Parse each put into inventory columns, adding a rejection ``reason`` if it is invalid.

    Missing, wrongly tagged or out-of-range attributes become null. The raw JSON is retained only
    for rejected puts.
    """
    columns, item = INVENTORY.columns, F.col("_item")
    item_schema = ", ".join(f"{name} variant" for name in columns)
    reason = F.when(item.isNull(), "malformed").when(
        F.col("asset_id").isNull() | (F.col("asset_id") == ""), "missing_asset_id"
    )
    return (
        with_json_object(puts, "_item", F.col("item_json"), item_schema)
        .withColumns({name: _attribute(item, name) for name in columns})
        .withColumn("reason", reason)
        .withColumn("item_json", F.when(F.isnotnull("reason"), F.col("item_json")))
        .drop("_item")
    )


def rejected_puts(decoded_puts: DataFrame) -> DataFrame:
    """Return the invalid puts with their rejection reason."""
    return decoded_puts.dropna(subset="reason").select(
        *INVENTORY_PUTS.columns, "reason"
    )


def apply_puts(inventory: DataFrame, decoded_puts: DataFrame) -> DataFrame:
    """Upsert each asset's latest valid put into the inventory, replacing matched rows in full."""
    columns = INVENTORY.columns
    order_cols = ["put_at", "put_id"]
    valid_puts = decoded_puts.filter(F.col("reason").isNull()).select(
        *order_cols, *columns
    )
    updates = get_latest_by_key(valid_puts, ["asset_id"], order_cols).select(
        "asset_id", F.struct(*columns).alias("new")
    )
    existing = inventory.select("asset_id", F.struct(*columns).alias("old"))
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        existing.join(updates, "asset_id", "full")
        .select(F.coalesce("new", "old").alias("row"), outcome.alias("outcome"))
        .select("row.*", "outcome")
    )


def listing_urls(inventory: DataFrame, base_url: str = LISTINGS_URL) -> DataFrame:
    """Return one row per held item with its asset count and market listing URL."""
    return (
        inventory.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count("*").alias("assets"))
        .withColumn("encoded_name", percent_encode(F.col("item_id")))
        .withColumn("market_url", F.concat(F.lit(base_url), "encoded_name"))
    )


def same_day_purchases(inventory: DataFrame) -> DataFrame:
    """Find assets that share an item and purchase date with another asset.

    Those that also match on price, currency, quantity and channel are likely duplicates, and
    ``duplicate_of`` references the lowest asset ID among them. Groups are aggregated and joined
    back to avoid a pairwise self-join.
    """
    group_keys = ["item_id", "buy_date"]
    duplicate_keys = [
        *group_keys,
        "buy_price",
        "buy_currency",
        "quantity",
        "purchase_channel",
    ]
    purchases = inventory.filter((F.col("item_id") != "") & (F.col("buy_date") != ""))
    group_sizes = (
        purchases.groupBy(*group_keys)
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    duplicates = (
        purchases.groupBy(*duplicate_keys)
        .agg(F.min("asset_id").alias("first_id"), F.count("*").alias("twins"))
        .filter("twins > 1")
    )
    joined = lookup(
        lookup(purchases, group_sizes, group_keys, "inner"),
        duplicates,
        duplicate_keys,
        nulls_match=True,
    )
    return joined.select(
        "asset_id",
        *group_keys,
        "group_size",
        F.nullif("first_id", "asset_id").alias("duplicate_of"),
    )


def inventory_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    puts_dir: str | None = None,
    seed: bool = False,
) -> DataFrame:
    """Apply the pending puts, then write the updated inventory and the rejected puts.

    If ``seed`` is true, start from an empty inventory and populate it from the puts.
    """
    folder = output_folder(spark, data_dir, output_dir)
    inventory = (
        create_empty_df(spark, INVENTORY.schema)
        if seed
        else INVENTORY.read(spark, data_dir)
    )
    with cached(
        decode_puts(INVENTORY_PUTS.read_to_parse(spark, puts_dir or data_dir))
    ) as puts:
        updated_inventory, _ = run_concurrently(
            spark,
            lambda: replace_table(apply_puts(inventory, puts), folder, INVENTORY.name),
            lambda: replace_table(rejected_puts(puts), folder, REJECTED_PUTS),
        )
    return updated_inventory


def item_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each held item with the market URL to use for price lookups."""
    return listing_urls(INVENTORY.read(spark, data_dir))


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory entries with the same item and purchase date, flagging likely duplicates."""
    return same_day_purchases(INVENTORY.read(spark, data_dir))
