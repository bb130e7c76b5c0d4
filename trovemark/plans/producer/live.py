"""Fetch a run's prices and exchange rate from external APIs and store the raw responses."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.text import percent_encode
from trovemark.functions.times import time_literal
from trovemark.operators.joins import lookup
from trovemark.plans.marts.latest import MARKET_CURRENCY
from trovemark.plans.producer.publish import run_name
from trovemark.runtime import materialise, output_folder
from trovemark.sources.services import ServiceClient, fetch_prices, fetch_rates
from trovemark.sources.sinks import append_batch, list_completed_batches
from trovemark.sources.tables import FX_RESPONSES, INVENTORY, PRICE_RESPONSES, Table


def _as_responses(
    attempts: DataFrame, table: Table, run_time: datetime, *key_cols: str
) -> DataFrame:
    """Add the run timestamp and a deterministic response ID that is stable across task retries."""
    return (
        attempts.withColumn("run_ts", time_literal(run_time))
        .withColumn("response_id", F.xxhash64("run_ts", "attempt", *key_cols))
        .select(table.columns)
    )


def look_up_prices(
    inventory: DataFrame, services: ServiceClient, run_time: datetime
) -> DataFrame:
    """Look up each distinct item's price once and return one row per asset and attempt.

    Responses are materialised before being joined to the assets, so that a later executor failure
    neither repeats requests nor gives assets of the same item different responses.
    """
    assets = inventory.filter(F.col("item_id").isNotNull()).select(
        "asset_id", "item_id"
    )
    items = assets.select("item_id").distinct()
    items = items.withColumn("encoded_name", percent_encode(F.col("item_id")))
    attempts = lookup(
        assets, materialise(fetch_prices(items, services)), ["item_id"], "inner"
    )
    return _as_responses(attempts, PRICE_RESPONSES, run_time, "asset_id")


def look_up_rate(
    inventory: DataFrame, services: ServiceClient, run_time: datetime
) -> DataFrame:
    """Fetch the market currency's rate, one row per request. Skipped if the inventory is empty."""
    currencies = inventory.limit(1).select(F.lit(MARKET_CURRENCY).alias("currency"))
    attempts = fetch_rates(currencies, services)
    return _as_responses(attempts, FX_RESPONSES, run_time, "currency", "endpoint")


def producer_live_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    services: ServiceClient | None = None,
) -> DataFrame:
    """Fetch and store a run's prices and exchange rate, and return its price responses.

    Rerunning with the same ``run_time`` skips batches that are already complete.
    """
    folder = output_folder(spark, data_dir, output_dir)
    services = services or ServiceClient.from_session(spark)
    run_time = run_time or datetime.now(timezone.utc)
    inventory = INVENTORY.read(spark, data_dir)
    batch = run_name(run_time)
    for table, lookup_fn in (
        (FX_RESPONSES, look_up_rate),
        (PRICE_RESPONSES, look_up_prices),
    ):
        if batch not in list_completed_batches(spark, folder, table.name):
            append_batch(
                lookup_fn(inventory, services, run_time), folder, table.name, batch
            )
    return PRICE_RESPONSES.read(spark, folder).filter(
        F.col("run_ts") == time_literal(run_time)
    )
