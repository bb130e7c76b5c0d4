"""Maintain the latest prices, exchange rates and asset versions directly from the topics.

The batch models' aggregations run unchanged on the stream. State is one row per key, selected by
event time alone, so a late event never replaces a newer one and no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trovemark.plans.marts.dimension import DIM_ASSETS, SNAPSHOT_ORDER, asset_dimension
from trovemark.plans.marts.latest import CURRENCY_PAIR, newest_prices, newest_rates
from trovemark.runtime import output_folder
from trovemark.sources.events import (
    INVENTORY_EVENTS,
    PRICE_EVENTS,
    RATE_EVENTS,
    EventType,
    decode_valid_events,
)
from trovemark.sources.keyed_table import KeyedTable
from trovemark.sources.tables import TOPIC_RECORDS, create_empty_df
from trovemark.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    run_stream,
    checkpoint_path,
)


@dataclass(frozen=True)
class LatestRecordModel:
    """A model that reduces the history of one event type to the latest record per key."""

    name: str
    kind: EventType
    newest: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    order: Sequence[str]

    def table(self, spark: SparkSession, folder: str) -> KeyedTable:
        """Return the model's output table in ``folder``."""
        empty_history = create_empty_df(spark, self.kind.history.schema)
        return KeyedTable.like(
            self.newest(empty_history), folder, self.name, self.keys, self.order
        )

    def winners(self, events: DataFrame) -> DataFrame:
        """Return the latest record per key from valid ``events``, ignoring other event types."""
        return self.newest(self.kind.to_history(events))

    def keep_current(
        self, records: DataFrame, folder: str, pace: TriggerConfig
    ) -> DataFrame:
        """Stream topic records, upsert the latest per key in each batch, and return the table."""
        table = self.table(records.sparkSession, folder)
        latest_df = self.winners(decode_valid_events(records, [self.kind]))
        checkpoint_dir = checkpoint_path(folder, self.name)
        run_stream(
            latest_df,
            lambda batch_df, batch_id: table.upsert(batch_df),
            checkpoint_dir,
            pace,
        )
        return table.read()


LATEST_ASSETS_MODEL = LatestRecordModel(
    DIM_ASSETS, INVENTORY_EVENTS, asset_dimension, ["asset_id"], SNAPSHOT_ORDER
)
LATEST_PRICES_MODEL = LatestRecordModel(
    "latest_prices", PRICE_EVENTS, newest_prices, ["item_id"], ["price_fetched_at"]
)
LATEST_RATES_MODEL = LatestRecordModel(
    "latest_exchange_rates",
    RATE_EVENTS,
    newest_rates,
    CURRENCY_PAIR,
    ["rate_fetched_at"],
)


def stream_dim_assets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the asset dimension from the inventory topic."""
    records = pace.read_to_parse(spark, TOPIC_RECORDS, data_dir)
    return LATEST_ASSETS_MODEL.keep_current(
        records, output_folder(spark, data_dir, output_dir), pace
    )


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the latest price per item from the price topic."""
    records = pace.read_to_parse(spark, TOPIC_RECORDS, data_dir)
    return LATEST_PRICES_MODEL.keep_current(
        records, output_folder(spark, data_dir, output_dir), pace
    )


def stream_latest_exchange_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the latest exchange rate per currency pair from the rate topic."""
    records = pace.read(spark, TOPIC_RECORDS, data_dir)
    return LATEST_RATES_MODEL.keep_current(
        records, output_folder(spark, data_dir, output_dir), pace
    )
