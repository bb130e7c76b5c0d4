"""Daily producer that publishes an inventory snapshot, prices and the exchange rate as events."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.parsing import parse_time
from trovemark.functions.times import as_utc, time_literal
from trovemark.operators.documents import with_column_once
from trovemark.plans.marts.latest import HOME_CURRENCY, MARKET_CURRENCY
from trovemark.plans.producer.inventory import with_defaults
from trovemark.plans.producer.lookups import price_outcomes, rate_outcomes
from trovemark.runtime import output_folder, run_concurrently
from trovemark.sources.broker import Broker
from trovemark.sources.events import (
    EVENT_TIME_COLUMN,
    INVENTORY_EVENTS,
    PRICE_EVENTS,
    RATE_EVENTS,
    TIME_FIELD,
    get_payload_fields,
)
from trovemark.sources.sinks import append_batch, write_report
from trovemark.sources.tables import (
    BATCH_COLUMN,
    FX_RESPONSES,
    INVENTORY,
    PRICE_RESPONSES,
    create_empty_df,
)

EVENTS = "events"
RUN_SUMMARY = "run_summary"
UNNAMED_ASSETS = "unnamed_assets"

# Exchange rate provider, written to the source field of rate events.
RATE_SOURCE = "NBP"

_RUN_NAME_PATTERN = r"^\d{8}T\d{12}Z$"
_RECORD_SCHEMA = "topic string, msg_key string, payload string"
_PAYLOAD_SCHEMA = """asset_id string, item_id string, buy_date string, buy_price double,
    buy_currency string, quantity bigint, category string, purchase_channel string,
    price_usd double, from_currency string, to_currency string, rate double, source string,
    timestamp string"""


def run_name(run_time: datetime) -> str:
    """Return the batch name that a run uses in every table it appends to."""
    return as_utc(run_time).strftime("%Y%m%dT%H%M%S%fZ")


class RunInputs(NamedTuple):
    """Input DataFrames for publishing a run."""

    inventory: DataFrame
    price_responses: DataFrame
    fx_responses: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, inventory_dir: str, responses_dir: str
    ) -> RunInputs:
        tables = PRICE_RESPONSES, FX_RESPONSES
        responses = (table.read_with_batch(spark, responses_dir) for table in tables)
        return cls(INVENTORY.read(spark, inventory_dir), *responses)

    def last_run_time(self) -> datetime | None:
        """Return the timestamp of the latest run with stored price responses."""
        return self.price_responses.agg(F.max("run_ts")).first()[0]


def _filter_by_run(responses: DataFrame, run_time: datetime) -> DataFrame:
    """Filter responses to one run, pruning batch partitions named after other runs."""
    if BATCH_COLUMN in responses.columns:
        batch = F.col(BATCH_COLUMN).cast("string")
        responses = responses.filter(
            (batch == run_name(run_time)) | ~batch.rlike(_RUN_NAME_PATTERN)
        )
    return responses.filter(F.col("run_ts") == time_literal(run_time))


def build_run_events(inputs: RunInputs, run_time: datetime) -> DataFrame:
    """Build a run's keyed JSON records, using ``run_time`` as the event time.

    Each asset with an ``item_id`` produces an inventory event, plus a price event if its own lookup
    found a price. One rate event is emitted, unless no rate was found or the inventory is empty.
    """
    inventory, *responses = inputs
    price_responses, fx_responses = (_filter_by_run(df, run_time) for df in responses)
    assets = with_defaults(inventory.filter(F.col("item_id").isNotNull()))
    prices = price_outcomes(price_responses).filter(F.col("price_usd").isNotNull())
    inventory_prices = prices.join(assets, ["asset_id", "item_id"], "left_semi")
    rate = (
        rate_outcomes(fx_responses.filter(F.col("currency") == MARKET_CURRENCY))
        .filter(F.col("rate").isNotNull() & inventory.exists())
        .select(
            F.col("currency").alias("from_currency"),
            F.lit(HOME_CURRENCY).alias("to_currency"),
            "rate",
            F.lit(RATE_SOURCE).alias("source"),
        )
    )
    topic_dfs = [
        INVENTORY_EVENTS.encode(assets, F.col("item_id"), run_time),
        PRICE_EVENTS.encode(inventory_prices, F.col("item_id"), run_time),
        RATE_EVENTS.encode(
            rate, F.concat_ws("_", "from_currency", "to_currency"), run_time
        ),
    ]
    return reduce(DataFrame.union, topic_dfs)


def summarise_events(records: DataFrame, run_time: datetime) -> DataFrame:
    """Return a single row with a run's published event counts and exchange rate."""
    topic = F.col("topic")
    rate = F.when(
        topic == RATE_EVENTS.topic,
        F.get_json_object("payload", "$.rate").cast("double"),
    )
    return records.agg(
        time_literal(run_time).alias("run_ts"),
        F.count_if(topic == INVENTORY_EVENTS.topic).alias("inventory_events_sent"),
        F.count_if(topic == PRICE_EVENTS.topic).alias("price_events_sent"),
        F.max(rate).alias("exchange_rate_usd_pln"),
    )


def publish_run(inputs: RunInputs, folder: str, run_time: datetime) -> DataFrame:
    """Write a run's records by topic, its summary and the assets skipped for a null ``item_id``.

    Republishing a run overwrites its output. Returns the stored records.
    """
    events = build_run_events(inputs, run_time)
    batch = run_name(run_time)
    unnamed_assets = inputs.inventory.filter(F.col("item_id").isNull())
    records, _ = run_concurrently(
        events.sparkSession,
        lambda: append_batch(events, folder, EVENTS, batch, "topic"),
        lambda: append_batch(unnamed_assets, folder, UNNAMED_ASSETS, batch),
    )
    write_report(summarise_events(records, run_time), folder, RUN_SUMMARY, batch)
    return records


def producer_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    responses_dir: str | None = None,
    to_broker: bool = False,
) -> DataFrame:
    """Publish a run (by default the latest fetched) and return its events, parsed from storage.

    With ``to_broker``, the stored records are also sent to the broker configured in the session.
    """
    folder = output_folder(spark, data_dir, output_dir)
    inputs = RunInputs.read(spark, data_dir, responses_dir or data_dir)
    run_time = run_time or inputs.last_run_time()
    records = (
        publish_run(inputs, folder, run_time)
        if run_time
        else create_empty_df(spark, _RECORD_SCHEMA)
    )
    if to_broker:
        Broker.from_session(spark).send(records)
    return with_column_once(
        records, "sent", F.from_json("payload", _PAYLOAD_SCHEMA)
    ).select(
        "topic",
        F.col("msg_key").alias("event_key"),
        *(f"sent.{name}" for name in get_payload_fields()),
        parse_time(F.col("sent")[TIME_FIELD]).alias(EVENT_TIME_COLUMN),
    )
