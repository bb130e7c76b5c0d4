"""Incremental portfolio valuation from streaming events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import is_usable, to_money
from trovemark.functions.times import to_utc_date
from trovemark.operators.joins import filter_by_keys, lookup
from trovemark.operators.latest import get_latest_by_key
from trovemark.plans.ingest.load import decoded_once, load_batch
from trovemark.plans.marts.fact import FCT_PORTFOLIO, value_assets
from trovemark.plans.marts.latest import is_valuation_pair
from trovemark.runtime import materialise, output_folder, run_concurrently
from trovemark.sources.events import (
    EVENT_TIME_COLUMN,
    INVENTORY_EVENTS,
    PRICE_EVENTS,
    RATE_EVENTS,
    filter_valid_events,
    decode_events,
    decode_valid_events,
)
from trovemark.sources.keyed_table import KeyedTable
from trovemark.sources.tables import RECORD_ID_COLUMNS, TOPIC_RECORDS, create_empty_df
from trovemark.streaming.days import DAY_COLUMN
from trovemark.streaming.ingest import make_unique_batch_name
from trovemark.streaming.latest import (
    LATEST_ASSETS_MODEL,
    LATEST_PRICES_MODEL,
    LATEST_RATES_MODEL,
)
from trovemark.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    run_stream,
    checkpoint_path,
)

RUN_VALUATIONS = "run_valuations"

_RUN_KEY = [DAY_COLUMN, "run_ts"]
_HOLDING_COLUMNS = [*_RUN_KEY, "asset_id", "item_id", "quantity"]
_VALUATION_SCHEMA = f"""{DAY_COLUMN} date, run_ts timestamp_ntz, asset_id string, item_id string, quantity bigint,
    price_usd decimal(18,9), usd_pln_rate decimal(18,9), value_pln double"""


def extract_valuation_inputs(records: DataFrame) -> DataFrame:
    """Extract the run key and the holding, usable price or usable rate from each valid event."""
    price, rate = F.col("price_usd"), F.col("rate")
    return decode_valid_events(records).select(
        to_utc_date(EVENT_TIME_COLUMN).alias(DAY_COLUMN),
        F.col(EVENT_TIME_COLUMN).alias("run_ts"),
        F.when(INVENTORY_EVENTS.is_target(), F.col("asset_id")).alias("asset_id"),
        "item_id",
        "quantity",
        F.when(PRICE_EVENTS.is_target() & is_usable(price), to_money(price)).alias(
            "price_usd"
        ),
        F.when(
            RATE_EVENTS.is_target() & is_valuation_pair() & is_usable(rate),
            to_money(rate),
        ).alias("usd_pln_rate"),
    )


def _max_by_key(df: DataFrame, value_column: str, *keys: str) -> DataFrame:
    return (
        df.dropna(subset=value_column)
        .groupBy(*keys)
        .agg(F.max(value_column).alias(value_column))
    )


def _get_valuation_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the valuation table, keyed by run and asset.

    Within a run, a holding, price or rate is only ever replaced by a greater value, so these
    columns also order the versions of a row.
    """
    order_columns = ["item_id", "quantity", "price_usd", "usd_pln_rate"]
    empty_df = create_empty_df(spark, _VALUATION_SCHEMA)
    return KeyedTable.like(
        empty_df, folder, RUN_VALUATIONS, [*_RUN_KEY, "asset_id"], order_columns
    )


def read_run_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the run valuations in ``folder`` as of the last micro-batch."""
    return _get_valuation_table(spark, folder).read().drop(DAY_COLUMN)


def stream_run_valuation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Value holdings by joining the three topics per run, leaving missing prices and rates null.

    Each micro-batch values its own holdings and any stored holdings matching its prices or rates.
    """
    folder = output_folder(spark, data_dir, output_dir)
    valuation_inputs = extract_valuation_inputs(
        pace.read_to_parse(spark, TOPIC_RECORDS, data_dir)
    )

    def get_lookup_table(value_column: str, *keys: str) -> KeyedTable:
        template = _max_by_key(valuation_inputs, value_column, *keys)
        return KeyedTable.like(
            template, folder, f"{RUN_VALUATIONS}_{value_column}", keys, [value_column]
        )

    valuations = _get_valuation_table(spark, folder)
    lookup_tables = get_lookup_table(
        "price_usd", *_RUN_KEY, "item_id"
    ), get_lookup_table("usd_pln_rate", *_RUN_KEY)

    def upsert_lookup(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
        """Upsert the prices or rates in ``batch_df`` and return the affected holdings."""
        updates = _max_by_key(batch_df, *table.order, *table.keys)
        table.upsert(updates)
        return filter_by_keys(
            valuations.versions(), updates.select(*table.keys)
        ).select(_HOLDING_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialise(batch_df)
        affected_by_price, affected_by_rate = run_concurrently(
            spark, *(partial(upsert_lookup, t, batch_df) for t in lookup_tables)
        )
        holdings = (
            batch_df.dropna(subset="asset_id")
            .select(_HOLDING_COLUMNS)
            .union(affected_by_price)
            .union(affected_by_rate)
        )
        enriched_df = holdings = materialise(
            get_latest_by_key(holdings, valuations.keys, ["item_id", "quantity"])
        )
        for table in lookup_tables:
            enriched_df = lookup(
                enriched_df, table.read(holdings.select(*table.keys)), table.keys
            )
        value_pln = (F.col("price_usd") * F.col("usd_pln_rate")).cast("double") * F.col(
            "quantity"
        )
        valuations.upsert(enriched_df.withColumn("value_pln", value_pln))

    run_stream(
        valuation_inputs, process_batch, checkpoint_path(folder, RUN_VALUATIONS), pace
    )
    return read_run_valuations(spark, folder)


class LiveMarts:
    """Both marts and the latest prices and rates, stored in ``folder`` and updated by upsert."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.sources = [
            (model, model.table(spark, folder))
            for model in (LATEST_ASSETS_MODEL, LATEST_PRICES_MODEL, LATEST_RATES_MODEL)
        ]
        self.dimension, self.prices, self.rates = (table for _, table in self.sources)
        self.fact = KeyedTable.like(
            self._whole_fact(), folder, FCT_PORTFOLIO, ["asset_id"]
        )

    def _whole_fact(self) -> DataFrame:
        return value_assets(
            self.dimension.read(), self.prices.read(), self.rates.read()
        )

    def start_from(self, spark: SparkSession, data_dir: str) -> None:
        """Bootstrap the marts from the history tables and value every asset."""
        upserts = [
            partial(
                table.upsert, model.newest(model.kind.history.read(spark, data_dir))
            )
            for model, table in self.sources
        ]
        run_concurrently(spark, *upserts)
        self.fact.replace(self._whole_fact())

    def take_in(self, events: DataFrame) -> None:
        """Upsert valid ``events`` and revalue the affected assets.

        The fact table is fully refreshed only if the events include the latest valuation rate.
        """
        assets, prices, rates = latest_dfs = [
            model.winners(events) for model, _ in self.sources
        ]
        targets = events.agg(F.collect_set("target")).first()[0]
        upserts = [
            partial(table.upsert, latest_df)
            for (model, table), latest_df in zip(self.sources, latest_dfs)
            if model.kind.history.name in targets
        ]
        run_concurrently(events.sparkSession, *upserts)
        if not rates.filter(is_valuation_pair()).intersect(self.rates.read()).isEmpty():
            self.fact.replace(self._whole_fact())
        elif set(targets) - {LATEST_RATES_MODEL.kind.history.name}:
            repriced_asset_ids = filter_by_keys(
                self.dimension.versions(), prices.select("item_id")
            ).select("asset_id")
            affected_assets = materialise(
                self.dimension.read(repriced_asset_ids.union(assets.select("asset_id")))
            )
            item_prices = self.prices.read(affected_assets.select("item_id"))
            self.fact.upsert(
                value_assets(affected_assets, item_prices, self.rates.read())
            )


def stream_portfolio_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Append events to working copies of the history tables and refresh both marts per batch.

    The history tables are read once to bootstrap the marts. After that, each micro-batch writes
    only the rows it changes, and the marts remain readable through ``LiveMarts`` throughout.
    """
    folder = output_folder(spark, data_dir, output_dir)
    marts = LiveMarts(spark, folder)
    if marts.fact.is_new():
        marts.start_from(spark, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with decoded_once(batch_df) as events:
            load_histories = partial(
                load_batch,
                events,
                folder,
                make_unique_batch_name(batch_df, batch_id),
                RECORD_ID_COLUMNS,
            )
            run_concurrently(
                spark,
                load_histories,
                partial(marts.take_in, filter_valid_events(events)),
            )

    records = pace.read_to_parse(spark, TOPIC_RECORDS, data_dir).select(
        *RECORD_ID_COLUMNS, "payload"
    )
    run_stream(
        decode_events(records),
        process_batch,
        checkpoint_path(folder, FCT_PORTFOLIO),
        pace,
    )
    return marts.fact.read()
