"""Streaming daily price bars and price move alerts, updated as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.money import is_usable, to_money
from trovemark.functions.times import to_utc_date
from trovemark.operators.joins import filter_by_keys, count_and_broadcast_if_small
from trovemark.operators.latest import get_latest_by_key
from trovemark.operators.running import (
    count_distinct_values,
    previous,
    with_window_columns,
)
from trovemark.runtime import materialise, output_folder
from trovemark.sources.events import (
    EVENT_TIME_COLUMN,
    PRICE_EVENTS,
    decode_valid_events,
)
from trovemark.sources.keyed_table import KeyedTable
from trovemark.sources.tables import (
    BATCH_COLUMN,
    RECORD_ID_COLUMNS,
    TOPIC_RECORDS,
    create_empty_df,
)
from trovemark.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    run_stream,
    checkpoint_path,
)

DAILY_BARS = "price_daily_bars"
MOVE_ALERTS = "price_move_alerts"

_BAR_KEY = ["price_day", "item_id"]
_BAR_SCHEMA = f"""item_id string, price_day date, price_events bigint, low_usd decimal(18,9),
    high_usd decimal(18,9), mean_usd double, close_usd decimal(18,9), close_ts timestamp_ntz,
    total_usd decimal(38,9), {BATCH_COLUMN} bigint"""
_QUOTE_KEY = ["item_id", EVENT_TIME_COLUMN]
_ALERT_SCHEMA = """item_id string, event_ts timestamp_ntz, price_usd decimal(18,9),
    previous_ts timestamp_ntz, previous_usd decimal(18,9), direction string"""


def extract_price_events(records: DataFrame) -> DataFrame:
    """Return valid price events that have a usable price, with their record ID and UTC date."""
    return (
        decode_valid_events(records, [PRICE_EVENTS])
        .filter(is_usable(F.col("price_usd")))
        .select(
            *RECORD_ID_COLUMNS,
            "item_id",
            to_utc_date(EVENT_TIME_COLUMN).alias("price_day"),
            EVENT_TIME_COLUMN,
            to_money(F.col("price_usd")).alias("price_usd"),
        )
    )


def merge_events_into_bars(
    bars: DataFrame, events: DataFrame, batch_id: int
) -> DataFrame:
    """Merge ``events`` into ``bars``, omitting bars already updated by ``batch_id``."""
    price = F.col("price_usd")
    single_event_bars = events.select(
        *_BAR_KEY,
        F.lit(1).alias("price_events"),
        *(price.alias(f"{metric}_usd") for metric in ("low", "high", "close", "total")),
        F.col(EVENT_TIME_COLUMN).alias("close_ts"),
    )
    close = F.max(F.struct("close_ts", "close_usd"))
    return (
        bars.unionByName(single_event_bars, allowMissingColumns=True)
        .groupBy("item_id", "price_day")
        .agg(
            F.sum("price_events").alias("price_events"),
            F.min("low_usd").alias("low_usd"),
            F.max("high_usd").alias("high_usd"),
            (F.sum("total_usd").cast("double") / F.sum("price_events")).alias(
                "mean_usd"
            ),
            close.close_usd.alias("close_usd"),
            close.close_ts.alias("close_ts"),
            F.sum("total_usd").alias("total_usd"),
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
        )
        .filter(~F.col(BATCH_COLUMN).eqNullSafe(batch_id))
        .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    )


def _aggregate_quotes(events: DataFrame) -> DataFrame:
    return events.groupBy(*_QUOTE_KEY).agg(F.max("price_usd").alias("price_usd"))


def _get_surrounding_quotes(new_quotes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return ``quotes`` in each item's ``new_quotes`` time range, plus the nearest on each side.

    Quotes outside the range are reduced to the nearest on each side before the shuffle. The quote
    preceding the range is flagged ``is_opening``.
    """
    event_ts = F.col(EVENT_TIME_COLUMN)
    first_ts = F.col("first")
    last_ts = F.col("last")
    time_ranges = new_quotes.groupBy("item_id").agg(
        F.min(event_ts).alias("first"), F.max(event_ts).alias("last")
    )
    candidates = quotes.join(
        count_and_broadcast_if_small(time_ranges), "item_id"
    ).select(
        *_QUOTE_KEY,
        "price_usd",
        (event_ts < first_ts).alias("is_opening"),
        F.when(event_ts.between(first_ts, last_ts), event_ts).alias("within"),
        F.when(event_ts > last_ts, last_ts - event_ts)
        .otherwise(event_ts - first_ts)
        .alias("nearness"),
    )
    nearest = get_latest_by_key(
        candidates, ["item_id", "is_opening", "within"], ["nearness", "price_usd"]
    )
    return materialise(nearest.drop("within", "nearness"))


def detect_price_moves(quotes: DataFrame, threshold_pct: int = 10) -> DataFrame:
    """Pair each quote with the previous quote for the same item.

    ``direction`` is set if the price moved by at least ``threshold_pct`` percent, otherwise null.
    """
    with_previous = with_window_columns(
        quotes,
        keys=["item_id"],
        order=[EVENT_TIME_COLUMN],
        columns={"before": previous(F.struct(EVENT_TIME_COLUMN, "price_usd"))},
        most_per_key=count_distinct_values(quotes, EVENT_TIME_COLUMN),
    )
    previous_quote = F.col("before")
    change = F.col("price_usd") - previous_quote.price_usd
    meets_threshold = F.abs(change) * 100 >= previous_quote.price_usd * threshold_pct
    return with_previous.select(
        *quotes.columns,
        previous_quote[EVENT_TIME_COLUMN].alias("previous_ts"),
        previous_quote.price_usd.alias("previous_usd"),
        F.when(meets_threshold, F.when(change > 0, "up").otherwise("down")).alias(
            "direction"
        ),
    )


def _get_bar_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable.like(
        create_empty_df(spark, _BAR_SCHEMA), folder, DAILY_BARS, _BAR_KEY
    )


def _get_alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable.like(
        create_empty_df(spark, _ALERT_SCHEMA), folder, MOVE_ALERTS, _QUOTE_KEY
    )


def read_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current daily bars from ``folder``."""
    return (
        _get_bar_table(spark, folder).read().drop("close_ts", "total_usd", BATCH_COLUMN)
    )


def read_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current alerts from ``folder``, excluding retracted ones (null ``direction``)."""
    return _get_alert_table(spark, folder).read().dropna(subset="direction")


def stream_price_daily_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Incrementally update each item's daily low, high, mean and close price by event time.

    Each micro-batch is deduplicated against earlier batches, then merged into the daily bars.
    """
    folder = output_folder(spark, data_dir, output_dir)
    events = extract_price_events(pace.read_to_parse(spark, TOPIC_RECORDS, data_dir))
    record_key = ["price_day", *RECORD_ID_COLUMNS]
    bar_table = _get_bar_table(spark, folder)

    def build_processed_records(df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            *record_key, F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
        )

    processed_table = KeyedTable.like(
        build_processed_records(events, 0), folder, f"{DAILY_BARS}_records", record_key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialise(batch_df.distinct())
        if not processed_table.is_new():
            duplicates = filter_by_keys(
                processed_table.versions().filter(F.col(BATCH_COLUMN) < batch_id),
                new_events.select(record_key),
            )
            new_events = materialise(
                new_events.join(duplicates, record_key, "left_anti")
            )
        if not new_events.isEmpty():
            processed_table.upsert(build_processed_records(new_events, batch_id))
            bar_table.upsert(
                merge_events_into_bars(
                    bar_table.read(new_events.select(_BAR_KEY)), new_events, batch_id
                )
            )

    run_stream(events, process_batch, checkpoint_path(folder, DAILY_BARS), pace)
    return read_daily_bars(spark, folder)


def stream_price_move_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain a table of alerts for price moves of 10% or more between consecutive quotes.

    A quote, however late, can only add or retract its own alert and that of the next quote. Each
    micro-batch therefore re-evaluates only the affected items and time ranges, and upserts the
    alerts that changed.
    """
    folder = output_folder(spark, data_dir, output_dir)
    events = extract_price_events(
        pace.read_to_parse(spark, TOPIC_RECORDS, data_dir)
    ).drop(*RECORD_ID_COLUMNS)
    quote_table_name = f"{MOVE_ALERTS}_quotes"
    alert_table = _get_alert_table(spark, folder)
    quote_table = KeyedTable.like(
        _aggregate_quotes(events), folder, quote_table_name, _QUOTE_KEY, ["price_usd"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_quotes = materialise(_aggregate_quotes(batch_df))
        if new_quotes.isEmpty():
            return
        quote_table.upsert(new_quotes)
        price_moves = detect_price_moves(
            _get_surrounding_quotes(new_quotes, quote_table.versions())
        ).filter("NOT is_opening")
        alert = F.when(
            F.col("direction").isNotNull(), F.struct(*alert_table.schema.names)
        )
        existing_alerts = alert_table.read(price_moves.select(_QUOTE_KEY)).select(
            *_QUOTE_KEY, alert.alias("before")
        )
        changed_alerts = price_moves.join(existing_alerts, _QUOTE_KEY, "left").filter(
            ~alert.eqNullSafe(F.col("before"))
        )
        alert_table.upsert(changed_alerts.select(alert_table.schema.names))

    run_stream(events, process_batch, checkpoint_path(folder, MOVE_ALERTS), pace)
    return read_move_alerts(spark, folder)
