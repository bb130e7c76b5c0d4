"""Streaming ingestion from a directory of topic records or from a live broker."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.plans.ingest.load import decoded_once, load_batch, read_loaded_events
from trovemark.runtime import output_folder
from trovemark.sources.broker import Broker
from trovemark.sources.events import decode_events
from trovemark.sources.tables import BATCH_COLUMN, RECORD_ID_COLUMNS, TOPIC_RECORDS
from trovemark.streaming.days import DailyTable
from trovemark.streaming.periods import read_matching_periods, with_period_columns
from trovemark.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    run_stream,
    checkpoint_path,
)

_ONE_MINUTE_TRIGGER = TriggerConfig(interval="1 minute")


def make_unique_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Build a batch name that is unique across streaming queries writing to the same tables."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream-{query_id}-{batch_id}"


def drop_recent_redeliveries(records: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate streaming records that are redelivered within ``watermark_delay``.

    The watermark uses processing time, which bounds state without ever treating a first delivery
    as late. Redeliveries after the delay pass through, and the marts tolerate the duplicates.
    """
    return (
        records.withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", watermark_delay)
        .dropDuplicatesWithinWatermark(list(RECORD_ID_COLUMNS))
        .drop("_read_at")
    )


def ingest_records(
    records: DataFrame,
    folder: str,
    progress_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream topic records into the history tables in ``folder`` and return all loaded events."""
    decoded_df = decode_events(records.select(*RECORD_ID_COLUMNS, "payload"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with decoded_once(batch_df) as events:
            load_batch(
                events,
                folder,
                make_unique_batch_name(batch_df, batch_id),
                RECORD_ID_COLUMNS,
            )

    run_stream(
        decoded_df,
        process_batch,
        progress_dir or checkpoint_path(folder, "histories"),
        pace,
    )
    return read_loaded_events(decoded_df, folder, RECORD_ID_COLUMNS)


def consumer_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    redelivery_horizon: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream topic records and append their valid events to the three history tables.

    Redelivered records are appended again unless ``redelivery_horizon`` is set.
    """
    records = pace.read_to_parse(spark, TOPIC_RECORDS, data_dir)
    if redelivery_horizon:
        records = drop_recent_redeliveries(records, redelivery_horizon)
    return ingest_records(
        records, output_folder(spark, data_dir, output_dir), progress_dir, pace
    )


def broker_live_ingest(
    spark: SparkSession,
    output_dir: str,
    progress_dir: str | None = None,
    pace: TriggerConfig = _ONE_MINUTE_TRIGGER,
) -> DataFrame:
    """Ingest the three topics from the session's configured broker, starting at the latest offsets."""
    records = Broker.from_session(spark).subscribe(spark)
    return ingest_records(records, output_dir, progress_dir, pace)


def stream_replay_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Write a deduplicated copy of the topic records, regardless of how late redeliveries arrive.

    A redelivery keeps the original ``appended_at``, so each micro-batch is anti-joined only against
    the record IDs already stored for the same time windows. No other state is needed.
    """
    folder = output_folder(spark, data_dir, output_dir)
    records = pace.read(spark, TOPIC_RECORDS, data_dir)
    records = with_period_columns(records, "appended_at", timedelta(minutes=5))
    output_table = DailyTable.like(records, folder, TOPIC_RECORDS.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.dropDuplicates(list(RECORD_ID_COLUMNS))
        if batch_id > 0:
            existing_df = read_matching_periods(batch_df, output_table).filter(
                F.col(BATCH_COLUMN) < batch_id
            )
            deduplicated_df = deduplicated_df.join(
                existing_df, list(RECORD_ID_COLUMNS), "left_anti"
            )
        output_table.append(deduplicated_df, batch_id)

    run_stream(
        records, process_batch, checkpoint_path(folder, TOPIC_RECORDS.name), pace
    )
    return output_table.read().select(TOPIC_RECORDS.columns)
