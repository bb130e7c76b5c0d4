"""Audit retained topics for rejections, redeliveries, offset gaps, late events and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.operators.documents import with_column_once
from trovemark.operators.running import max_before, with_window_columns
from trovemark.plans.ingest.load import get_rejected_records
from trovemark.runtime import output_folder
from trovemark.sources.events import (
    EVENT_TIME_COLUMN,
    decode_events,
    find_unknown_fields,
    decode_valid_events,
)
from trovemark.sources.sinks import replace_table
from trovemark.sources.tables import RECORD_ID_COLUMNS, TOPIC_RECORDS

REJECTED_RECORDS = "rejected_records"

_PARTITION_KEYS = ("topic", "partition_no")
# Offsets that differ only in this many low-order bits form a block, sorted by a single task.
_BLOCK_BITS = 12


def rejected_records(records: DataFrame) -> DataFrame:
    """Return deduplicated invalid records with the rejection reason and the failing field."""
    return get_rejected_records(decode_events(records), RECORD_ID_COLUMNS).distinct()


def _summarise_offset_ranges(records: DataFrame) -> DataFrame:
    """Aggregate contiguous offset ranges that share a running maximum event time (``newest``).

    Topic partitions can be heavily skewed, so the window is limited to small blocks of offsets.
    """
    offset = F.col("offset_no")
    event_time = F.col(EVENT_TIME_COLUMN)
    block_window = Window.partitionBy(*_PARTITION_KEYS, "block").orderBy(offset)
    return (
        decode_events(records)
        .groupBy(*RECORD_ID_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.max(F.when(F.col("reason").isNull(), event_time)).alias(
                EVENT_TIME_COLUMN
            ),
        )
        .withColumn("block", F.shiftright(offset, _BLOCK_BITS))
        .withColumns(
            {
                "skipped": offset - F.row_number().over(block_window),
                "newest": F.max(event_time).over(block_window),
            }
        )
        .groupBy(*_PARTITION_KEYS, "block", "skipped", "newest")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.sum("deliveries").alias("deliveries"),
            F.count(event_time).alias("events"),
            F.count_if(event_time < F.col("newest")).alias("late_in_block"),
        )
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Summarise redeliveries, offset gaps and out-of-order events per topic partition."""
    first_offset = F.col("first_offset")
    last_offset = F.col("last_offset")
    max_event_time = F.col("newest")
    window_columns = {
        "offset_before": max_before(last_offset),
        "newest_before": max_before(max_event_time),
    }
    gap = F.zeroifnull(first_offset - F.col("offset_before") - 1)
    late_range_events = F.when(max_event_time < F.col("newest_before"), F.col("events"))
    return (
        with_window_columns(
            _summarise_offset_ranges(records),
            _PARTITION_KEYS,
            [first_offset],
            window_columns,
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(last_offset - first_offset + 1).alias("distinct_records"),
            F.min(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            F.count_if(gap > 0).alias("gaps"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("largest_gap"),
            F.sum(F.coalesce(late_range_events, "late_in_block")).alias("late_events"),
        )
    )


def unloaded_fields(records: DataFrame) -> DataFrame:
    """Return fields of valid events that are not in the target schema, and when they were seen.

    Few payloads have unknown fields, so only those payloads are validated.
    """
    drifted_records = with_column_once(records, "extra", find_unknown_fields()).filter(
        "array_size(extra) > 0"
    )
    return (
        decode_valid_events(drifted_records)
        .select(
            *RECORD_ID_COLUMNS,
            "target",
            "appended_at",
            F.explode("extra").alias("payload_field"),
        )
        .distinct()
        .groupBy("target", "payload_field")
        .agg(
            F.count("*").alias("event_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def ingest_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every retained record that the consumer rejects, with its original payload."""
    rejected = rejected_records(TOPIC_RECORDS.read_to_parse(spark, data_dir))
    return replace_table(
        rejected, output_folder(spark, data_dir, output_dir), REJECTED_RECORDS
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps and late events for every topic partition."""
    return audit_offsets(TOPIC_RECORDS.read_to_parse(spark, data_dir))


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that publishers send but the consumer drops, within the retention period."""
    return unloaded_fields(TOPIC_RECORDS.read_to_parse(spark, data_dir))
