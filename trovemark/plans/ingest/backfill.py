"""Backfill the history tables after an outage by replaying retained topic records."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.times import to_utc_date
from trovemark.operators.sieve import split_possible_duplicates
from trovemark.runtime import cached, materialise, output_folder, run_concurrently
from trovemark.sources.events import (
    EVENT_TIME_COLUMN,
    EVENT_TYPES,
    EventType,
    get_payload_fields,
    union_histories,
    decode_valid_events,
)
from trovemark.sources.sinks import append_history, write_report
from trovemark.sources.tables import TOPIC_RECORDS

BACKFILL_REPORT = "backfill_report"


def mark_present(replayed: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate ``replayed`` and add a ``present`` flag for rows already in ``history``.

    Uses a single aggregation over the union of both inputs. Grouping is null-safe, and partial
    aggregation reduces duplicates on either side to one row per task before the shuffle.
    """
    combined = replayed.withColumn("stored", F.lit(False)).union(
        history.withColumn("stored", F.lit(True))
    )
    return (
        combined.groupBy(*replayed.columns)
        .agg(
            F.bool_or("stored").alias("present"),
            F.bool_and("stored").alias("only_stored"),
        )
        .filter(~F.col("only_stored"))
        .drop("only_stored")
    )


def _insert_missing(
    replayed: DataFrame, history: DataFrame, kind: EventType, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Append replayed rows missing from ``history`` and return them with a one-row count summary.

    Only stored rows that are possible duplicates are compared, so no task holds full days of data.
    """
    possible_duplicates, _ = split_possible_duplicates(
        history, replayed, kind.history.time
    )
    flagged = materialise(mark_present(replayed, possible_duplicates))
    missing = flagged.filter(~F.col("present")).drop("present")
    counts = flagged.agg(
        F.lit(kind.history.name).alias("target"),
        F.count_if(~F.col("present")).alias("rows_inserted"),
        F.count_if("present").alias("rows_present"),
    )
    return (
        append_history(missing, folder, kind.history, f"backfill-{uuid.uuid4()}"),
        counts,
    )


def history_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append missing events to the working copies of the history tables and return the new rows.

    The backfill is idempotent: rows inserted by an earlier attempt count as present, so a rerun
    adds only what is still missing. Only the dates covered by the events are compared.
    """
    folder = output_folder(spark, data_dir, output_dir)
    valid_events = decode_valid_events(TOPIC_RECORDS.read_to_parse(spark, data_dir))
    with cached(
        valid_events.select("target", *get_payload_fields(), EVENT_TIME_COLUMN)
    ) as events:
        event_dates = events.agg(F.collect_set(to_utc_date(EVENT_TIME_COLUMN))).first()[
            0
        ]
        merge_jobs = []
        for event_type in EVENT_TYPES:
            source_history = event_type.history.read_on(spark, data_dir, event_dates)
            history = source_history.union(event_type.history.appended(spark, folder))
            merge_jobs.append(
                partial(
                    _insert_missing,
                    event_type.to_history(events),
                    history,
                    event_type,
                    folder,
                )
            )
        inserted, counts = zip(*run_concurrently(spark, *merge_jobs))
    write_report(reduce(DataFrame.union, counts), folder, BACKFILL_REPORT)
    return union_histories(inserted)
