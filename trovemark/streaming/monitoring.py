"""Streaming jobs that derive alerts from the invocation log and sessionize topic activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.times import tumbling_window_start, seconds_between
from trovemark.plans.monitoring.alarms import ALERTS, PERIOD, breaches, period_totals
from trovemark.runtime import output_folder
from trovemark.sources.tables import RECORD_ID_COLUMNS, RUN_LOG, TOPIC_RECORDS
from trovemark.streaming.periods import PeriodReport
from trovemark.streaming.runner import AVAILABLE_NOW_TRIGGER, TriggerConfig

# An inactivity gap longer than this ends a session.
SESSION_GAP = timedelta(seconds=300)


def activity(arrivals: DataFrame) -> DataFrame:
    """Aggregate each topic's distinct records into tumbling windows of length ``SESSION_GAP``.

    Records in one window always belong to the same session, so sessions can be built from a few
    hundred rows per topic per day, regardless of record volume.
    """
    return (
        arrivals.distinct()
        .withColumn("period_start", tumbling_window_start("appended_at", SESSION_GAP))
        .groupBy("topic", "period_start")
        .agg(
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
            F.count("*").alias("record_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def sessions(periods: DataFrame) -> DataFrame:
    """Merge each topic's active periods into sessions, splitting on gaps over ``SESSION_GAP``."""
    topic_window = Window.partitionBy("topic").orderBy("first_at")
    gap_seconds = seconds_between(
        F.lag("last_at").over(topic_window), F.col("first_at")
    )
    is_session_start = gap_seconds.isNull() | (
        gap_seconds > SESSION_GAP.total_seconds()
    )
    return (
        periods.withColumn("begun", F.when(is_session_start, F.col("first_at")))
        .withColumn("begun", F.max("begun").over(topic_window))
        .groupBy("topic", F.col("begun").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("record_count").alias("record_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


ALERTS_REPORT = PeriodReport(
    ALERTS, "function_name", "ts", PERIOD, period_totals, breaches
)
SESSIONS_REPORT = PeriodReport(
    "ingest_sessions", "topic", "appended_at", SESSION_GAP, activity, sessions
)


def stream_function_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the alerts table from the invocation log stream."""
    run_log = pace.read(spark, RUN_LOG, data_dir)
    return ALERTS_REPORT.keep_current(
        run_log, output_folder(spark, data_dir, output_dir), pace
    )


def stream_ingest_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain a table of publishing sessions per topic. Late records can extend or merge them."""
    payload_bytes = F.zeroifnull(F.octet_length("payload")).alias("payload_bytes")
    records = pace.read(spark, TOPIC_RECORDS, data_dir).select(
        *RECORD_ID_COLUMNS, "appended_at", payload_bytes
    )
    return SESSIONS_REPORT.keep_current(
        records, output_folder(spark, data_dir, output_dir), pace
    )
