"""Alarms based on the producer and consumer invocation log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.quantiles import approx_quantiles
from trovemark.functions.times import tumbling_window_start, truncate_to_week
from trovemark.runtime import output_folder
from trovemark.sources.sinks import replace_table
from trovemark.sources.tables import RUN_LOG

ALERTS = "alerts"

# Alarm settings: the evaluation period, each function's timeout and near-timeout threshold, and
# the error count per period that triggers an alarm.
PERIOD = timedelta(seconds=300)
TIME_LIMIT_MS = {"producer": 60000.0, "consumer": 30000.0}
DURATION_THRESHOLD_MS = {"producer": 48000.0, "consumer": 24000.0}
ERROR_THRESHOLD = 1.0


def _lookup_by_function(values: Mapping[str, float]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("function_name")
    ]


def get_monitored_invocations(run_log: DataFrame) -> DataFrame:
    """Return the deduplicated invocations of functions that have alarms configured."""
    monitored_df = run_log.filter(F.col("function_name").isin(*TIME_LIMIT_MS))
    return monitored_df.select(RUN_LOG.columns).distinct()


def period_totals(run_log: DataFrame) -> DataFrame:
    """Aggregate errors, maximum duration and invocation count per function and non-empty period."""
    return (
        get_monitored_invocations(run_log)
        .withColumn("period_start", tumbling_window_start("ts", PERIOD))
        .groupBy("function_name", "period_start")
        .agg(
            F.sum(F.col("errors").cast("double")).alias("errors"),
            F.max(F.when(~F.isnan("duration_ms"), F.col("duration_ms"))).alias(
                "longest_ms"
            ),
            F.count("*").alias("invocations"),
        )
    )


def _metric_struct(name: str, observed: Column, threshold: Column) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        observed.alias("observed"),
        threshold.alias("threshold"),
    )


def breaches(totals: DataFrame) -> DataFrame:
    """Return periods where a function's error count or maximum duration reaches its threshold.

    Periods are evaluated independently, and missing data is treated as not breaching.
    """
    metrics = F.array(
        _metric_struct("errors", F.col("errors"), F.lit(ERROR_THRESHOLD)),
        _metric_struct(
            "duration", F.col("longest_ms"), _lookup_by_function(DURATION_THRESHOLD_MS)
        ),
    )
    period_length = F.make_dt_interval(secs=F.lit(PERIOD.total_seconds()))
    return (
        totals.select("*", F.inline(metrics))
        .filter(F.col("observed") >= F.col("threshold"))
        .select(
            "function_name",
            "metric",
            "period_start",
            (F.col("period_start") + period_length).alias("period_end"),
            "observed",
            "threshold",
            "invocations",
        )
    )


def merge_breach_episodes(breaches_df: DataFrame) -> DataFrame:
    """Merge each alarm's consecutive breaching periods into episodes.

    Each window partition has at most one row per period, regardless of invocation volume.
    """
    alarm_window = Window.partitionBy("function_name", "metric").orderBy("period_start")
    is_episode_start = ~F.col("period_start").eqNullSafe(
        F.lag("period_end").over(alarm_window)
    )
    return (
        breaches_df.withColumn(
            "raised_at", F.when(is_episode_start, F.col("period_start"))
        )
        .withColumn("raised_at", F.max("raised_at").over(alarm_window))
        .groupBy("function_name", "metric", "raised_at")
        .agg(
            F.max("period_end").alias("cleared_at"),
            F.count("*").alias("periods"),
            F.max("observed").alias("peak"),
            F.sum("invocations").alias("invocations"),
        )
    )


def weekly_durations(run_log: DataFrame) -> DataFrame:
    """Return timeout counts and approximate duration percentiles per function and week."""
    duration = F.col("duration_ms")
    return (
        get_monitored_invocations(run_log.filter(F.abs(duration) < float("inf")))
        .groupBy("function_name", truncate_to_week("ts").alias("week_start"))
        .agg(
            F.count("*").alias("invocations"),
            F.count_if(duration >= _lookup_by_function(TIME_LIMIT_MS)).alias(
                "timeouts"
            ),
            *approx_quantiles(duration, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
    )


def function_alarms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the error and duration alarms, and write the breaches to the alerts table."""
    alerts_df = breaches(period_totals(RUN_LOG.read(spark, data_dir)))
    return replace_table(alerts_df, output_folder(spark, data_dir, output_dir), ALERTS)


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alarm episode, with the times it was raised and cleared."""
    return merge_breach_episodes(breaches(period_totals(RUN_LOG.read(spark, data_dir))))


def approx_duration_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close the producer and consumer came to their timeouts each week."""
    return weekly_durations(RUN_LOG.read(spark, data_dir))
