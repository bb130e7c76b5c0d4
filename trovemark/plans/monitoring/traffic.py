"""Broker traffic metrics estimated with mergeable sketches: ingestion lag and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.quantiles import approx_quantiles
from trovemark.functions.times import to_utc_date, seconds_between
from trovemark.sources.events import EVENT_TIME_COLUMN, decode_valid_events
from trovemark.sources.tables import RECORD_ID_COLUMNS, TOPIC_RECORDS


def ingest_lags(records_df: DataFrame) -> DataFrame:
    """Summarise the event-to-broker lag of valid events per topic and arrival day."""
    lag = seconds_between(F.col(EVENT_TIME_COLUMN), F.col("appended_at")).cast("double")
    return (
        decode_valid_events(records_df)
        .select(
            *RECORD_ID_COLUMNS,
            to_utc_date("appended_at").alias("arrival_day"),
            lag.alias("lag"),
        )
        .distinct()
        .groupBy("topic", "arrival_day")
        .agg(
            F.count("*").alias("event_count"),
            F.max("lag").alias("max_lag_s"),
            *approx_quantiles(
                F.col("lag"), p50_lag_s=0.5, p95_lag_s=0.95, p99_lag_s=0.99
            ),
        )
    )


def find_hot_keys(records_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a topic's keyed deliveries.

    Keys below half of ``min_share`` are never returned; keys between the two bounds may be.

    Only one frequent-items sketch per task and topic is shuffled. With ``n`` counters, its error
    is at most ``3.5 / n`` of the deliveries. It is sized to keep the error well below a quarter
    of ``min_share``, and the filter threshold is midway between the two bounds.
    """
    max_hot_keys = math.ceil(2 / min_share)
    num_counters = math.ceil(32 / min_share)
    top_keys = F.call_function(
        "approx_top_k", F.col("msg_key"), F.lit(max_hot_keys), F.lit(num_counters)
    )
    return (
        records_df.filter(F.col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(F.count("*").alias("keyed_deliveries"), top_keys.alias("frequent"))
        .select("*", F.inline("frequent").alias("msg_key", "estimated_deliveries"))
        .filter(
            F.col("estimated_deliveries")
            >= F.col("keyed_deliveries") * (0.75 * min_share)
        )
        .select("topic", "msg_key", "keyed_deliveries", "estimated_deliveries")
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between a run and its events reaching the broker."""
    return ingest_lags(TOPIC_RECORDS.read_to_parse(spark, data_dir))


def approx_hot_topic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's hot message keys with their estimated delivery counts."""
    return find_hot_keys(TOPIC_RECORDS.read(spark, data_dir))
