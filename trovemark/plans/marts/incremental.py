"""Incremental daily upserts into the asset dimension, without reprocessing the full history."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.times import to_utc_date
from trovemark.plans.marts.dimension import (
    ATTRIBUTES,
    DIM_ASSETS,
    SNAPSHOT_ORDER,
    asset_dimension,
    get_latest_snapshots,
)
from trovemark.runtime import materialise, output_folder
from trovemark.sources.keyed_table import KeyedTable
from trovemark.sources.sinks import (
    append_batch,
    overwrite,
    read_table_or_empty,
    replace_table,
)
from trovemark.sources.tables import ASSETS_HISTORY

STARTING_DIMENSION = "dim_assets_start"
MERGED_DAYS = "dim_assets_merged_days"


def merge_outcomes(baseline_df: DataFrame, final_df: DataFrame) -> DataFrame:
    """Return ``final_df`` with each asset's merge outcome relative to ``baseline_df``."""
    previous_df = baseline_df.select(
        "asset_id",
        F.struct(*ATTRIBUTES).alias("old_attributes"),
        F.col("last_updated").alias("old_time"),
    )
    outcome = (
        F.when(F.col("old_time").isNull(), "inserted")
        .when(F.col("old_attributes") != F.struct(*ATTRIBUTES), "updated")
        .when(F.col("old_time") == F.col("last_updated"), "untouched")
        .otherwise("refreshed")
    )
    return final_df.join(previous_df, "asset_id", "left").select(
        *final_df.columns, outcome.alias("outcome")
    )


def get_day_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row count and source file fingerprint per ``day``, for change detection."""
    history_df = ASSETS_HISTORY.read_with_origin(spark, data_dir)
    rows_per_file_df = history_df.groupBy(
        to_utc_date("last_updated").alias("day"), "origin"
    ).count()
    signature_aggs = F.sum("count").alias("rows"), F.bit_xor("origin").alias("files")
    return rows_per_file_df.groupBy("day").agg(*signature_aggs)


def dim_assets_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Upsert recent history into the stored dimension day by day and return the merge outcomes.

    An empty ``output_dir`` is initialised from all history before the last ``days`` days, which
    is the baseline for the outcomes. Each merged day's signature is recorded. Later runs merge
    any new or changed days up to ``last_day``, so late-arriving rows are always picked up.
    """
    folder = output_folder(spark, data_dir, output_dir)
    signatures_df = materialise(get_day_signatures(spark, data_dir))
    last_day = last_day or signatures_df.agg(F.max("day")).first()[0] or date.today()
    start_day = last_day - timedelta(days=days)
    day_col = F.col("day")

    def record_merged_days(merged_days_df: DataFrame) -> None:
        append_batch(
            merged_days_df.coalesce(1), folder, MERGED_DAYS, f"merge-{uuid.uuid4()}"
        )

    baseline_df = asset_dimension(
        ASSETS_HISTORY.read_days(spark, data_dir, None, start_day)
    )
    table = KeyedTable.like(
        baseline_df, folder, DIM_ASSETS, ["asset_id"], SNAPSHOT_ORDER
    )
    if read_table_or_empty(signatures_df, folder, MERGED_DAYS).isEmpty():
        table.upsert(replace_table(baseline_df, folder, STARTING_DIMENSION))
        record_merged_days(signatures_df.filter(day_col <= start_day))

    changed_df = signatures_df.filter(day_col <= last_day).subtract(
        read_table_or_empty(signatures_df, folder, MERGED_DAYS)
    )
    if pending_days := sorted(changed_df.agg(F.collect_set(day_col)).first()[0]):
        # Read all pending days in one scan and stage them partitioned by day.
        snapshots_df = ASSETS_HISTORY.read_on(spark, data_dir, pending_days)
        latest_df = get_latest_snapshots(
            snapshots_df.withColumn("day", to_utc_date("last_updated")), "day"
        )
        staged_df = overwrite(latest_df, f"{table.path}_new_days", "day")
        for day in pending_days:
            table.upsert(
                staged_df.filter(day_col == day).drop("day"),
                fold=day == pending_days[-1],
            )
            record_merged_days(signatures_df.filter(day_col == day))
    return merge_outcomes(
        read_table_or_empty(baseline_df, folder, STARTING_DIMENSION), table.read()
    )
