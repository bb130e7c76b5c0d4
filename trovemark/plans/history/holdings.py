"""Asset holdings as date intervals, a much more compact representation than the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trovemark.functions.times import to_utc_date, truncate_to_month
from trovemark.operators.joins import join_calendar
from trovemark.operators.spells import pack_steps, find_top_ranked_intervals
from trovemark.plans.marts.dimension import attributes_through
from trovemark.plans.marts.staging import stage_assets
from trovemark.runtime import materialise


def snapshot_days(assets_history: DataFrame) -> DataFrame:
    """Return each snapshot ``day`` with the adjacent ones as ``day_before`` and ``day_after``.

    ``main_run`` is the day's most frequent snapshot timestamp. The result is materialised.
    """
    day_window = Window.orderBy("day")
    return materialise(
        assets_history.groupBy("last_updated")
        .count()
        .groupBy(to_utc_date("last_updated").alias("day"))
        .agg(F.max(F.struct("count", "last_updated")).last_updated.alias("main_run"))
        .withColumn("day_before", F.lag("day").over(day_window))
        .withColumn("day_after", F.lead("day").over(day_window))
    )


def holding_intervals(assets_history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each asset's item, quantity and price from ``first_day`` to ``last_day`` of a ``month``.

    The asset has a snapshot on every day of an interval. Each day's latest snapshot is used, with
    ties broken as in the dimension. Timestamps become offsets from the day's main run, which
    preserves their order within the day while letting snapshots from different days collapse into
    one row. ``calendar`` is the result of ``snapshot_days`` for the same history.
    """
    attribute_cols = attributes_through("quantity")
    dated = assets_history.withColumn("day", to_utc_date("last_updated"))
    recency = (F.col("last_updated") - F.col("main_run")).alias("recency")
    month_cols = {"month": truncate_to_month("day"), "step": F.dayofmonth("day") - 1}
    packed = pack_steps(
        join_calendar(dated, calendar.withColumns(month_cols), "day"),
        ["asset_id", "month", recency, *attribute_cols],
        F.col("step"),
    )
    intervals = find_top_ranked_intervals(
        stage_assets(packed), ["asset_id", "month"], ["recency", *attribute_cols]
    )
    return intervals.select(
        "asset_id",
        "month",
        F.date_add("month", "first").alias("first_day"),
        F.date_add("month", "last").alias("last_day"),
        "item_id",
        "quantity",
        "buy_price",
    )
