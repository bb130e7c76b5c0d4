"""Change detection between snapshots, and reconciliation of the inventory with the dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.operators.joins import join_calendar
from trovemark.plans.history.holdings import holding_intervals, snapshot_days
from trovemark.plans.marts.dimension import asset_dimension
from trovemark.plans.producer.inventory import with_defaults
from trovemark.sources.tables import ASSETS_HISTORY, INVENTORY


def _change_struct(
    day_col: str, change_type: Column, old: Column, new: Column
) -> Column:
    return F.struct(
        F.col(day_col).alias("snapshot_day"),
        change_type.alias("change_type"),
        old.alias("old_quantity"),
        new.alias("new_quantity"),
    )


def daily_changes(assets_history: DataFrame) -> DataFrame:
    """Detect assets added, removed, returned or resized since the previous snapshot day.

    Values are constant within a holding interval. Arrivals and quantity changes are detected at
    its start and removals at its end, so no rows need to be generated for days an asset is absent.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("first_day")
    calendar = snapshot_days(assets_history)
    intervals = holding_intervals(assets_history, calendar).withColumns(
        {
            "seen_before": F.lag("last_day").over(asset_window),
            "seen_after": F.lead("first_day").over(asset_window),
            "quantity_before": F.lag("quantity").over(asset_window),
        }
    )
    for boundary, adjacent in (("first_day", "day_before"), ("last_day", "day_after")):
        intervals = join_calendar(
            intervals, calendar.select(F.col("day").alias(boundary), adjacent), boundary
        )

    quantity = F.col("quantity")
    prev_quantity = F.col("quantity_before")
    is_contiguous = F.col("seen_before") == F.col("day_before")
    start_change = (
        F.when(F.col("day_before").isNull(), None)
        .when(F.col("seen_before").isNull(), "added")
        .when(~is_contiguous, "returned")
        .when(~quantity.eqNullSafe(prev_quantity), "resized")
    )
    end_change = F.when(~F.col("seen_after").eqNullSafe(F.col("day_after")), "removed")
    changes = F.array(
        _change_struct(
            "first_day", start_change, F.when(is_contiguous, prev_quantity), quantity
        ),
        _change_struct("day_after", end_change, quantity, F.lit(None).cast("bigint")),
    )
    return (
        intervals.select("asset_id", "item_id", F.inline(changes))
        .filter(F.col("change_type").isNotNull())
        .select(
            "snapshot_day",
            "asset_id",
            "item_id",
            "change_type",
            "old_quantity",
            "new_quantity",
        )
    )


def reconcile(inventory: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the assets that differ between the dimension and what the inventory would publish now."""
    compare_cols = ["item_id", "buy_price", "quantity"]
    source, dim = F.col("source"), F.col("dim")
    source_df = with_defaults(inventory).select(
        "asset_id", F.struct(*compare_cols).alias("source")
    )
    dim_df = dimension.select("asset_id", F.struct(*compare_cols).alias("dim"))
    status = F.when(dim.isNull(), "not_loaded").when(source.isNull(), "removed")
    return (
        source_df.join(dim_df, "asset_id", "full")
        .filter(~source.eqNullSafe(dim))
        .select(
            "asset_id",
            status.otherwise("differs").alias("status"),
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for name in compare_cols
                for side in ("source", "dim")
            ),
        )
    )


def inventory_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from the full daily snapshots."""
    return daily_changes(ASSETS_HISTORY.read(spark, data_dir))


def inventory_dim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assets never loaded, removed but still valued, or loaded with different values."""
    dimension = asset_dimension(
        ASSETS_HISTORY.read(spark, data_dir), through="quantity"
    )
    return reconcile(INVENTORY.read(spark, data_dir), dimension)
