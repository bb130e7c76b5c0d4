"""Asset dimension: attributes and purchase cost of each asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.functions.text import surrogate_key
from trovemark.operators.latest import get_latest_by_key
from trovemark.plans.marts.staging import stage_assets

DIM_ASSETS = "dim_assets"

# Asset attributes, in the order used to break ties between snapshots.
ATTRIBUTES = (
    "item_id",
    "buy_date",
    "buy_price",
    "buy_currency",
    "quantity",
    "category",
    "purchase_channel",
)
SNAPSHOT_ORDER = ("last_updated", *ATTRIBUTES)


def attributes_through(last_attribute: str | None) -> tuple[str, ...]:
    """Return the attributes up to and including ``last_attribute``, or all if it is None.

    Omitting later attributes does not affect tie-breaking on the returned ones.
    """
    return (
        ATTRIBUTES[: ATTRIBUTES.index(last_attribute) + 1]
        if last_attribute
        else ATTRIBUTES
    )


def get_latest_snapshots(assets_history: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest staged snapshot of each asset, with its surrogate key.

    Supports batch and streaming input. Any ``group_cols`` are added to the deduplication key.
    """
    order_cols = [name for name in SNAPSHOT_ORDER if name in assets_history.columns]
    latest_df = get_latest_by_key(
        stage_assets(assets_history), ["asset_id", *group_cols], order_cols
    )
    return latest_df.select(surrogate_key("asset_id").alias("asset_sk"), "*")


def asset_dimension(assets_history: DataFrame, through: str | None = None) -> DataFrame:
    """Build the dimension with one row per asset, including assets absent from later snapshots.

    Daily snapshots rarely change, so a hash aggregation deduplicates them first. Staging and
    full-row comparison then process only the distinct versions of each asset. Streaming input
    skips this step because a stream allows only one aggregation.

    Attributes after ``through`` are pruned from both the scan and the result.
    """
    version_cols = ["asset_id", *attributes_through(through)]
    snapshots_df = assets_history.select(*version_cols, "last_updated")
    if not snapshots_df.isStreaming:
        snapshots_df = snapshots_df.groupBy(version_cols).agg(
            F.max("last_updated").alias("last_updated")
        )
    return get_latest_snapshots(snapshots_df)


def item_categories(dimension_df: DataFrame) -> DataFrame:
    """Return the distinct item and category pairs, excluding null categories."""
    return (
        dimension_df.filter(F.col("category").isNotNull())
        .select("item_id", "category")
        .distinct()
    )
