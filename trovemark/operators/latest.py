"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the single row with the greatest ``order_by`` values for each key.

    The remaining columns break ties from left to right with nulls lowest, so the result is
    deterministic regardless of duplicates or arrival order. Partial aggregation leaves one row per
    key in each task before the shuffle, even for hot keys. On a stream, use update output mode.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by}),
    ]
    # This aggregation is sort-based, and a leading hash short-circuits most key comparisons.
    grouped = df.groupBy(F.hash(*keys).alias("_hash"), *keys)
    latest = grouped.agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return latest.select(*keys, "_winner.*").select(*df.columns)
