"""Skew-tolerant lag, lead and running aggregates per key.

A plain window sends all rows of a key to one task, so it is used only when keys are known to be
small. Otherwise the table is range-partitioned into sorted blocks of similar size. Each block is
processed independently, and the few keys that span blocks are corrected using per-block aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import materialise, max_shuffle_partitions

# Maximum rows per key for which a plain window is used.
_WINDOW_ROWS = 10_000
# monotonically_increasing_id() stores the partition (block) id above this many low bits.
_BLOCK_SHIFT = 33
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class BlockWindowFunction(NamedTuple):
    """A window function that can be computed block by block.

    ``over`` applies it to the rows within a block, and again to the ``total`` of each block.
    ``merge`` combines those two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    total: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(value: Column) -> BlockWindowFunction:
    """Get ``value`` from the previous row. It must be non-null; wrap it in a struct if needed."""
    return BlockWindowFunction(
        value, lambda v, w: F.lag(v).over(w), lambda v: F.max_by(v, "_no"), F.coalesce
    )


def lead(value: Column) -> BlockWindowFunction:
    """Get ``value`` from the next row. It must be non-null; wrap it in a struct if needed."""
    return BlockWindowFunction(
        value, lambda v, w: F.lead(v).over(w), lambda v: F.min_by(v, "_no"), F.coalesce
    )


def max_before(value: Column) -> BlockWindowFunction:
    """Compute the maximum ``value`` over all preceding rows, or null if there are none."""
    return BlockWindowFunction(
        value,
        lambda v, w: F.max(v).over(w.rowsBetween(*_PRECEDING_FRAME)),
        F.max,
        F.greatest,
    )


def sum_before(value: Column) -> BlockWindowFunction:
    """Compute the sum of ``value`` over all preceding rows, or null if there are none."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return BlockWindowFunction(
        value,
        lambda v, w: F.sum(v).over(w.rowsBetween(*_PRECEDING_FRAME)),
        F.sum,
        null_safe_add,
    )


def with_ordered_id(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a non-consecutive id that increases with ``order``, materialised to keep it stable."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialise(sorted_df.withColumn(name, F.monotonically_increasing_id()))


def count_distinct_values(df: DataFrame, column: str) -> int:
    """Count a column's distinct values, which bounds the rows per key if it is unique per key."""
    return df.select(column).distinct().count()


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Mapping[str, BlockWindowFunction],
    most_per_key: int | None = None,
) -> DataFrame:
    """Add window ``columns`` per key, sorted by ``order``, which must have no ties within a key."""
    if most_per_key is not None and most_per_key <= _WINDOW_ROWS:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {n: func.over(func.value, key_window) for n, func in columns.items()}
        )

    blocks = with_ordered_id(df, [*keys, *order], "_no")
    blocks = blocks.withColumn("_block", F.shiftright("_no", _BLOCK_SHIFT))
    within_block = Window.partitionBy("_block", *keys).orderBy("_no")
    across_blocks = Window.partitionBy(*keys).orderBy("_block")

    total_cols = []
    carry_cols = {}
    local_cols = {}
    merged_cols = []
    for name, func in columns.items():
        total_cols.append(func.total(func.value).alias(name))
        carry_cols[f"_beyond_{name}"] = func.over(F.col(name), across_blocks)
        local_cols[name] = func.over(func.value, within_block)
        merged_cols.append(
            func.merge(F.col(name), F.col(f"_beyond_{name}")).alias(name)
        )

    block_totals = blocks.groupBy("_block", *keys).agg(*total_cols)
    carry_over = (
        block_totals.withColumns(carry_cols)
        .drop(*columns)
        .dropna("all", subset=list(carry_cols))
    )
    # Only a block's first and last key can span multiple blocks.
    carry_over = broadcast_if_small(
        carry_over, 2 * max_shuffle_partitions(df.sparkSession)
    )
    joined = lookup(
        blocks.withColumns(local_cols), carry_over, ["_block", *keys], nulls_match=True
    )
    return joined.select(*df.columns, *merged_cols)
