"""Intervals of consecutive steps, such as days, over which a key's values are unchanged.

A snapshot nearly always repeats the previous one, so each task first collapses identical rows into
one, with a bitmask of the steps at which they occur. Ties are then resolved on the bitmasks, and
downstream stages process one row per interval instead of one per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Steps covered by one bitmask. Longer series are split into blocks that are part of the key.
STEPS_PER_MASK = 32

_NUM_SALTS = 1024


def pack_steps(
    df: DataFrame, columns: Sequence[Column | str], step: Column
) -> DataFrame:
    """Group by ``columns`` and pack each group's ``step`` values into a ``steps`` bitmask."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), step.cast("int"))
    return df.groupBy(*columns).agg(F.bit_or(bit).alias("steps"))


def _clear_bits(bits: Column, mask: Column) -> Column:
    return bits.bitwiseAND(F.bitwise_not(mask))


def _clear_outranked_steps(
    packed: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Clear each row's steps that are also set in a higher-ranked row with the same key."""
    higher_ranked = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = _clear_bits(
        F.col("steps"), F.coalesce(F.bit_or("steps").over(higher_ranked), F.lit(0))
    )
    return packed.withColumn("steps", remaining).filter("steps != 0")


def find_top_ranked_intervals(
    packed: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the step intervals, ``first`` to ``last``, in which a row ranks highest for its key.

    Rows are ranked by ``order`` with nulls lowest. A salted first pass keeps at most one row per
    key, salt and step, so that a skewed key cannot overload a task in the final ranking.
    """
    salted = packed.withColumn("_heat", F.pmod(F.hash(*order, "steps"), _NUM_SALTS))
    top_ranked = _clear_outranked_steps(
        _clear_outranked_steps(salted, [*keys, "_heat"], order), keys, order
    )

    steps, first = F.col("steps"), F.col("first")
    start_bits = _clear_bits(steps, F.shiftleft(steps, 1))
    shifted = F.call_function("shiftright", steps, first)
    # Count the trailing ones: adding one clears exactly those bits.
    length = F.bit_count(_clear_bits(shifted, shifted + 1))
    return (
        top_ranked.withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.lit(STEPS_PER_MASK - 1)))
        )
        .filter(F.getbit(start_bits, first) == 1)
        .withColumn("last", first + length - 1)
        .drop("_heat", "steps")
    )
