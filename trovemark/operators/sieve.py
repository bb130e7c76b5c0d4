"""Bloom filter pruning of rows that cannot match a key, without shuffling them.

The filter is a table of 64-bit words in which each key sets a few bits of one word. Its size is
bounded, so it can be broadcast regardless of the number of keys. More keys only mean more false
positives for the exact comparison that must follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.runtime import materialise

_WORDS = 2**19
_BITS_PER_KEY = 4


def _word_and_bits(digest: Column) -> tuple[Column, Column]:
    positions = (
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(F.shiftright(digest, 6 * _BITS_PER_KEY), _WORDS), reduce(
        Column.bitwiseOR, bits
    )


def with_may_match(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` flagging rows that match ``keys``, with possible false positives.

    ``df`` must have all columns of ``keys``, with the same types. Matching is null-safe.
    """
    word_index, mask = _word_and_bits(F.xxhash64(*keys.columns))
    bloom_filter = materialise(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return joined.select(*df.columns, may_match.alias(name))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a row of ``keys`` and rows that definitely do not."""
    flagged = with_may_match(df, keys, "_passes")
    may_match = F.col("_passes")
    return flagged.filter(may_match).drop("_passes"), flagged.filter(~may_match).drop(
        "_passes"
    )


def split_possible_duplicates(
    existing: DataFrame, incoming: DataFrame, time: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into possible duplicates of ``incoming`` rows and all other rows.

    Incoming rows newer than every existing row cannot be duplicates and are left out of the filter.
    """
    return split_by_bloom_filter(
        existing, incoming.filter(F.col(time) <= existing.select(F.max(time)).scalar())
    )
