"""Exact similarity joins for small edit distances, without pairwise comparison.

Two texts are within ``d`` edits if and only if they can be split into the same ``d + 1`` segments,
dropping at most one character at each split. The 128-bit hash of those segments is a *gap key*.
All texts that share a key are within the distance, so each key needs only its lowest-numbered
text, however many share it.

Both joins expect each ``text`` to have a unique ``number``, and use that id in place of the text.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.operators.joins import lookup
from trovemark.runtime import deal_out, materialise

_KEY_COLUMNS = ["key_high", "key_low"]
# Keep partitions small because each text explodes into hundreds of keys.
_TEXTS_PER_TASK = 1000


def _substring(start: Column, end: Column | None = None) -> Column:
    """Return ``text[start:end]``, using zero-based positions."""
    return (
        F.substr("text", start + 1)
        if end is None
        else F.substr("text", start + 1, end - start)
    )


def _gap_key(*segments: Column) -> dict[str, Column]:
    return {key_col: F.xxhash64(F.lit(key_col), *segments) for key_col in _KEY_COLUMNS}


def _split_positions() -> Column:
    return F.sequence(F.lit(0), F.length("text"))


def _one_gap_keys(texts: DataFrame, starts: Column) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    return (
        texts.withColumn("start", F.explode(starts))
        .withColumn("end", F.explode(F.array(start, start + 1)))
        .filter(end <= F.length("text"))
        .withColumns(_gap_key(F.left("text", start), _substring(end)))
    )


def _two_gap_keys(texts: DataFrame) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    inner_start = F.col("inner_start")
    inner_end = F.col("inner_end")
    return (
        texts.withColumn("start", F.explode("starts"))
        .withColumn("end", F.explode(F.array_union("ends", F.array(start, start + 2))))
        .withColumn("inner_start", F.explode(F.array(start, start + 1)))
        .withColumn("inner_end", F.explode(F.array(end, end - 1)))
        .filter((inner_start <= inner_end) & (end <= F.length("text")))
        .withColumns(
            _gap_key(
                F.left("text", start),
                _substring(inner_start, inner_end),
                _substring(end),
            )
        )
    )


def _join_substrings(
    substrings: DataFrame, table: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner-join ``substrings`` to ``table``, forcing a sort-merge join.

    Spark's size estimate ignores the rows added by an explode, so it would broadcast all of them.
    """
    return lookup(substrings, table.hint("merge"), keys, "inner")


def links_within_one_edit(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` of ``number`` ids that connect all texts at most one edit apart.

    Texts that share a key are linked to the one with the lowest ``number``, not pairwise.
    """
    keys = _one_gap_keys(
        deal_out(texts, "number", texts.count(), _TEXTS_PER_TASK), _split_positions()
    )
    representatives = (
        keys.groupBy(*_KEY_COLUMNS)
        .agg(F.min("number").alias("a"), F.max("number").alias("last"))
        .filter(F.col("a") != F.col("last"))
    )
    return _join_substrings(keys, representatives, _KEY_COLUMNS).select(
        "a", F.col("number").alias("b")
    )


def _with_branch_points(texts: DataFrame) -> DataFrame:
    """Add the positions where the first edit can start (``starts``) and the last can end (``ends``).

    Common prefixes and suffixes cost no edits, so an edit can only border an affix that is shared
    by known and unknown texts and has more than one continuation. A text has few such branch
    points regardless of its length, which keeps its key count from growing quadratically.
    """
    split_position = F.col("cut")

    def build_affix(is_prefix: bool, affix: Column, adjacent_char: Column) -> Column:
        return F.struct(
            F.lit(is_prefix).alias("is_prefix"),
            F.xxhash64(F.lit(is_prefix), affix).alias("affix"),
            F.xxhash64(adjacent_char).alias("beyond"),
        )

    prefix, suffix = F.col("head"), F.col("tail")
    affix_pair = F.array(
        build_affix(True, prefix, F.left(suffix, F.lit(1))),
        build_affix(False, suffix, F.right(prefix, F.lit(1))),
    )
    affixes = (
        texts.withColumn("cut", F.explode(_split_positions()))
        .withColumns(
            {"head": F.left("text", split_position), "tail": _substring(split_position)}
        )
        .select("number", "known", "cut", F.inline(affix_pair))
    )
    is_branch_point = (F.min("beyond") != F.max("beyond")) & (
        F.min("known") != F.max("known")
    )
    branching_affixes = (
        affixes.groupBy("affix").agg(is_branch_point.alias("is_fork")).filter("is_fork")
    )
    branch_points = (
        _join_substrings(affixes, branching_affixes, ["affix"])
        .groupBy("number")
        .agg(
            F.collect_list(F.when(F.col("is_prefix"), split_position)).alias("starts"),
            F.collect_list(F.when(~F.col("is_prefix"), split_position)).alias("ends"),
        )
    )
    return texts.select("number", "known", "text").join(branch_points, "number", "left")


def _keys_by_distance(texts: DataFrame) -> DataFrame:
    keys_by_gap_count = [
        texts.withColumns(_gap_key(F.col("text"))),
        _one_gap_keys(texts, F.col("starts")),
        _two_gap_keys(texts),
    ]
    keys_with_distance = [
        keys.select(
            "number", "known", *_KEY_COLUMNS, F.lit(gap_count).alias("distance")
        )
        for gap_count, keys in enumerate(keys_by_gap_count)
    ]
    return reduce(DataFrame.union, keys_with_distance)


def nearest_within_two_edits(texts: DataFrame) -> DataFrame:
    """Match each text that is not ``known`` to the nearest known text within two edits, if any.

    Returns ``number``, ``distance`` and ``nearest``, the lowest known ``number`` at that distance.
    """
    repartition = partial(
        deal_out, key="number", count=texts.count(), per_task=_TEXTS_PER_TASK
    )
    with_branch_points = materialise(
        repartition(_with_branch_points(repartition(texts)))
    )
    candidates = (
        _keys_by_distance(with_branch_points)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.min(F.when(F.col("known"), F.col("number"))).alias("nearest"),
            F.bool_and("known").alias("unwanted"),
        )
        .filter("nearest is not null and not unwanted")
    )
    return (
        _join_substrings(
            _keys_by_distance(with_branch_points.filter("not known")),
            candidates,
            _KEY_COLUMNS,
        )
        .groupBy("number")
        .agg(F.min(F.struct("distance", "nearest")).alias("best"))
        .select("number", "best.*")
    )
