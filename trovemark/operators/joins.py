"""Skew-tolerant many-to-one and many-to-few joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trovemark.runtime import materialise

_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``table`` if its guaranteed maximum row count is small."""
    return F.broadcast(table) if max_rows <= _BROADCAST_ROWS else table


def count_and_broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise and count a narrow ``table`` of unknown size; add a broadcast hint if small."""
    materialised = materialise(table)
    return broadcast_if_small(materialised, materialised.count())


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``.

    A small key set is broadcast to avoid shuffling ``rows``. Date keys are also applied as
    filters to enable data skipping in the scan.
    """
    keys = materialise(keys.distinct())
    date_cols = [name for name, dtype in keys.dtypes if dtype == "date"]
    key_count, *date_sets = keys.agg(
        F.count("*"), *map(F.collect_set, date_cols)
    ).first()
    for name, dates in zip(date_cols, date_sets):
        rows = rows.filter(F.col(name).isin(dates))
    return rows.join(
        broadcast_if_small(keys, key_count), keys.columns, "left_semi"
    ).select(rows.columns)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``, adding the non-key columns of ``table``.

    No broadcast is forced: adaptive query execution (AQE) broadcasts ``table`` if it is small, and
    otherwise splits skewed partitions across tasks. AQE can only split a join whose sides both
    come directly from a shuffle, which is not true of a table just aggregated by the same keys.
    Adding the hash of the keys to the join condition gives each side its own shuffle.
    """
    right_keys = [f"_lookup_{key}" for key in keys]
    key_conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in zip(keys, right_keys)
    ]
    renamed = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*right_keys)
    return rows.join(renamed, [hash_condition, *key_conditions], how).drop(*right_keys)


def join_calendar(
    rows: DataFrame, calendar: DataFrame, date_col: str, how: str = "left"
) -> DataFrame:
    """Join a narrow ``calendar`` table with one row per date, broadcasting it if it is small."""
    return rows.join(count_and_broadcast_if_small(calendar), date_col, how)


def as_of(
    requested: DataFrame, series: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the latest ``series`` row on or before each distinct key and date in ``requested``.

    ``series`` must have at most one row per key and date. Both sides are combined at that grain,
    so each window partition is bounded by the number of dates, however many rows request the key.
    ``known_on`` is the date of the matched row; it and the values are null if there is no match.
    """
    value_cols = [name for name in series.columns if name not in {*keys, date_col}]
    payload = F.struct(F.col(date_col).alias("known_on"), *value_cols)
    lookup_keys = (
        requested.select(*keys, date_col).distinct().withColumn("_wanted", F.lit(True))
    )
    observations = series.select(*keys, date_col, payload.alias("_known"))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, F.col("_wanted").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup_keys.unionByName(observations, allowMissingColumns=True)
        .withColumn("_known", F.last("_known", ignorenulls=True).over(running_window))
        .filter("_wanted")
        .select(*keys, date_col, "_known.*")
    )
