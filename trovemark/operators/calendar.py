"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemark.functions.times import truncate_to_month

_MAX_DAYS_IN_MONTH = 31


def forward_fill(
    series: DataFrame, keys: Sequence[str], date_col: str, end_date: Column
) -> DataFrame:
    """Forward-fill each row daily until its key's next row, and the last row through ``end_date``.

    ``series`` must have at most one row per key and date, and none after ``end_date``.
    ``known_on`` holds the date of the source row.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        series.withColumns(
            {"known_on": F.col(date_col), "_until": F.date_sub(next_date, 1)}
        )
        .withColumn("_until", F.coalesce("_until", end_date))
        .withColumn(
            date_col,
            F.explode(F.sequence(F.unix_date(date_col), F.unix_date("_until"))),
        )
        .withColumn(date_col, F.date_from_unix_date(date_col))
        .drop("_until")
    )


def forward_fill_months(
    requested: DataFrame, series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return forward-filled daily values for each distinct key and ``month`` in ``requested``.

    ``series`` must have at most one row per key and ``day``. Each value, including null, applies
    until the next row, even across months. The ``by_day`` array starts on the first of the month.
    """
    changes = F.col("changes")
    change = F.struct(
        F.dayofmonth("day").alias("since"), F.col(value_col).alias("value")
    )
    observations = series.select(
        *keys, truncate_to_month("day").alias("month"), change.alias("change")
    )
    monthly_changes = (
        observations.unionByName(
            requested.select(*keys, "month").distinct(), allowMissingColumns=True
        )
        .repartition(*keys)
        .groupBy(*keys, "month")
        .agg(
            F.sort_array(F.collect_list("change")).alias("changes"),
            F.bool_or(F.col("change").isNull()).alias("wanted"),
        )
    )

    prior_months = (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_change = F.last(F.try_element_at(changes, F.lit(-1)), ignorenulls=True).over(
        prior_months
    )
    initial_state = F.struct(F.lit(1).alias("since"), prior_change.value.alias("value"))

    def repeat_until_next_change(current: Column, index: Column) -> Column:
        end = F.coalesce(F.get(changes, index + 1).since, F.lit(_MAX_DAYS_IN_MONTH + 1))
        return F.array_repeat(current.value, end - current.since)

    return (
        monthly_changes.withColumn("changes", F.concat(F.array(initial_state), changes))
        .filter("wanted")
        .select(
            *keys,
            "month",
            F.flatten(F.transform(changes, repeat_until_next_change)).alias("by_day"),
        )
    )
