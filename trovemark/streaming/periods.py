"""Streaming state looked up by period (a short tumbling window).

A duplicate has the same event time as the original row, however late it arrives. Each micro-batch
therefore only needs the stored rows for its own periods: partition pruning excludes other days,
and data skipping excludes files from other periods.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.functions.times import (
    EPOCH,
    to_utc_date,
    tumbling_window_start,
    seconds_between,
    time_literal,
)
from trovemark.operators.joins import filter_by_keys
from trovemark.sources.keyed_table import KeyedTable
from trovemark.sources.sinks import read_table_or_empty, replace_table
from trovemark.sources.tables import BATCH_COLUMN
from trovemark.streaming.days import DAY_COLUMN, DailyTable
from trovemark.streaming.runner import TriggerConfig, run_stream, checkpoint_path

# Stored as epoch seconds because Parquet predicate pushdown does not support timestamp_ntz.
_PERIOD_COLUMN = "period_second"


def with_period_columns(
    stream_df: DataFrame, time_column: str, period: timedelta
) -> DataFrame:
    """Add the period, day and batch columns used to partition and query a ``DailyTable``."""
    period_start_seconds = seconds_between(
        time_literal(EPOCH), tumbling_window_start(time_column, period)
    ).cast("bigint")
    return stream_df.withColumns(
        {
            _PERIOD_COLUMN: period_start_seconds,
            DAY_COLUMN: to_utc_date(time_column),
            BATCH_COLUMN: F.lit(0),
        }
    )


def read_matching_periods(df: DataFrame, table: DailyTable) -> DataFrame:
    """Read the rows of ``table`` whose period appears in ``df``."""
    day = F.col(DAY_COLUMN).cast("string")
    days, min_period, max_period = df.agg(
        F.collect_set(day), F.min(_PERIOD_COLUMN), F.max(_PERIOD_COLUMN)
    ).first()
    return filter_by_keys(
        table.read(days).filter(F.col(_PERIOD_COLUMN).between(min_period, max_period)),
        df.select(_PERIOD_COLUMN),
    )


@dataclass(frozen=True)
class PeriodReport:
    """A report table derived from totals per ``key`` and ``period`` of the ``time`` column.

    ``summarise`` aggregates the input to one row per ``key`` and ``period_start``, and ``report``
    builds the output table from all totals. The period must divide a day evenly.
    """

    name: str
    key: str
    time: str
    period: timedelta
    summarise: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]

    def keep_current(
        self, stream_df: DataFrame, folder: str, pace: TriggerConfig
    ) -> DataFrame:
        """Recompute the periods affected by each micro-batch, however late, and return the report."""

        def compute_totals(df: DataFrame) -> DataFrame:
            return self.summarise(df.select(stream_df.columns))

        windowed_df = with_period_columns(stream_df, self.time, self.period)
        arrivals_table = DailyTable.like(windowed_df, folder, f"{self.name}_arrivals")
        keys = [self.key, "period_start"]
        empty_totals = compute_totals(arrivals_table.read([]))
        totals_table = KeyedTable.like(
            empty_totals, folder, f"{self.name}_totals", keys
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            affected_df = arrivals_table.read(arrivals_table.append(batch_df, batch_id))
            if batch_id > 0:
                affected_df = read_matching_periods(
                    affected_df.filter(F.col(BATCH_COLUMN) == batch_id), arrivals_table
                )
            totals_table.upsert(compute_totals(affected_df))
            replace_table(self.report(totals_table.read()), folder, self.name)

        run_stream(windowed_df, process_batch, checkpoint_path(folder, self.name), pace)
        return read_table_or_empty(self.report(empty_totals), folder, self.name)
