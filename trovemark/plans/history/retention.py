"""Archive expired rows from the history tables, except those that the marts still depend on."""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.times import to_utc_date
from trovemark.operators.joins import filter_by_keys, lookup
from trovemark.operators.sieve import split_by_bloom_filter
from trovemark.plans.marts.latest import CURRENCY_PAIR
from trovemark.runtime import (
    default_settings,
    materialise,
    output_folder,
    run_concurrently,
)
from trovemark.sources.sinks import (
    ZSTD_COMPRESSION_CONF,
    append_batch,
    read_table_or_empty,
    replace_table,
)
from trovemark.sources.tables import (
    ASSETS_HISTORY,
    EXCHANGE_RATES,
    HISTORY_DAY_COLUMN,
    PRICES_HISTORY,
    History,
)

_KEYS = {
    ASSETS_HISTORY: ["asset_id"],
    PRICES_HISTORY: ["item_id"],
    EXCHANGE_RATES: list(CURRENCY_PAIR),
}


def retire(
    rows: DataFrame, history: History, cutoff: date, folder: str, archive: str
) -> DataFrame:
    """Archive the rows before ``cutoff``, except each key's latest, and return daily row counts.

    Archived rows record their source file. This distinguishes a duplicate row, which must also be
    archived, from one that an earlier run or attempt has already archived.

    Of the expired rows, only those that may be their key's latest are shuffled for an exact check.
    """
    keys = _KEYS[history]
    is_recent = to_utc_date(history.time) >= cutoff
    latest_times = rows.groupBy(*keys).agg(F.max(history.time).alias(history.time))
    stale_keys = materialise(latest_times.filter(~is_recent))
    candidates, superseded = split_by_bloom_filter(rows.filter(~is_recent), stale_keys)
    join_candidates = partial(
        lookup, candidates, stale_keys, [*keys, history.time], nulls_match=True
    )
    to_retain = (
        rows.filter(is_recent)
        .union(join_candidates("left_semi"))
        .select(history.columns)
    )
    retained = replace_table(to_retain, folder, history.name)

    def read_archived() -> DataFrame:
        return filter_by_keys(
            read_table_or_empty(rows, archive, history.name), rows.select("origin")
        )

    to_archive = superseded.union(join_candidates("left_anti"))
    already_archived = read_archived()
    if not already_archived.isEmpty():
        to_archive = to_archive.exceptAll(already_archived)
    append_batch(to_archive, archive, history.name, f"pass-{uuid.uuid4()}")

    tables = {
        "rows_before": rows,
        "rows_kept": retained,
        "rows_archived": read_archived(),
    }
    day = to_utc_date(history.time).alias(HISTORY_DAY_COLUMN)
    labelled = (
        table.select(day, F.lit(name).alias("place")) for name, table in tables.items()
    )
    return (
        reduce(DataFrame.union, labelled)
        .groupBy(F.lit(history.name).alias("table_name"), HISTORY_DAY_COLUMN)
        .agg(*(F.count_if(F.col("place") == name).alias(name) for name in tables))
    )


def history_retention_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    keep_days: int = 30,
) -> DataFrame:
    """Write the history tables without the expired rows that no mart needs, and archive those.

    A row is expired if it is more than ``keep_days`` older than the latest day in any history table.
    """
    folder = output_folder(spark, data_dir, output_dir)
    archive = output_folder(spark, data_dir, archive_dir or f"{folder}/archive")
    archive = output_folder(spark, folder, archive)
    last_days = run_concurrently(
        spark, *(partial(history.last_day, spark, data_dir) for history in _KEYS)
    )
    cutoff = max(filter(None, last_days), default=date.today()) - timedelta(
        days=keep_days
    )
    jobs = [
        partial(
            retire,
            history.read_with_origin(spark, data_dir),
            history,
            cutoff,
            folder,
            archive,
        )
        for history in _KEYS
    ]
    with default_settings(spark, ZSTD_COMPRESSION_CONF):
        return reduce(DataFrame.union, run_concurrently(spark, *jobs))
