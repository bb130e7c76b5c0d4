"""Compact the append-only history tables into daily partitions, dropping redelivered duplicates."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.times import to_utc_date
from trovemark.operators.joins import broadcast_if_small
from trovemark.operators.sieve import split_possible_duplicates, with_may_match
from trovemark.runtime import (
    default_settings,
    materialise,
    output_folder,
    run_concurrently,
    compute_task_count,
)
from trovemark.sources import folders
from trovemark.sources.sinks import (
    SUCCESS_MARKER,
    ZSTD_COMPRESSION_CONF,
    overwrite,
    read_table_or_empty,
    uncompacted_path,
    write_partitions,
)
from trovemark.sources.tables import (
    BATCH_COLUMN,
    HISTORIES,
    HISTORY_DAY_COLUMN,
    History,
    create_empty_df,
    table_path,
)

# Directory within a store that holds a recovery copy of the partitions being overwritten.
_STAGING_DIR = "_compacting"

_COMPACTED_BATCH = "compacted"
_ROWS_PER_TASK = 500_000
_DIGESTS_PER_TASK = 1_000_000

# A file's rows for one day form a clustered range if they meet these minimums for row count,
# share of the file and distinct ratio.
_CLUSTERED_MIN_ROWS = 10_000
_CLUSTERED_MIN_SHARE = 0.1
_CLUSTERED_MIN_DISTINCT_RATIO = 0.75

# Each task covers few days, so use one concurrent writer per day to avoid a sort.
_WRITE_SETTINGS = ZSTD_COMPRESSION_CONF | {
    "spark.sql.maxConcurrentOutputFileWriters": "64"
}

# Compacted files below this size are merged with new rows, so that small files do not accumulate.
_SMALL_FILE_BYTES = 2**20


def _with_partition_columns(rows: DataFrame, history: History) -> DataFrame:
    return rows.withColumns(
        {
            HISTORY_DAY_COLUMN: to_utc_date(history.time),
            BATCH_COLUMN: F.lit(_COMPACTED_BATCH),
        }
    )


def _distinct_by_time(rows: DataFrame, history: History) -> DataFrame:
    """Return the distinct rows, range-partitioned by time into tasks of bounded size.

    A single shuffle co-locates both duplicates and rows of the same day. Each day stays in one
    partition, and so gets one file, unless any day is too large for a task.
    """
    dated = rows.withColumn(HISTORY_DAY_COLUMN, to_utc_date(history.time))
    daily_counts = dated.groupBy(HISTORY_DAY_COLUMN).count()
    total_rows, max_daily_rows = (
        daily_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    intraday_cols = (
        [history.time, history.columns[0]] if max_daily_rows > _ROWS_PER_TASK else []
    )
    num_partitions = compute_task_count(rows.sparkSession, total_rows, _ROWS_PER_TASK)
    return (
        dated.repartitionByRange(num_partitions, HISTORY_DAY_COLUMN, *intraday_cols)
        .distinct()
        .drop(HISTORY_DAY_COLUMN)
    )


def _find_clustered_ranges(hashed: DataFrame) -> DataFrame:
    """Return the row count of each range (``_stretch``) fit to be written without repartitioning."""
    row_count = F.col("rows")
    return (
        hashed.groupBy("_file", "_stretch")
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct("_digest").alias("different"),
        )
        .withColumn(
            "share", row_count / F.sum(row_count).over(Window.partitionBy("_file"))
        )
        .filter(
            (row_count >= _CLUSTERED_MIN_ROWS)
            & (F.col("share") >= _CLUSTERED_MIN_SHARE)
        )
        .filter(F.col("different") >= _CLUSTERED_MIN_DISTINCT_RATIO * row_count)
        .select("_stretch", "rows")
    )


def _deduplicate(rows: DataFrame, history: History) -> DataFrame:
    """Deduplicate the ``rows`` of a file scan, keeping few days in each task.

    Appended files mostly hold one day each and few duplicates. Their rows skip the full shuffle if
    shuffling just the hashes proves them unique. All other rows are compared on every column.
    """
    total_rows = rows.count()
    if total_rows < _CLUSTERED_MIN_ROWS:
        return _distinct_by_time(rows, history)

    file_hash = F.xxhash64("_metadata.file_path")
    hashed = rows.select(
        *history.columns,
        file_hash.alias("_file"),
        F.xxhash64(file_hash, to_utc_date(history.time)).alias("_stretch"),
        F.xxhash64(*history.columns).alias("_digest"),
    )
    clustered_ranges = materialise(_find_clustered_ranges(hashed))
    num_ranges, clustered_rows = (
        clustered_ranges.agg(F.count("*"), F.sum("rows")).fillna(0).first()
    )
    if 2 * clustered_rows < total_rows:
        return _distinct_by_time(rows, history)

    num_partitions = compute_task_count(
        rows.sparkSession, total_rows, _DIGESTS_PER_TASK
    )
    digest_counts = (
        hashed.select("_digest")
        .repartition(num_partitions, "_digest")
        .groupBy("_digest")
        .count()
    )
    hashed = with_may_match(
        hashed, digest_counts.filter("count > 1").select("_digest"), "_repeated"
    )
    hashed = hashed.join(
        broadcast_if_small(clustered_ranges, num_ranges), "_stretch", "left"
    )
    can_skip_shuffle = F.col("rows").isNotNull() & ~F.col("_repeated")
    deduplicated = _distinct_by_time(
        hashed.filter(~can_skip_shuffle).select(history.columns), history
    )
    return hashed.filter(can_skip_shuffle).select(history.columns).union(deduplicated)


def compact(rows: DataFrame, history: History, folder: str) -> DataFrame:
    """Write a scan's distinct rows partitioned by day; return daily counts before and after."""
    compacted = _with_partition_columns(_deduplicate(rows, history), history)
    write_partitions(compacted, folder, history.name, HISTORY_DAY_COLUMN, BATCH_COLUMN)
    before = rows.select(
        to_utc_date(history.time).alias(HISTORY_DAY_COLUMN),
        F.lit(False).alias("written"),
    )
    after = (
        read_table_or_empty(compacted, folder, history.name)
        .select(HISTORY_DAY_COLUMN, F.lit(True))
        .dropna()
    )
    return (
        before.union(after)
        .groupBy(F.lit(history.name).alias("table_name"), HISTORY_DAY_COLUMN)
        .agg(
            F.count_if(~F.col("written")).alias("rows_before"),
            F.count_if("written").alias("rows_after"),
        )
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    )


def _merged(rows: DataFrame, new_rows: DataFrame, history: History) -> DataFrame:
    """Deduplicate the ``rows`` of the affected days, which already include ``new_rows``.

    Compacted rows are already distinct. Those in large files are shuffled only if a new row may
    duplicate them, so a few late events do not cause entire days to be shuffled.
    """
    is_compacted = F.col("_metadata.file_path").rlike(
        f"/{BATCH_COLUMN}={_COMPACTED_BATCH}/[^/]*$"
    )
    is_large_compacted = is_compacted & (
        F.col("_metadata.file_size") >= _SMALL_FILE_BYTES
    )
    possible_duplicates, unique_rows = split_possible_duplicates(
        rows.filter(is_large_compacted), new_rows, history.time
    )
    to_deduplicate = materialise(possible_duplicates).union(
        rows.filter(~is_large_compacted)
    )
    return unique_rows.union(_distinct_by_time(to_deduplicate, history))


def _compact_batches(spark: SparkSession, store: str, history: History) -> None:
    staging_dir = f"{store}/{_STAGING_DIR}"
    batches_path = uncompacted_path(store, history)
    staged_path = table_path(staging_dir, history.name)

    def commit_staged_partitions() -> None:
        rows = history.read(spark, staging_dir)
        write_partitions(
            _with_partition_columns(rows, history),
            store,
            history.name,
            HISTORY_DAY_COLUMN,
            BATCH_COLUMN,
        )
        overwrite(create_empty_df(spark, history.schema), staged_path)

    if folders.exists(spark, f"{staged_path}/{SUCCESS_MARKER}"):
        commit_staged_partitions()
    if batch_files := folders.list_wildcard_matches(spark, batches_path, "*/*"):
        new_rows = (
            spark.read.schema(history.schema)
            .parquet(batches_path)
            .select(history.columns)
        )
        affected_days = new_rows.agg(F.collect_set(to_utc_date(history.time))).first()[
            0
        ]
        overwrite(
            _merged(history.read_on(spark, store, affected_days), new_rows, history),
            staged_path,
        )
        commit_staged_partitions()
        if folders.list_wildcard_matches(spark, batches_path, "*/*") == batch_files:
            overwrite(
                _with_partition_columns(
                    create_empty_df(spark, history.schema), history
                ),
                batches_path,
                BATCH_COLUMN,
            )


def compact_in_place(spark: SparkSession, store: str) -> None:
    """Merge the batches appended to the history tables in ``store`` into their daily partitions.

    Only days with new rows are rewritten. They are staged first and the batches are deleted last,
    so the next run completes an interrupted one. Run between loads, not while a consumer is active.
    """
    with default_settings(spark, _WRITE_SETTINGS):
        run_concurrently(
            spark,
            *(
                partial(_compact_batches, spark, store, history)
                for history in HISTORIES
            ),
        )


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write compacted copies of the three history tables and report the rows removed per day.

    Only exact duplicates are dropped, so marts built from the copies are unchanged.
    With ``first_day`` or ``last_day``, only the days in that range are read and overwritten.
    Consumers can append to the copies.
    """
    folder = output_folder(spark, data_dir, output_dir)
    if folders.exists(spark, f"{folder}/{_STAGING_DIR}"):
        raise ValueError(
            f"the days in {folder} hold appended rows, which copies would replace"
        )
    jobs = [
        partial(
            compact,
            history.read_days(spark, data_dir, first_day, last_day),
            history,
            folder,
        )
        for history in HISTORIES
    ]
    with default_settings(spark, _WRITE_SETTINGS):
        return reduce(DataFrame.union, run_concurrently(spark, *jobs))
