"""Idempotent Parquet writes that can be retried without losing or duplicating rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from trovemark.runtime import default_settings
from trovemark.sources import folders
from trovemark.sources.tables import (
    BATCH_COLUMN,
    HISTORY_DAY_COLUMN,
    History,
    create_empty_df,
    table_path,
)

SUCCESS_MARKER = "_SUCCESS"
SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# History tables are mostly IDs and names, which zstd compresses twice as well as the default codec.
ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_LOG = logging.getLogger(__name__)


def overwrite(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table or partition at ``path`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite an entire table and read it back."""
    return overwrite(rows, table_path(folder, name))


def append_batch(
    rows: DataFrame, folder: str, name: str, batch: str, *partition_by: str
) -> DataFrame:
    """Append rows to a table as a named batch and read that batch back.

    Each batch has its own partition, so a retry overwrites the previous attempt.
    """
    return overwrite(
        rows, f"{table_path(folder, name)}/{BATCH_COLUMN}={batch}", *partition_by
    )


def uncompacted_path(folder: str, history: History) -> str:
    """Return the partition path for batches appended since the history table's last compaction."""
    return f"{table_path(folder, history.name)}/{HISTORY_DAY_COLUMN}=__HIVE_DEFAULT_PARTITION__"


def append_history(
    rows: DataFrame, folder: str, history: History, batch: str
) -> DataFrame:
    """Append a named batch to a history table, compacted or not, and read that batch back."""
    return overwrite(
        rows, f"{uncompacted_path(folder, history)}/{BATCH_COLUMN}={batch}"
    )


def write_report(
    report: DataFrame, folder: str, name: str, batch: str | None = None
) -> DataFrame:
    """Write a small, fixed-size report as a full table or a single batch, and log its rows."""
    if batch is None:
        written_df = replace_table(report, folder, name)
    else:
        written_df = append_batch(report, folder, name, batch)
    if _LOG.isEnabledFor(logging.INFO):
        for row in written_df.collect():
            _LOG.info(
                "%s: %s", name, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            )
    return written_df


def list_completed_batches(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the table's fully written batches, identified by their ``_SUCCESS`` marker."""
    return folders.list_partition_values(
        spark, table_path(folder, name), BATCH_COLUMN, SUCCESS_MARKER
    )


def write_partitions(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Each task writes one file per partition it has rows for. File creation has a fixed overhead,
    so small inputs are not coalesced into a single task.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with default_settings(rows.sparkSession, SMALL_PARTITIONS_CONF):
        writer.partitionBy(*partition_by).parquet(table_path(folder, name))


def rebalance_and_write_partitions(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> None:
    """Rebalance ``rows`` by the partition columns, then overwrite the matching partitions.

    A small partition is written as one file, while a large one is split across tasks.
    """
    write_partitions(rows.hint("rebalance", *partition_by), folder, name, *partition_by)


def read_table_or_empty(template: DataFrame, folder: str, name: str) -> DataFrame:
    """Read a table with the schema of ``template``, or return an empty DataFrame if it is missing."""
    spark = template.sparkSession
    path = table_path(folder, name)
    if not folders.exists(spark, path):
        return create_empty_df(spark, template.schema)
    return spark.read.schema(template.schema).parquet(path).select(*template.columns)
