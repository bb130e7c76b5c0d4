"""Helpers for running Structured Streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trovemark.runtime import default_settings
from trovemark.sources.tables import Table

# State grows with the number of keys, so use RocksDB to keep it on disk rather than on the heap.
# With changelog checkpointing, each micro-batch persists only its state changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes all available data and terminates. Micro-batch size is limited by ``files_per_batch``
    if set, otherwise by ``bytes_per_batch``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 2**30

    def read(self, spark: SparkSession, table: Table, data_dir: str) -> DataFrame:
        """Read ``table`` as a stream with the configured micro-batch size limit."""
        if self.files_per_batch:
            options = {"maxFilesPerTrigger": str(self.files_per_batch)}
        else:
            options = {"maxBytesPerTrigger": str(self.bytes_per_batch)}
        return table.read_stream(spark, data_dir, options)

    def read_to_parse(
        self, spark: SparkSession, table: Table, data_dir: str
    ) -> DataFrame:
        """Read ``table`` as a rate-limited stream, distributing rows for parallel JSON parsing."""
        return table.spread(self.read(spark, table, data_dir), data_dir)


AVAILABLE_NOW_TRIGGER = TriggerConfig()


def checkpoint_path(folder: str, name: str) -> str:
    """Return the checkpoint location (offsets and state) for the stream writing table ``name``."""
    return f"{folder}/_progress/{name}"


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run ``stream``, calling ``process_batch`` with each micro-batch's new or updated rows and ID.

    On restart, the query resumes from ``checkpoint_dir``. An interrupted micro-batch is replayed
    with the same batch ID, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
