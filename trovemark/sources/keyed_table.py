"""An upsert sink for plain Parquet, which does not support ``MERGE``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trovemark.operators.joins import filter_by_keys
from trovemark.operators.latest import get_latest_by_key
from trovemark.sources import folders
from trovemark.sources.sinks import SUCCESS_MARKER, overwrite
from trovemark.sources.tables import create_empty_df

STEP_COLUMN = "step"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table keeping the latest row per key, by ``order`` or else by write order.

    An upsert writes only its own rows, as a delta (a new ``step``) on top of a snapshot. Once the
    deltas are larger than the snapshot, or there are ``max_pending`` of them, the next upsert
    compacts everything into a new snapshot. Snapshots alternate between two copies, so the one
    being read is never overwritten and a partial write has no effect. Upserts are idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    max_pending: int = 200

    @classmethod
    def like(
        cls,
        df: DataFrame,
        folder: str,
        name: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> KeyedTable:
        """Define the table ``name`` in ``folder`` with the schema of ``df``."""
        return cls(df.sparkSession, f"{folder}/{name}", df.schema, keys, order)

    def is_new(self) -> bool:
        """Return whether no rows have been written yet."""
        return not self._current()[0]

    def versions(self) -> DataFrame:
        """Return all row versions with their ``step``, including superseded ones. No shuffle."""
        steps, copy_id = self._current()
        if not steps:
            return create_empty_df(self.spark, self.schema).withColumn(
                STEP_COLUMN, F.lit(0)
            )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._path(copy_id)
        )
        return reader.parquet(*(self._path(copy_id, step) for step in steps))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        df = (
            self.versions()
            if keys_df is None or self.is_new()
            else filter_by_keys(self.versions(), keys_df)
        )
        return (
            self._winners(df) if len(self._current()[0]) > 1 else df.drop(STEP_COLUMN)
        )

    def upsert(self, df: DataFrame, fold: bool | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Set ``fold`` to force or skip compaction."""
        steps, copy_id = self._current()
        if not steps:
            self.replace(df)
        elif self._is_due(steps, copy_id) if fold is None else fold:
            updates = df.withColumn(STEP_COLUMN, F.lit(steps[-1] + 1))
            self.replace(self._winners(self.versions().unionByName(updates)))
        else:
            overwrite(df, self._path(copy_id, steps[-1] + 1))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, sorted by key within partitions for data skipping."""
        steps, copy_id = self._current()
        snapshot = df.withColumn(STEP_COLUMN, F.lit(steps[-1] + 1 if steps else 0))
        overwrite(
            snapshot.sortWithinPartitions(STEP_COLUMN, *self.keys),
            self._path(1 - copy_id),
            STEP_COLUMN,
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_by_key(df, self.keys, self.order or [STEP_COLUMN]).drop(
            STEP_COLUMN
        )

    def _is_due(self, steps: list[int], copy_id: int) -> bool:
        total_bytes = folders.size(self.spark, self._path(copy_id))
        deltas_exceed_snapshot = total_bytes > 2 * folders.size(
            self.spark, self._path(copy_id, steps[0])
        )
        return deltas_exceed_snapshot or len(steps) > self.max_pending

    def _path(self, copy_id: int, step: int | None = None) -> str:
        return f"{self.path}/copy={copy_id}" + (
            "" if step is None else f"/{STEP_COLUMN}={step}"
        )

    def _complete_steps(self, copy_id: int) -> list[int]:
        def list_steps(marker: str) -> list[int]:
            return sorted(
                map(
                    int,
                    folders.list_partition_values(
                        self.spark, path, STEP_COLUMN, marker
                    ),
                )
            )

        path = self._path(copy_id)
        has_snapshot = folders.exists(self.spark, f"{path}/{SUCCESS_MARKER}")
        return list_steps("")[:1] + list_steps(SUCCESS_MARKER) if has_snapshot else []

    def _current(self) -> tuple[list[int], int]:
        """Return the steps of the latest snapshot and its deltas, and the ID of their copy."""
        return max((self._complete_steps(copy_id), copy_id) for copy_id in (0, 1))
