"""Streaming state stored in tables partitioned by day.

These jobs accept arbitrarily late events, so a watermark cannot bound their state, and a state
store would have to retain every record. Instead, each micro-batch is written to day partitions,
and only the affected partitions are read back. Old partitions add no processing cost until a
late event arrives for them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trovemark.sources import folders
from trovemark.sources.sinks import rebalance_and_write_partitions
from trovemark.sources.tables import BATCH_COLUMN, create_empty_df, table_path

DAY_COLUMN = "day"


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned by ``day``. Partition values are ISO date strings."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    @classmethod
    def like(cls, df: DataFrame, folder: str, name: str) -> DailyTable:
        """Define the table ``name`` in ``folder`` with the schema of ``df``."""
        return cls(df.sparkSession, folder, name, df.schema)

    @property
    def path(self) -> str:
        return table_path(self.folder, self.name)

    def days(self) -> list[str]:
        """List the existing day partitions in sorted order."""
        return folders.list_partition_values(self.spark, self.path, DAY_COLUMN)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given ``days`` (all by default) without listing files in other partitions."""
        existing_days = set(self.days())
        selected_days = existing_days if days is None else existing_days & set(days)
        if not selected_days:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        paths = (
            [self.path]
            if selected_days == existing_days
            else [self._day_path(day) for day in selected_days]
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def append(self, df: DataFrame, batch_id: int) -> list[str]:
        """Append a batch and return the days written. A retry overwrites the previous attempt."""
        rebalance_and_write_partitions(
            df.withColumn(BATCH_COLUMN, F.lit(batch_id)),
            self.folder,
            self.name,
            DAY_COLUMN,
            BATCH_COLUMN,
        )
        return folders.list_partition_values(
            self.spark, self.path, DAY_COLUMN, f"{BATCH_COLUMN}={batch_id}"
        )

    def _day_path(self, day: str) -> str:
        return f"{self.path}/{DAY_COLUMN}={day}"
