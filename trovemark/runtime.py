"""Helpers for writing intermediate results to shared storage and running actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trovemark.sources import folders


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trovemark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    """Resolve a job's output directory: ``output_dir``, or a new path on shared storage."""
    if output_dir is None:
        return f"{shared_folder(spark)}/trovemark-{uuid.uuid4().hex}"
    if folders.qualify_path(spark, output_dir) == folders.qualify_path(spark, data_dir):
        raise ValueError(
            f"the output folder must differ from the input folder {data_dir}"
        )
    return output_dir.rstrip("/")


def max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions configured for this session."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(aqe_partitions or 0), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def deal_out(rows: DataFrame, key: str, count: int, per_task: int) -> DataFrame:
    """Repartition ``count`` small but compute-intensive rows by ``key``.

    Adaptive query execution sizes partitions by bytes and would coalesce them into too few tasks.
    """
    return rows.repartition(
        min(count // per_task + 1, max_shuffle_partitions(rows.sparkSession)), key
    )


def compute_task_count(spark: SparkSession, count: int, per_task: int) -> int:
    """Return a task count giving at most ``per_task`` rows per task and at least one task per core."""
    return max(count // per_task + 1, spark.sparkContext.defaultParallelism)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialise large data as Parquet on shared storage, for compression and column pruning."""
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/trovemark-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` with a no-op write to populate an upstream cache or state store."""
    rows.write.format("noop").mode("overwrite").save()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply tuning settings without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from their lineage.

    The cache is populated eagerly, since concurrent actions would otherwise each compute it.
    """
    rows.persist()
    try:
        force_evaluation(rows.select())
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small jobs use cores left idle by large ones.

    Returns results in input order. Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
