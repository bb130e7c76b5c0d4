"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition sorts the digests of its texts into runs. Each round merges the runs of
``fan_in`` partitions into the first of them, as in a binomial reduction. Duplicates collapse into
one record at each level, so even the largest group costs no more to merge than a single text.

A single tree would bottleneck on one final task, so the digests are range-partitioned into shards,
each with its own tree. SHA-256 distributes the digests evenly across shards regardless of content.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.llm.corpus import (
    ROW_KEY,
    id_sort_key,
    join_on_row_key,
    select_with_text_key,
)
from trovemark.llm.slabs import Columns, map_partitions, map_batches, to_numpy
from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import materialise, max_shuffle_partitions

# A run is a sequence of these records, sorted by the fields in order. The first two identify a
# text; the next four rank its rows so that the row to keep sorts first.
_FIELDS = {
    "digest": "binary",
    "witness": "bigint",
    "shortness": "bigint",
    "id_rank": "bigint",
    "unnamed": "boolean",
    "row_no": "bigint",
    "copies": "bigint",
}
_RECORD_FORMAT = "32sqqq?qq"
_TEXT_HASH_COLUMNS = ["digest", "witness"]
_RUNS_SCHEMA = "shard bigint, node bigint, run binary"


class DigestCollision(RuntimeError):
    """Raised when two different texts collide on both hashes."""


def _remove_whitespace() -> Column:
    return F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _witness(text: Column) -> Column:
    return F.xxhash64(text)


def _deduplicate_sorted_records(records: Iterable[tuple]) -> bytes:
    """Pack the first record per (digest, secondary hash) into a run, summing the copy counts."""
    run = bytearray()
    for _, group in groupby(records, key=lambda record: record[:2]):
        *first_fields, n_copies = next(group)
        run += struct.pack(
            _RECORD_FORMAT,
            *first_fields,
            n_copies + sum(record[-1] for record in group),
        )
    return bytes(run)


def _build_leaf_runs(slabs: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for slab in slabs
        for row in zip(*(to_numpy(c).tolist() for c in slab.columns))
    )
    runs = groupby(rows, key=lambda row: row[:2])
    if deduplicated_runs := [
        (*run_key, _deduplicate_sorted_records(row[2:] for row in run))
        for run_key, run in runs
    ]:
        yield dict(zip(("shard", "node", "run"), zip(*deduplicated_runs)))


def _shuffle_runs(runs_df: DataFrame, stride: int) -> DataFrame:
    """Group runs for one merge round by shard and node rounded down to a multiple of ``stride``."""
    target_node = (F.col("node") - F.col("node") % stride).alias("node")
    return runs_df.groupBy("shard", target_node).agg(
        F.collect_list("run").alias("runs")
    )


def _merge_runs(slab: pa.RecordBatch) -> Columns:
    run_groups = slab["runs"].to_pylist()
    merged = (
        heapq.merge(*(struct.iter_unpack(_RECORD_FORMAT, run) for run in runs))
        for runs in run_groups
    )
    return {"run": [_deduplicate_sorted_records(records) for records in merged]}


def _merge_at_root(slab: pa.RecordBatch) -> Columns:
    records = struct.iter_unpack(_RECORD_FORMAT, b"".join(_merge_runs(slab)["run"]))
    duplicated = [record for record in records if record[-1] > 1]
    return {
        name: [record[index] for record in duplicated]
        for index, name in enumerate(_FIELDS)
    }


def _tree_merge(entries: DataFrame, fan_in: int, run_records: int) -> DataFrame:
    """Return the canonical record for each text that has duplicates."""
    n_entries, max_node = entries.agg(F.count("*"), F.max("node")).first()
    n_shards = max(
        max_shuffle_partitions(entries.sparkSession), -(-n_entries // run_records)
    )
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
    shard = F.shiftright(digest_prefix * n_shards, 32).alias("shard")
    leaves_df = entries.select(shard, "node", *_FIELDS)
    runs_df = map_partitions(
        leaves_df.sortWithinPartitions(*leaves_df.columns),
        _build_leaf_runs,
        _RUNS_SCHEMA,
    )

    stride = fan_in
    while stride <= (max_node or 0):
        runs_df = map_batches(_shuffle_runs(runs_df, stride), _merge_runs, _RUNS_SCHEMA)
        stride *= fan_in
    schema = ", ".join(map(" ".join, _FIELDS.items()))
    return map_batches(_shuffle_runs(runs_df, stride), _merge_at_root, schema)


def _verify_duplicate_texts(docs: DataFrame, duplicates_df: DataFrame) -> None:
    """Verify that the texts in each duplicate group are byte-identical after whitespace removal."""
    keys_df = broadcast_if_small(
        duplicates_df.select(*ROW_KEY, "keep_row").distinct(), duplicates_df.count()
    )
    variants_df = (
        join_on_row_key(select_with_text_key(docs), keys_df)
        .select("keep_row", _remove_whitespace())
        .distinct()
    )
    if not variants_df.groupBy("keep_row").count().filter("count > 1").isEmpty():
        raise DigestCollision(
            "different texts share a SHA-256 digest and a second hash"
        )


def find_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 8,
    run_records: int = 100_000,
    compare_texts: bool = True,
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and mark one row per group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the text without whitespace, and ``text_key``. The row with the most code
    points is kept, with ties broken by smallest id, nulls last. Null texts are treated as empty,
    and all empty texts form one group. Duplicate rows (same id and text) each count towards
    ``group_size``, and at most one of them is kept.

    ``run_records`` is the approximate maximum number of records per run. Every merge verifies equal
    digests with a second, independent hash; ``compare_texts`` also compares the texts in each
    final group.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalised_df = select_with_text_key(docs).select(
        *ROW_KEY,
        (-F.length("text")).alias("shortness"),
        _remove_whitespace().alias("squeezed"),
    )
    entries = materialise(
        normalised_df.withColumns(
            {
                "digest": _digest(F.col("squeezed")),
                "witness": _witness(F.col("squeezed")),
                "id_rank": id_sort_key(),
                "unnamed": F.col("doc_id").isNull(),
                "row_no": F.monotonically_increasing_id(),
                "copies": F.lit(1),
                "node": F.spark_partition_id(),
            }
        ).drop("squeezed")
    )
    canonical_df = _tree_merge(entries, fan_in, run_records).select(
        *_TEXT_HASH_COLUMNS,
        F.when(~F.col("unnamed"), F.col("id_rank")).alias("winner_id"),
        F.col("row_no").alias("keep_row"),
        F.col("copies").alias("group_size"),
    )
    is_unique = F.col("keep_row").isNull()
    groups_df = materialise(
        lookup(entries, canonical_df, _TEXT_HASH_COLUMNS).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("winner_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("keep_row") == F.col("row_no"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "text_key",
            "keep_row",
        )
    )
    if compare_texts:
        _verify_duplicate_texts(docs, groups_df.filter(~is_unique))
    return groups_df.drop("keep_row")
