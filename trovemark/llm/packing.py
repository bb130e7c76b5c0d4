"""Pack tokenised documents into fixed-length sequences, splitting only those that are too long.

The driver plans the bin packing from a histogram of piece lengths, whose size is bounded by the
sequence length. Pieces are indexed within each length and assigned to sequences by that index.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trovemark.llm.bin_plan import BinGroup, plan_bins
from trovemark.llm.chunks import CachingChunkEncoder
from trovemark.llm.corpus import texts
from trovemark.llm.slabs import (
    Columns,
    WorkerBroadcast,
    to_string_array,
    lengths_to_offsets,
    from_lists,
    map_partitions,
    segment_ids,
    to_numpy,
)
from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import materialise, materialise_to_parquet

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = """doc_id bigint, piece int, start bigint, length bigint, ids binary, task int,
    number_in_task bigint"""
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "each",
    "first_sequence",
    "first_offset",
)


def _load_tokenizer(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: pa.Array) -> pa.ListArray:
        values = to_numpy(strings).tolist()
        batch_size = 1024
        batches = (
            values[start : start + batch_size]
            for start in range(0, len(values), batch_size)
        )
        encoded = (
            tokenizer.encode_batch_fast(b, add_special_tokens=False) for b in batches
        )
        return pa.array(
            [encoding.ids for batch in encoded for encoding in batch],
            pa.list_(pa.int32()),
        )

    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    is_chunkable = config["normalizer"] is None and all(
        pre_tokenizer.get(k) == required[k] for k in required
    )
    return CachingChunkEncoder(encode) if is_chunkable else encode


def _split_documents(
    tokenizer: WorkerBroadcast,
    capacity: int,
    end_id: int,
    slabs: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenise and split a partition's documents into pieces, indexed from 0 within each length."""
    running_counts = np.zeros(capacity + 1, np.int64)
    for slab in slabs:
        ids, offsets = from_lists(tokenizer.get()(slab["text"]))
        ids = np.insert(to_numpy(ids).astype(_TOKEN_ID_DTYPE), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_index = segment_ids(piece_offsets)
        piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
        end = (doc_lengths[doc_index] - 1) % capacity + 1 + piece_index * capacity
        length = np.minimum(end, capacity)

        counts = np.bincount(length, minlength=capacity + 1)
        local_index = np.empty_like(length)
        local_index[np.argsort(length, kind="stable")] = np.arange(len(length))
        local_index += (running_counts - lengths_to_offsets(counts)[:-1])[length]
        running_counts += counts
        yield {
            "doc_id": slab["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": end - length,
            "length": length,
            "ids": to_string_array(
                ids.view(np.uint8),
                lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize,
                pa.binary(),
            ),
            "task": slab["task"].take(doc_index),
            "number_in_task": local_index,
        }


def _plan_to_slots(spark: SparkSession, plan: list[BinGroup]) -> DataFrame:
    """Convert the plan to piece index ranges, each with its starting sequence and offset."""
    slots, next_index, sequence_id = [], Counter(), 0
    for bin_group in plan:
        offset = 0
        for length, pieces_per_bin in bin_group.contents:
            start = next_index[length]
            next_index[length] += pieces_per_bin * bin_group.number
            slots.append(
                (length, start, next_index[length], pieces_per_bin, sequence_id, offset)
            )
            offset += pieces_per_bin * length
        sequence_id += bin_group.number
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    groups: int = 256,
    small_share: float = 0.125,
) -> DataFrame:
    """Pack every row's tokens into as few sequences as possible, of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id``; special
    token strings are treated as ordinary text. A document that exceeds the capacity is split into
    full-length pieces, with any remainder first. Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids`` (little-endian uint32), ``sequence_id`` (from 0) and ``offset``.

    Pieces longer than ``small_share`` of the capacity are rounded to at most ``groups`` sizes. Null
    or empty text produces only the end token. Rows with a null id and duplicate rows are packed like
    any other. Pieces of equal length are assigned in input order.
    """
    spark = docs.sparkSession
    tokenizer = WorkerBroadcast(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), _load_tokenizer
    )
    rows = texts(docs, task=F.spark_partition_id())
    pieces = materialise_to_parquet(
        map_partitions(
            rows, partial(_split_documents, tokenizer, capacity, end_id), _PIECES_SCHEMA
        )
    )

    task_counts = materialise(pieces.groupBy("length", "task").count())
    length_stats = (
        task_counts.groupBy("length").agg(F.sum("count"), F.count("*")).collect()
    )
    histogram = {length: count for length, count, _ in length_stats}
    plan = plan_bins(histogram, capacity, groups, int(small_share * capacity))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    task_offsets = task_counts.select(
        "length", "task", (running_count - F.col("count")).alias("first")
    )
    task_offsets = broadcast_if_small(
        task_offsets, sum(n_tasks for _, _, n_tasks in length_stats)
    )
    global_index = F.col("first") + F.col("number_in_task")
    # Safe to broadcast: the slot count is bounded by capacity and groups, regardless of input size.
    assigned = (
        lookup(pieces, task_offsets, ["length", "task"], "inner")
        .join(F.broadcast(_plan_to_slots(spark, plan)), "length")
        .filter(
            (global_index >= F.col("first_number"))
            & (global_index < F.col("end_number"))
        )
        .withColumn("nth", global_index - F.col("first_number"))
    )
    return assigned.select(
        *("doc_id", "piece", "start", "length", "ids"),
        F.expr("first_sequence + nth div each").alias("sequence_id"),
        F.expr("first_offset + nth % each * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated ``ids`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", concatenated_ids.alias("ids"), F.expr("pieces.length AS lengths")
    )
