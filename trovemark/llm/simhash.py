"""SimHash fingerprints (Charikar, 2002) and near-duplicate search using permuted block tables
(Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trovemark.llm.corpus import or_empty, quoted
from trovemark.llm.links import (
    LINK_REPORT_SCHEMA,
    assign_components,
    report,
    reports_to_columns,
    build_pair_tiles,
)
from trovemark.llm.slabs import (
    Columns,
    from_lists,
    map_partitions,
    map_batches,
    to_numpy,
)
from trovemark.llm.words import hash_strings, split_words
from trovemark.operators.joins import lookup
from trovemark.runtime import materialise

BITS = 64

_TILE_FINGERPRINTS = 1024
_MAX_WORD_WEIGHT = 12
_TEXTS_PER_CHUNK = 4096


def _simhash(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    text_idx, word_idx, term_freqs = words.frequencies()
    lengths = np.minimum(to_numpy(pc.binary_length(words.distinct)), _MAX_WORD_WEIGHT)
    weights = (lengths[word_idx] * np.frexp(term_freqs)[1]).astype(float)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1

    # Words that share a hash byte have the same signs for its eight bits, so sum their weights first.
    bit_sums = []
    for byte in (
        hash_strings(words.distinct).astype(">u8").view(np.uint8).reshape(-1, 8).T
    ):
        histogram = np.bincount(
            text_idx << 8 | byte[word_idx], weights, minlength=len(texts) << 8
        )
        bit_sums.append(histogram.reshape(-1, 256) @ signs)
    return (
        np.packbits(np.hstack(bit_sums) > 0, axis=1)
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def fingerprint(df: DataFrame, **columns: str) -> DataFrame:
    """Replace text columns with 64-bit fingerprints, as in ``fingerprint(docs, simhash="text")``.

    Each distinct word (ASCII-lowercased) adds or subtracts its weight at every bit, according to
    its hash. The weight is 1 + floor(log2(count)), multiplied by the word length to downweight
    short, common words. No corpus statistics are needed, so fingerprints are comparable across
    runs. A zero sum gives a 0 bit, so null, empty and blank texts have fingerprint 0. Other columns
    pass through unless their name matches an output column (case-insensitively).
    """
    replaced = {name.lower() for name in (*columns, *columns.values())}
    other_cols = [name for name in df.columns if name.lower() not in replaced]
    # Spark cannot pass a column with a dot in its name to Python, so use positional aliases.
    input_df = df.select(*map(quoted, other_cols), *map(or_empty, columns.values()))
    input_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_df.columns))))
    other_fields = input_df.schema.fields[: len(other_cols)]
    text_cols = input_df.columns[len(other_cols) :]
    schema = StructType(
        other_fields + [StructField(name, LongType()) for name in text_cols]
    )

    def fingerprint_batch(slab: pa.RecordBatch) -> Columns:
        chunks = [
            slab.slice(i, _TEXTS_PER_CHUNK)
            for i in range(0, len(slab), _TEXTS_PER_CHUNK)
        ]
        return {
            name: np.concatenate([_simhash(c[name]) for c in chunks])
            for name in text_cols
        }

    return map_batches(input_df, fingerprint_batch, schema.toDDL()).toDF(
        *other_cols, *columns
    )


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        F.col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def table_masks(radius: int, leading_blocks: int) -> list[int]:
    """Return a signed bitmask of the leading blocks of each permuted table.

    With ``radius + leading_blocks`` blocks, flipping ``radius`` bits leaves at least
    ``leading_blocks`` blocks unchanged.
    """
    num_blocks = radius + leading_blocks
    if radius < 0 or leading_blocks < 1 or num_blocks > BITS:
        raise ValueError(
            f"cannot cut {BITS} bits into {radius} + {leading_blocks} blocks"
        )
    boundaries = [2 ** (BITS * block // num_blocks) for block in range(num_blocks + 1)]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = [sum(selected) for selected in combinations(block_masks, leading_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_block_tiles(nodes_df: DataFrame, masks: list[int]) -> DataFrame:
    leading_bits = F.array(*(F.col("node").bitwiseAND(mask) for mask in masks))
    entries_df = nodes_df.select(
        "node", "copies", F.posexplode(leading_bits).alias("table", "leading")
    )
    return build_pair_tiles(
        entries_df, ["table", "leading"], F.struct("node", "copies"), _TILE_FINGERPRINTS
    )


def _compare_fingerprints(
    radius: int, masks: list[int], slab: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the nodes, row counts and adjacency matrix of each tile that contains a match.

    Each pair is counted only in the first table where it collides.
    """
    sides = []
    for name in ("left", "right"):
        items, offsets = from_lists(slab[name])
        sides.append(
            np.split(
                np.stack(list(map(to_numpy, items.flatten()))), offsets[1:-1], axis=1
            )
        )
    for table, left, right in zip(to_numpy(slab["table"]), *sides):
        diff_bits = left[0][:, None] ^ (right if right.size else left)[0]
        matches = (np.bitwise_count(diff_bits.view(np.uint64)) <= radius) & (
            diff_bits != 0
        )
        if matches.any():
            matches[matches] = (
                diff_bits[matches][:, None] & np.array(masks[:table], int)
            ).all(axis=1)
        if matches.any():
            yield *np.hstack([left, right]), matches


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    non_null_df = df.filter(F.col("fingerprint").isNotNull()).select(
        "doc_id", "fingerprint"
    )
    grouped = non_null_df.groupBy(F.col("fingerprint").alias("node"))
    return materialise(
        grouped.agg(F.count("*").alias("copies"), F.min("doc_id").alias("least_id"))
    )


def find_hamming_pairs(
    df: DataFrame, radius: int = 3, leading_blocks: int = 2
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once, as ``low``, ``high``.

    ``assign_hamming_classes`` runs the same search without emitting a row per pair.
    """
    masks = table_masks(radius, leading_blocks)

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for slab in batches:
            for nodes, _, matches in _compare_fingerprints(radius, masks, slab):
                row, column = np.nonzero(
                    np.triu(matches) if len(nodes) == len(matches) else matches
                )
                pairs = np.sort([nodes[row], nodes[column - matches.shape[1]]], axis=0)
                yield {"low": pairs[0], "high": pairs[1]}

    tiles_df = _build_block_tiles(_distinct_fingerprints(df), masks)
    return map_partitions(tiles_df, emit_pairs, "low bigint, high bigint")


def assign_hamming_classes(
    df: DataFrame, radius: int = 3, leading_blocks: int = 2
) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to rows with a ``doc_id`` and a ``fingerprint``.

    Rows are linked if their fingerprints differ in at most ``radius`` bits, with no false
    negatives. ``class_id`` is the minimum id in the connected component. Each table is keyed by
    ``leading_blocks`` blocks: adding one gives more tables with much smaller buckets, which is
    worthwhile from about a billion fingerprints. Duplicate rows link to each other, null ids are
    ignored when choosing ``class_id``, and a null fingerprint yields nulls. ``df`` is read twice,
    so it should be persisted.
    """
    masks = table_masks(radius, leading_blocks)
    nodes_df = _distinct_fingerprints(df)
    compare = partial(_compare_fingerprints, radius, masks)

    def build_link_reports(slab: pa.RecordBatch) -> Columns:
        return reports_to_columns(report(*tile) for tile in compare(slab))

    components_df = assign_components(
        nodes_df,
        map_batches(
            _build_block_tiles(nodes_df, masks), build_link_reports, LINK_REPORT_SCHEMA
        ),
    )
    lookup_df = components_df.select(
        F.col("node").alias("fingerprint"), "class_id", "n_links"
    )
    return lookup(df.drop("class_id", "n_links"), lookup_df, ["fingerprint"])
