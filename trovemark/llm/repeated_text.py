"""Deduplicate text by hashing it in units and keeping only the first occurrence of each.

Units are lines or paragraphs, compared ignoring whitespace and ASCII case. Line matching misses
passages embedded in the middle of a line, so word n-grams are also used as units. These are
selected by content (winnowing; Schleimer, Wilkerson and Aiken, 2003), so every occurrence of a
passage yields the same n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trovemark.llm.corpus import (
    MAX_ID,
    ROW_KEY,
    nest_original_columns,
    join_on_row_key,
    select_with_text_key,
    or_empty,
    quoted,
)
from trovemark.llm.slabs import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    from_lists,
    from_string_array,
    map_batches,
    segment_ids,
    to_numpy,
)
from trovemark.llm.words import TokenisedTexts, hash_ngrams, mix64, split_words

_UNITS_SCHEMA = """doc_id bigint, text_key bigint, digest bigint, check int, first int, end int,
    salt bigint"""
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class TextDedupConfig:
    """Settings for detecting duplicate text.

    ``paragraphs`` splits units at blank lines instead of at every newline. Duplicate passages of
    at least ``passage_words`` words are detected at any position using n-grams of ``run_words``
    words; up to ``passage_words - run_words`` words may remain at either end.
    ``passage_words=None`` matches only lines or paragraphs. Adjacent duplicate units are removed
    if they total at least ``least_words`` words, which preserves headings and common phrases; set
    it to 1 to remove all duplicates.
    """

    paragraphs: bool = False
    passage_words: int | None = 50
    run_words: int = 40
    least_words: int = 40

    def __post_init__(self) -> None:
        if (
            self.passage_words is not None
            and not 0 < self.run_words <= self.passage_words
        ):
            raise ValueError("run_words must be between 1 and passage_words")


def _line_starts(
    texts: pa.Array, words: TokenisedTexts, by_paragraph: bool
) -> np.ndarray:
    """Return the index of the first word of each line or paragraph."""
    newlines = np.flatnonzero(from_string_array(texts)[0] == 0x0A)
    next_word, newline_counts = np.unique(
        words.starts.searchsorted(newlines), return_counts=True
    )
    starts = np.union1d(next_word[newline_counts > by_paragraph], words.bounds)
    return starts[starts < len(words.codes)]


def _winnow(digests: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions whose digest is the minimum of at least one sliding window."""
    if len(digests) < window_size:
        return np.zeros(0, np.int64)
    num_windows = len(digests) - window_size + 1
    selected = np.zeros(len(digests), bool)
    minima = digests[:num_windows].copy()
    for shift in range(1, window_size):
        np.minimum(minima, digests[shift : shift + num_windows], out=minima)
    for shift in range(window_size):
        selected[shift : shift + num_windows] |= (
            digests[shift : shift + num_windows] == minima
        )
    return np.flatnonzero(selected)


def _extract_units(
    texts: pa.Array, words: TokenisedTexts, repeats: TextDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return each unit's start and end word indices, 64-bit digest and 32-bit checksum."""
    hashes = words.hashes()
    starts = _line_starts(texts, words, repeats.paragraphs)
    ends = np.append(starts, len(hashes))[1:]
    lines = (hashes[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(starts))
    if repeats.passage_words:
        ngram_hashes = hash_ngrams(hashes, repeats.run_words)
        text_idx = segment_ids(words.bounds)
        selected = _winnow(ngram_hashes, repeats.passage_words - repeats.run_words + 1)
        selected = selected[
            text_idx[selected] == text_idx[selected + repeats.run_words - 1]
        ]
        starts, ends = np.append(starts, selected), np.append(
            ends, selected + repeats.run_words
        )
        digests = np.append(digests, ngram_hashes[selected])
    cumsums = lengths_to_offsets(mix64(hashes).view(np.int64))
    return (
        starts,
        ends,
        digests.view(np.int64),
        (cumsums[ends] - cumsums[starts]).astype(np.int32),
    )


def _digest_units(repeats: TextDedupConfig, slab: pa.RecordBatch) -> Columns:
    """Emit one row per unit. Duplicates found within the batch are salted to avoid skew: however
    frequent a unit is, only one row per batch is shuffled by its digest."""
    words = split_words(slab["text"])
    starts, ends, digests, checksums = _extract_units(slab["text"], words, repeats)
    ids = to_numpy(slab["doc_id"].fill_null(MAX_ID))
    keys = to_numpy(slab["text_key"])
    _, distinct_rows = np.unique(
        np.stack([ids, keys], axis=1), axis=0, return_index=True
    )
    ranks = np.full(len(ids), -1)
    ranks[distinct_rows] = np.arange(len(distinct_rows))

    row_idx = words.bounds.searchsorted(starts, "right") - 1
    order = np.lexsort((ranks[row_idx] << 32 | starts, digests))
    order = order[ranks[row_idx[order]] >= 0]
    is_dup = np.zeros(len(starts), bool)
    is_dup[order[1:]] = (np.diff(digests[order]) == 0) & (
        np.diff(checksums[order]) == 0
    )
    order.sort()
    row_idx, row_offsets = row_idx[order], words.bounds[row_idx[order]]
    return {
        "doc_id": slab["doc_id"].take(row_idx),
        "text_key": keys[row_idx],
        "digest": np.where(is_dup, 0, digests)[order],
        "check": np.where(is_dup, 0, checksums)[order],
        "first": starts[order] - row_offsets,
        "end": ends[order] - row_offsets,
        "salt": np.where(
            is_dup[order], mix64((ids + keys).view(np.uint64))[row_idx] >> 1 | 1, 0
        ),
    }


def _find_duplicate_units(docs: DataFrame, repeats: TextDedupConfig) -> DataFrame:
    """Return, for each row, the word ranges of the ``units`` that occur earlier in the corpus."""
    units_df = map_batches(
        select_with_text_key(docs), partial(_digest_units, repeats), _UNITS_SCHEMA
    )
    sort_keys = F.col("doc_id").asc_nulls_last(), "text_key", "first"
    rank = F.rank().over(
        Window.partitionBy("digest", "check", "salt").orderBy(*sort_keys)
    )
    duplicates_df = units_df.withColumn("place", rank).filter("place > 1 OR salt != 0")
    ranges = F.sort_array(F.collect_set(F.struct("first", "end"))).alias("units")
    return duplicates_df.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(ranges)


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that overlap or touch, dropping results shorter than ``min_length``."""
    max_ends = np.maximum.accumulate(ends)
    is_new_range = np.append(True, starts[1:] > max_ends[:-1])
    starts = starts[is_new_range]
    ends = max_ends[np.append(is_new_range[1:], True)]
    return starts[ends - starts >= min_length], ends[ends - starts >= min_length]


def _to_char_spans(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int]]:
    """Convert word ranges to code point spans that include the whitespace on one side.

    Mid-text spans take the side with fewer newlines.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_word_char = (code_points != 0x20) & (code_points - np.uint32(0x09) > 4)
    word_boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
    gaps = np.concatenate([[0], word_boundaries, [len(text)]]).reshape(-1, 2)
    spans = []
    for (prev_end, start), (end, next_start) in zip(
        gaps[starts].tolist(), gaps[ends].tolist()
    ):
        keep_trailing_gap = text.count("\n", end, next_start) > text.count(
            "\n", prev_end, start
        )
        if next_start == len(text):
            spans.append((prev_end, next_start))
        elif keep_trailing_gap and prev_end:
            spans.append((prev_end, end))
        else:
            spans.append((start, next_start))
    return spans


def _remove_spans(repeats: TextDedupConfig, slab: pa.RecordBatch) -> Columns:
    units, offsets = from_lists(slab["units"])
    unit_starts, unit_ends = map(to_numpy, units.flatten())
    texts = to_numpy(slab["text"])
    spans = []
    span_counts = np.zeros(len(slab), np.int64)
    for row in np.flatnonzero(np.diff(offsets)):
        segment, text = slice(offsets[row], offsets[row + 1]), texts[row]
        starts, ends = _merge_ranges(
            unit_starts[segment], unit_ends[segment], repeats.least_words
        )
        if len(starts):
            removed = _to_char_spans(text, starts, ends)
            boundaries = [
                0,
                *(boundary for span in removed for boundary in span),
                len(text),
            ]
            texts[row] = "".join(
                text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
            )
            spans += removed
            span_counts[row] = len(removed)
    columns = list(np.array(spans, np.int64).reshape(-1, 2).T)
    span_structs = pa.StructArray.from_arrays(columns, ["start", "end"])
    return {
        "text": texts,
        "removed": to_list_array(span_structs, lengths_to_offsets(span_counts)),
    }


def _deduplicate_text(docs: DataFrame, repeats: TextDedupConfig) -> DataFrame:
    """Return the deduplicated ``text``, the ``removed`` spans and other columns in ``original``."""
    joined_df = join_on_row_key(
        nest_original_columns(docs), _find_duplicate_units(docs, repeats), "left"
    ).select(
        F.when(F.col("original.text").isNotNull(), or_empty("original.text")).alias(
            "text"
        ),
        F.col("original").dropFields("text").alias("original"),
        "units",
    )
    schema = f"text string, removed {_SPANS_TYPE}, {joined_df.select('original').schema.toDDL()}"
    return map_batches(joined_df, partial(_remove_spans, repeats), schema)


def remove_repeats(
    docs: DataFrame, repeats: TextDedupConfig = TextDedupConfig()
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the same or another document.

    Returns ``doc_id``, ``text``, the ``removed`` spans as code point offsets into the original
    text (end-exclusive) and their total length, ``removed_chars``. Occurrences are ordered by id,
    then by offset. Null ids sort last, and texts that share an id are ordered by hash. Duplicate
    rows count as one document and get the same result. Null and empty texts are unchanged, and a
    fully duplicated text becomes empty.
    """
    deduped_df = _deduplicate_text(docs.select("doc_id", "text"), repeats)
    total = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "original.doc_id", "text", "removed", total.alias("removed_chars")
    )


def strip_repeats(
    docs: DataFrame, repeats: TextDedupConfig = TextDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeats``, preserving all columns of ``docs``."""
    columns = [
        "text" if name == "text" else f"original.{quoted(name)}"
        for name in docs.columns
    ]
    return _deduplicate_text(docs, repeats).select(*columns)
