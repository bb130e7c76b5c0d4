"""Word shingle sets and an exact prefix filter that prunes sets with no possible match."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trovemark.llm.corpus import select_with_text_key
from trovemark.llm.slabs import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    segment_sums,
)
from trovemark.llm.words import hash_ngrams, split_words

Sizes = TypeVar("Sizes", int, np.ndarray)

# The filter extends the shortest exact prefix by one shingle for every this many in the set.
_PREFIX_EXTENSION = 20
_PROFILE_SCHEMA = """doc_id bigint, text_key bigint, set_key binary, tag bigint, size bigint,
    needed bigint, probes array<bigint>, common array<bigint>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words`` and the minimum Jaccard similarity, in ``percent``, for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be in (0, 100]"
            )

    def least_overlap(self, size: Sizes) -> Sizes:
        """Return the minimum overlap for a match, which is also the minimum matching set size."""
        return -(-self.percent * size // 100)

    def reach(self, size: Sizes, position: Sizes) -> Sizes:
        """Return the maximum size of a matching set that lacks the first ``position`` shingles."""
        return (size - position) * (100 + self.percent) // self.percent - size

    def links(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_size`` words yields a single shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, shingle_size).view(np.int64)
    offsets = words.bounds.tolist()
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(
                hash_ngrams(hashes[start:end], max(end - start, 1)).view(np.int64)
            )
    return sets


def _profile_batch(similarity: SimilarityConfig, slab: pa.RecordBatch) -> Columns:
    sets = compute_shingle_sets(slab["text"], similarity.words)
    keys = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlap = similarity.least_overlap(sizes)
    lengths = np.zeros_like(sizes)
    distinct_rows = list({key: row for row, key in enumerate(keys)}.values())
    lengths[distinct_rows] = np.minimum(
        sizes - min_overlap + 1 + sizes // _PREFIX_EXTENSION, sizes
    )[distinct_rows]

    prefixes = np.concatenate(
        [shingles[:length] for shingles, length in zip(sets, lengths)]
    )
    tokens, inverse, counts = np.unique(
        prefixes, return_inverse=True, return_counts=True
    )
    is_common = counts[inverse] > 1
    common = tokens[counts > 1]
    common_counts = segment_sums(is_common, lengths_to_offsets(lengths))
    return {
        "set_key": keys,
        "tag": np.frombuffer(b"".join(keys), np.int64)[::2] | 1,
        "size": sizes,
        "needed": 1 + min_overlap // _PREFIX_EXTENSION - common_counts,
        "probes": to_list_array(
            prefixes[~is_common], lengths_to_offsets(lengths - common_counts)
        ),
        "common": to_list_array(common, np.append(0, np.full(len(sets), len(common)))),
    }


def profile_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's ``set_key``, ``size`` and prefix filter inputs.

    With shingles sorted by hash, two matching sets share at least ``needed`` shingles in their
    prefixes. Shingles found to be ``common`` within the batch are counted immediately, and the
    rest become ``probes``. Each batch therefore emits a shingle once, however frequent it is.
    """
    return map_batches(
        select_with_text_key(docs), partial(_profile_batch, similarity), _PROFILE_SCHEMA
    )


def count_probe_hits(profiles: DataFrame) -> DataFrame:
    """Count, for each set ``tag``, the probes that appear in the prefix of a different set."""
    probes_df = profiles.select(F.explode("probes").alias("token"), "tag")
    # Tag 0 is a sentinel that no set uses, so any probe matching a common shingle counts as a hit.
    common_df = profiles.select(
        F.explode("common").alias("token"), F.lit(0).alias("tag")
    )
    token_window = Window.partitionBy("token")
    is_shared = F.min("tag").over(token_window) != F.max("tag").over(token_window)
    hits_df = (
        probes_df.union(common_df)
        .withColumn("hit", is_shared)
        .filter("hit AND tag != 0")
    )
    return hits_df.groupBy("tag").agg(F.count("*").alias("hits"))
