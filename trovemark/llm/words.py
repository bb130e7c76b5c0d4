"""Tokenisation of text batches, and hashing of words and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trovemark.llm.slabs import (
    to_string_array,
    lengths_to_offsets,
    from_string_array,
    segment_ids,
    to_numpy,
)

# The two multipliers of the SplitMix64 generator's output function.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenisedTexts:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace, in input order."""

    distinct: pa.Array
    codes: np.ndarray  # each word's index into ``distinct``
    bounds: np.ndarray  # the words of text i are codes[bounds[i] : bounds[i + 1]]
    starts: np.ndarray  # start and end byte offsets of each word in the batch
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return hash_strings(self.distinct)[self.codes]

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word code, count) arrays, sorted by text."""
        pairs, counts = np.unique(
            segment_ids(self.bounds) << 32 | self.codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise ``texts`` on ASCII whitespace, lowercasing ASCII letters only."""
    data, text_offsets = from_string_array(pc.ascii_lower(texts))
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_string_array(
        data[in_word], lengths_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return TokenisedTexts(
        encoded.dictionary, to_numpy(encoded.indices), bounds, starts, ends
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = to_numpy(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ values >> 27) * np.uint64(_MULTIPLIERS[1])
    return values ^ values >> 31


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` words by recursively combining half-length n-gram hashes."""
    if length == 1 or len(hashes) < length:
        return hashes[length - 1 :]
    half_hashes = hash_ngrams(hashes, (length + 1) // 2)
    return (
        mix64(half_hashes[: -(length // 2)] + np.uint64(length))
        + half_hashes[length // 2 :]
    )
