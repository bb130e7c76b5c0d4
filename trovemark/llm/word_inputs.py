"""Inputs for the toxicity network: overlapping windows of words with their character n-grams.

Words and n-grams are hashed to *features*. Each feature has a learned embedding and a document
frequency in the clean and toxic training texts. These counts make a few dozen toxic texts enough
to train on, where embeddings alone would overfit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from trovemark.llm.slabs import (
    to_string_array,
    lengths_to_offsets,
    from_string_array,
    segment_ids,
    concat_ranges,
)
from trovemark.llm.words import TokenisedTexts, hash_strings, mix64, split_words

NUM_FEATURES = 2**19
WINDOW_WORDS = 32
WINDOW_STRIDE = 24
EMBEDDING_DIM = 4
# A word's input vector starts with its own embedding, followed by its mean n-gram embedding.
INPUT_DIM = 2 * EMBEDDING_DIM + 7

_NGRAM_BYTES = np.dtype(np.uint64).itemsize
# Smoothing pseudocount that shrinks the log-odds of rare features towards zero.
_PRIOR_TEXTS = 12


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashed feature ids for each word: the whole-word feature, then its n-gram features."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> SubwordFeatures:
        # Left-pad with spaces so that a word's first n-grams are its prefixes of increasing length.
        padded = pc.binary_join_element_wise(" " * (_NGRAM_BYTES - 2), words, " ", "")
        data, word_offsets = from_string_array(padded)
        ngram_counts = np.diff(word_offsets) - _NGRAM_BYTES + 1
        byte_windows = sliding_window_view(
            np.pad(data, (0, _NGRAM_BYTES)), _NGRAM_BYTES
        )
        ngrams = (
            byte_windows[concat_ranges(word_offsets[:-1], ngram_counts)]
            .view("<u8")
            .ravel()
        )
        hashes = np.insert(
            mix64(ngrams), lengths_to_offsets(ngram_counts)[:-1], hash_strings(words)
        )
        return cls(
            (hashes % NUM_FEATURES).astype(np.int32),
            lengths_to_offsets(ngram_counts + 1),
        )

    def take(self, indices: np.ndarray) -> SubwordFeatures:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return SubwordFeatures(
            self.features[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )


def split_normalised_words(texts: pa.Array) -> TokenisedTexts:
    """Lowercase ``texts`` and tokenise them on ASCII whitespace and punctuation."""
    data, offsets = from_string_array(pc.utf8_lower(texts))
    translation_table = [
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    ]
    return split_words(
        to_string_array(
            np.array(translation_table, np.uint8)[data], offsets, pa.string()
        )
    )


def build_windows(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows of word codes covering every word, and each text's window offsets.

    The last window is aligned to the text's end. Only texts shorter than a window are padded, with -1.
    """
    lengths = np.diff(words.bounds)
    last_starts = np.maximum(lengths - WINDOW_WORDS, 0)
    offsets = lengths_to_offsets(
        np.where(lengths > 0, -(-last_starts // WINDOW_STRIDE) + 1, 0)
    )
    text_ids = segment_ids(offsets)
    starts = np.minimum(
        (np.arange(len(text_ids)) - offsets[text_ids]) * WINDOW_STRIDE,
        last_starts[text_ids],
    )
    positions = (words.bounds[text_ids] + starts)[:, None] + np.arange(WINDOW_WORDS)
    in_bounds = positions < words.bounds[text_ids + 1, None]
    return np.where(in_bounds, words.codes.take(positions, mode="clip"), -1), offsets


def feature_statistics(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return two rows: each feature's toxicity log-odds and scaled log frequency in clean texts."""
    toxic_rate = (class_counts[1] + 1) / (class_counts.sum() + 2)
    odds = (toxic_counts / toxic_rate + _PRIOR_TEXTS) / (
        clean_counts / (1 - toxic_rate) + _PRIOR_TEXTS
    )
    scaled_frequency = 2 * np.log1p(clean_counts) / np.log(class_counts[0] + 2) - 1
    return np.stack([np.log(odds), scaled_frequency]).astype(np.float32)


def build_word_inputs(
    subwords: SubwordFeatures, embeddings: np.ndarray, statistics: np.ndarray
) -> np.ndarray:
    """Build an ``INPUT_DIM`` vector per word, given statistics aligned with ``subwords.features``."""
    starts = subwords.bounds[:-1]
    ngram_counts = (np.diff(subwords.bounds) - 1).astype(np.float32)
    values = np.vstack([embeddings[subwords.features].T, statistics])
    word = values[:, starts]
    ngram_mean = (np.add.reduceat(values, starts, axis=1) - word) / ngram_counts
    extrema = np.maximum.reduceat(values[-2], starts), np.minimum.reduceat(
        values[-1], starts
    )
    parts = (
        word[:EMBEDDING_DIM],
        ngram_mean[:EMBEDDING_DIM],
        word[EMBEDDING_DIM:],
        ngram_mean[EMBEDDING_DIM:],
        *extrema,
    )
    return np.vstack([*parts, np.ones_like(ngram_counts)]).T
