"""Language-agnostic text quality signals and a classifier that uses them as features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trovemark.llm.recurrent import sigmoid
from trovemark.llm.slabs import from_string_array, segment_ids, segment_sums
from trovemark.llm.words import hash_ngrams, split_words

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_feeds": "\n",
}
_WORD_RATIOS = (
    "short_words",
    "distinct_words",
    "top_word",
    "repeated_phrases",
    "doubled_words",
)
SIGNALS = (*_CHAR_CLASSES, "words", "word_length", *_WORD_RATIOS)

_PHRASE_WORDS = 4
_KNOTS = (0, 0.01, 0.03, 0.1, 0.5, 0.9, 0.97, 0.99, 1)
_L2_PENALTY = 0.1
_NEWTON_STEPS = 25


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``SIGNALS`` per text. All are ratios except the two log-scaled lengths."""
    data, offsets = from_string_array(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[data]
    signals = [
        np.diff(np.flatnonzero(byte_classes == class_id).searchsorted(offsets))
        / np.diff(offsets).clip(1)
        for class_id in range(1, len(_CHAR_CLASSES) + 1)
    ]

    words = split_words(texts)
    num_words = np.diff(words.bounds)
    lengths = words.ends - words.starts
    term_text_idx, _, term_freqs = words.frequencies()
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, term_text_idx, term_freqs - 1)

    # Pack the text index above 40 bits of each n-gram hash, so a single sort groups by both.
    ngrams = hash_ngrams(words.hashes(), _PHRASE_WORDS)
    text_idx = segment_ids(words.bounds)
    within_text = text_idx[: len(ngrams)] == text_idx[_PHRASE_WORDS - 1 :]
    ngrams = np.sort(
        (text_idx[: len(ngrams)] << 40 | (ngrams >> 24).astype(np.int64))[within_text]
    )
    ngram_repeats = np.bincount(
        ngrams[1:][np.diff(ngrams) == 0] >> 40, minlength=len(texts)
    )

    num_distinct = np.bincount(term_text_idx, minlength=len(texts))
    is_doubled = (np.diff(words.codes) == 0) & (np.diff(text_idx) == 0)
    num_doubled = np.bincount(text_idx[1:][is_doubled], minlength=len(texts))
    totals = (
        segment_sums(lengths <= 3, words.bounds),
        num_distinct,
        top_word_repeats,
        ngram_repeats,
        num_doubled,
    )
    signals += [
        np.log1p(num_words),
        np.log1p(segment_sums(lengths, words.bounds) / num_words.clip(1)),
    ]
    return np.stack([*signals, *(totals / num_words.clip(1))], axis=1).astype(
        np.float32
    )


def _piecewise_linear_basis(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build a design matrix with an intercept and one ramp per signal and quantile interval."""
    widths = np.diff(knots, axis=0)
    ramps = ((signals[:, None, :] - knots[:-1]) / np.maximum(widths, 1e-9)).clip(0, 1)
    # Scale down narrow ramps so that L2 regularisation penalises steep slopes.
    scales = np.sqrt(widths / np.maximum(widths.sum(axis=0), 1e-9))
    return np.hstack(
        [np.ones((len(signals), 1)), (ramps * scales).reshape(-1, widths.size)]
    )


@dataclass(frozen=True)
class SignalClassifier:
    """Logistic regression with a piecewise linear response to each signal."""

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, signals: np.ndarray, labels: np.ndarray) -> SignalClassifier:
        """Fit the model, falling back to the smoothed positive rate if either class is missing."""
        knots = np.zeros((len(_KNOTS), len(SIGNALS)))
        weights = np.zeros(1 + knots[1:].size)
        weights[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if 0 < labels.sum() < len(labels):
            knots = np.quantile(signals, _KNOTS, axis=0)
            basis = _piecewise_linear_basis(signals, knots)
            ridge = _L2_PENALTY * np.eye(len(weights))

            def compute_loss(candidate: np.ndarray) -> float:
                log_loss = np.logaddexp(0, (1 - 2 * labels) * (basis @ candidate)).sum()
                return log_loss + candidate @ ridge @ candidate / 2

            for _ in range(_NEWTON_STEPS):
                probs = sigmoid(basis @ weights)
                hessian = (basis.T * (probs * (1 - probs))) @ basis + ridge
                step = np.linalg.solve(
                    hessian, basis.T @ (probs - labels) + ridge @ weights
                )
                if np.abs(step).max() < 1e-6:
                    break
                weights = min(
                    (weights - step / 4**i for i in range(4)), key=compute_loss
                )
        return cls(knots, weights)

    def log_odds(self, signals: np.ndarray) -> np.ndarray:
        return _piecewise_linear_basis(signals, self.knots) @ self.weights
