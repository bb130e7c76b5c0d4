"""Exchange clustering of words into Brown classes (Kneser and Ney, 1993; Martin et al., 1998).

The log-likelihood of a class bigram model is the sum of n log n over the class bigram counts,
minus the same sum over the row and column marginals. Each word in turn moves to the class that
increases it most, which only changes two rows and two columns of the count matrix.
"""

from __future__ import annotations

import numpy as np

# The text boundary token is word 0 and the only member of class 0.
BOUNDARY_CLASS = 0


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    counts = np.zeros((classes + 1, classes + 1))
    for class_id, successor_counts in zip(assignments, bigrams):
        counts[class_id] += np.bincount(assignments, successor_counts, classes + 1)
    return counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the part of the training log-likelihood that depends on the class assignments."""
    marginal_terms = (
        _n_log_n(counts.sum(axis=0)).sum() + _n_log_n(counts.sum(axis=1)).sum()
    )
    return float(_n_log_n(counts).sum() - marginal_terms)


def _gains(
    counts: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word with these bigram counts to each class."""
    base = _n_log_n(counts)
    row_gains = _n_log_n(counts + next_counts) - base
    col_gains = _n_log_n(counts + prev_counts[:, None]) - base
    diag_gains = (
        _n_log_n(counts.diagonal() + next_counts + prev_counts + self_count)
        - base.diagonal()
    )
    gains = (
        row_gains.sum(axis=1)
        + col_gains.sum(axis=0)
        - row_gains.diagonal()
        - col_gains.diagonal()
        + diag_gains
    )
    for marginals, word_counts in (
        (counts.sum(axis=1), next_counts),
        (counts.sum(axis=0), prev_counts),
    ):
        gains -= _n_log_n(marginals + word_counts.sum() + self_count) - _n_log_n(
            marginals
        )
    return gains


def fit_exchange_clusters(bigrams: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Assign each word a class from 1 to ``classes``, given a square matrix of bigram counts.

    Classes are initialised round-robin in frequency order. Stops early if a sweep moves no word.
    """
    frequency = bigrams.sum(axis=1)
    order = 1 + np.argsort(-frequency[1:], kind="stable")
    assignments = np.full(len(bigrams), BOUNDARY_CLASS)
    assignments[order] = 1 + np.arange(len(order)) % classes
    counts = count_class_bigrams(bigrams, assignments, classes)

    def update_counts(
        class_id: int,
        next_counts: np.ndarray,
        prev_counts: np.ndarray,
        self_count: float,
    ) -> None:
        counts[class_id] += next_counts
        counts[:, class_id] += prev_counts
        counts[class_id, class_id] += self_count

    for _ in range(sweeps):
        previous_assignments = assignments.copy()
        for word in order[frequency[order] > 0]:
            current_class, self_count = assignments[word], float(bigrams[word, word])
            next_counts = np.bincount(assignments, bigrams[word], classes + 1)
            prev_counts = np.bincount(assignments, bigrams[:, word], classes + 1)
            next_counts[current_class] -= self_count
            prev_counts[current_class] -= self_count
            update_counts(current_class, -next_counts, -prev_counts, -self_count)
            gains = _gains(counts, next_counts, prev_counts, self_count)
            best_class = 1 + gains[1:].argmax()
            assignments[word] = (
                best_class
                if gains[best_class] > gains[current_class] + 1e-6
                else current_class
            )
            update_counts(assignments[word], next_counts, prev_counts, self_count)
        if np.array_equal(previous_assignments, assignments):
            break
    return assignments
