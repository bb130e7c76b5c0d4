"""Toxicity scoring with a recurrent network applied to every sliding window of each text.

Labels are document-level, but often only a few words are toxic. A text's score is therefore the
maximum over its windows, and training uses the windows that currently score highest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.llm.corpus import get_valid_labels, texts
from trovemark.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    initial_weights,
    sigmoid,
)
from trovemark.llm.shingles import SimilarityConfig, compute_shingle_sets
from trovemark.llm.slabs import Columns, WorkerBroadcast, map_batches
from trovemark.llm.word_inputs import (
    EMBEDDING_DIM,
    NUM_FEATURES,
    INPUT_DIM,
    SubwordFeatures,
    feature_statistics,
    split_normalised_words,
    build_windows,
    build_word_inputs,
)
from trovemark.operators.joins import broadcast_if_small

_WINDOWS_PER_CHUNK = 512
_TEXTS_PER_BATCH = 64
_ROUNDS = 3
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.1
_DECAY = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Trained network weights, with per-feature embeddings and statistics."""

    weights: Weights
    embeddings: np.ndarray
    statistics: np.ndarray

    def score(self, batch: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        words = split_normalised_words(batch)
        scores = np.zeros(len(batch))
        if len(words.codes):
            subwords, (windows, offsets) = SubwordFeatures.of(
                words.distinct
            ), build_windows(words)
            inputs = build_word_inputs(
                subwords, self.embeddings, self.statistics[:, subwords.features]
            )
            logits = _logits(self.weights, inputs, windows)
            has_words = np.diff(offsets) > 0
            scores[has_words] = sigmoid(
                np.maximum.reduceat(logits, offsets[:-1][has_words]).astype(float)
            )
        return scores


def _pad_inputs(inputs: np.ndarray) -> np.ndarray:
    """Append a row of zeros for the padding index -1."""
    return np.ascontiguousarray(
        np.vstack([inputs, np.zeros((1, INPUT_DIM), np.float32)])
    )


def _logits(weights: Weights, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    inputs, chunk_starts = _pad_inputs(inputs), range(
        0, len(windows), _WINDOWS_PER_CHUNK
    )
    chunks = (
        inputs.take(windows[start : start + _WINDOWS_PER_CHUNK].T, axis=0)
        for start in chunk_starts
    )
    return np.concatenate([forward(weights, chunk).logits for chunk in chunks])


class _Trainer:
    """Fits a model to labelled texts.

    Feature counts are leave-one-out: a training text is excluded from the counts behind its own
    inputs. This prevents target leakage, so the network sees statistics as it will on unseen texts.
    """

    def __init__(self, sample: pa.Array, labels: np.ndarray, hidden: int) -> None:
        self.random = np.random.default_rng(0)
        self.weights = initial_weights(self.random, INPUT_DIM, hidden)
        self.embeddings = np.zeros((NUM_FEATURES, EMBEDDING_DIM), np.float32)
        self.optimiser = Adam(self.weights)

        words = split_normalised_words(sample)
        windows, offsets = build_windows(words)
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        self.spelling = SubwordFeatures.of(words.distinct)
        self.labels = labels[nonempty_indices]
        self.windows = [windows[offsets[i] : offsets[i + 1]] for i in nonempty_indices]
        self.texts = np.bincount(self.labels, minlength=2)
        self.holders = np.zeros((2, NUM_FEATURES), np.int32)
        for label, text_windows in zip(self.labels, self.windows):
            self.holders[
                label, self.spelling.take(text_windows[text_windows >= 0]).features
            ] += 1

    def inputs(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[SubwordFeatures, np.ndarray, np.ndarray]:
        """Return the subword features, word inputs and reindexed windows for ``windows``."""
        is_word, reindexed = windows >= 0, windows.copy()
        word_label_keys, reindexed[is_word] = np.unique_inverse(
            (2 * windows + labels[:, None])[is_word]
        )
        subwords = self.spelling.take(word_label_keys // 2)
        feature_labels = np.repeat(word_label_keys % 2, np.diff(subwords.bounds))
        clean_counts, toxic_counts = self.holders[:, subwords.features]
        statistics = feature_statistics(
            clean_counts - (1 - feature_labels),
            toxic_counts - feature_labels,
            self.texts,
        )
        return (
            subwords,
            build_word_inputs(subwords, self.embeddings, statistics),
            reindexed,
        )

    def worst_windows(self, trained: bool) -> np.ndarray:
        """Return each text's most toxic window, by logit if ``trained``, else by feature log-odds."""
        top_windows = []
        for start in range(0, len(self.labels), _WINDOWS_PER_CHUNK):
            chunk = self.windows[start : start + _WINDOWS_PER_CHUNK]
            window_counts = list(map(len, chunk))
            labels = np.repeat(
                self.labels[start : start + _WINDOWS_PER_CHUNK], window_counts
            )
            _, inputs, windows = self.inputs(np.vstack(chunk), labels)
            if trained:
                window_scores = _logits(self.weights, inputs, windows)
            else:
                log_odds = _pad_inputs(inputs)[:, 2 * EMBEDDING_DIM : -1 : 2].sum(
                    axis=1
                )
                window_scores = np.exp(log_odds)[windows].sum(axis=1)
            scores_by_text = np.split(window_scores, np.cumsum(window_counts)[:-1])
            top_windows += [
                text_windows[scores.argmax()]
                for text_windows, scores in zip(chunk, scores_by_text)
            ]
        return np.array(top_windows)

    def step(self, windows: np.ndarray, labels: np.ndarray, lr_scale: float) -> None:
        subwords, inputs, windows = self.inputs(windows, labels)
        activations = forward(self.weights, _pad_inputs(inputs)[windows.T])
        logit_grads = ((sigmoid(activations.logits) - labels) / len(labels)).astype(
            np.float32
        )
        weight_grads, input_grads = backward(self.weights, activations, logit_grads)
        self.optimiser.step(weight_grads, _LEARNING_RATE * lr_scale, _DECAY)

        word_grads = np.zeros((len(inputs) + 1, 2 * EMBEDDING_DIM), np.float32)
        np.add.at(word_grads, windows.T, input_grads[..., : 2 * EMBEDDING_DIM])
        lengths = np.diff(subwords.bounds)
        feature_grads = np.repeat(
            word_grads[:-1, EMBEDDING_DIM:] / (lengths[:, None] - 1), lengths, axis=0
        )
        feature_grads[subwords.bounds[:-1]] = word_grads[:-1, :EMBEDDING_DIM]
        update = (-_EMBEDDING_LEARNING_RATE * lr_scale * feature_grads).astype(
            np.float32
        )
        np.add.at(self.embeddings, subwords.features, update)

    def fit(self, steps: int) -> ToxicityModel:
        if self.texts.all():
            # Weight the sampling so batches are 25% toxic on average, however rare the class is.
            sampling_probs = (
                np.array([0.75, 0.25])[self.labels] / self.texts[self.labels]
            )
            for step in range(steps):
                if step % -(-steps // _ROUNDS) == 0:
                    top_windows = self.worst_windows(trained=step > 0)
                batch_indices = self.random.choice(
                    len(top_windows), _TEXTS_PER_BATCH, p=sampling_probs
                )
                # Permute the words of every other window to reduce overfitting.
                windows = top_windows[batch_indices]
                windows[::2] = self.random.permuted(windows[::2], axis=1)
                self.step(windows, self.labels[batch_indices], 1 - step / steps)
        else:
            self.weights["output"][:] = 0
            self.weights["offset"][:] = np.log(
                (self.texts[1] + 1) / (self.texts[0] + 1)
            )
        statistics = feature_statistics(*self.holders, self.texts)
        return ToxicityModel(self.weights, self.embeddings, statistics)


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop duplicates and most near-duplicates by keeping one text per label and min shingle hash.

    Duplicates would leak their label to each other through the counts of harmless words, and be
    overrepresented in training batches.
    """
    shingle_sets = compute_shingle_sets(
        sample["text"].combine_chunks(), SimilarityConfig().words
    )
    dedup_keys = zip(
        sample["label"].to_pylist(),
        (shingles[:1].tobytes() for shingles in shingle_sets),
    )
    index_by_key = {key: index for index, key in enumerate(dedup_keys)}
    return sample.take(np.array(sorted(index_by_key.values()), np.int64))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2000,
    max_text_length: int = 20_000,
    hidden: int = 8,
    steps: int = 300,
) -> ToxicityModel:
    """Fit the network on the driver, using a bounded sample of documents with a ``toxic`` label.

    The sample has at most ``texts_per_label`` texts per class, selected by a hash of their ids,
    and excludes texts longer than ``max_text_length`` characters. Null and conflicting labels are
    ignored, and duplicate rows and texts count once. If either class is missing, the model
    predicts the smoothed toxic base rate for every text that contains words.
    """
    valid_labels = get_valid_labels(labels, "toxic")
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    clean_labels, toxic_labels = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(*hash_order)
        .limit(texts_per_label)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(
        clean_labels.union(toxic_labels), 2 * texts_per_label
    )
    labelled_docs = texts(docs).join(sampled_labels, "doc_id")
    unique_docs = labelled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    raw_sample = (
        unique_docs.filter(F.length("text") <= max_text_length)
        .toArrow()
        .sort_by("doc_id")
    )
    sample = _deduplicate_sample(raw_sample)
    return _Trainer(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), hidden
    ).fit(steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null or empty text, or text with no letters or digits, scores 0. There is no shuffle, so
    null ids and duplicate rows pass through.
    """
    broadcast_model = WorkerBroadcast(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"score": broadcast_model.get().score(batch["text"])}

    return map_batches(texts(docs), score_batch, "doc_id bigint, score double")
