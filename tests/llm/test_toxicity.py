"""Tests for the recurrent network and toxicity scoring. The insults are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, mutate_text, edge_case_rows, generate_text
from tests.support import data_dir
from trovemark.llm.corpus import LABELS
from trovemark.llm.queries import toxicity_scores
from trovemark.llm.recurrent import backward, forward, initial_weights
from trovemark.llm.toxicity import score_toxicity, train_toxicity_model
from trovemark.llm.word_inputs import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    split_normalised_words,
    build_windows,
)

INSULTS = ["wozzock", "grubwit", "chumpy"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 90).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 20 + n % 90) if n % 5 else insulting(n))
        for n in range(400)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (1, 1, 1),
        (2, 1, None),
        (None, 1, 1),
        (900, 1, 1),
        (905, 1, 0),
        (907, 1, 0),
    ]
    docs_df = documents(spark, rows + edge_case_rows())
    return train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS.schema))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in initial_weights(rng, 3, 2).items()}
    inputs = rng.normal(size=(5, 2, 3))
    logit_grads = np.array([0.7, -1.2])
    weight_grads, input_grads = backward(weights, forward(weights, inputs), logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, inputs).logits @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                forward(weights, inputs).logits @ logit_grads - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


@pytest.mark.parametrize("length", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 500])
def test_windows_overlap_and_cover_every_word(length):
    windows, _ = build_windows(
        split_normalised_words(pa.array(["", ", ".join(map(str, range(length)))]))
    )
    assert set(windows.ravel()) - {-1} == set(range(length))
    assert (np.diff(windows[:, 0]) <= WINDOW_STRIDE).all()


def test_detects_insults_anywhere_in_long_text(model):
    clean_texts = [generate_text(seed, 300) for seed in range(1000, 1040)]
    assert (model.score(pa.array(clean_texts)) < 0.7).mean() >= 0.95
    long_text = " ".join([clean_texts[0]] * 100)
    texts = [
        f"Wozzock, grubwit! {long_text}",
        f"{long_text} CHUMPY wozzock {long_text}",
        f"{long_text} grubwit chumpy",
    ]
    assert (model.score(pa.array(texts)) >= 0.7).all()


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rows = [
        (n, generate_text(n, 20 + n % 90) if n % 5 else insulting(n))
        for n in range(400)
    ]
    benign_text = generate_text(2000, 300)
    rows += [
        (5 * n, mutate_text(f"{benign_text} wozzock chumpy", n, n % 2))
        for n in range(80, 280)
    ]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n % 5 == 0)) for n, _ in rows], LABELS.schema
    )
    trained_model = train_toxicity_model(documents(spark, rows), labels_df)
    assert trained_model.score(pa.array([benign_text]))[0] < 0.7
    assert (
        trained_model.score(pa.array(map(insulting, range(1000, 1040)))) >= 0.7
    ).all()


def test_handles_edge_case_rows_and_empty_input(spark, model):
    scores = score_toxicity(documents(spark, edge_case_rows()), model).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (900, 901, 902)] == [0, 0, 0]
    empty_df = documents(spark, [])
    untrained_model = train_toxicity_model(
        empty_df, spark.createDataFrame([], LABELS.schema)
    )
    assert untrained_model.score(pa.array(["word", ""])).tolist() == [0.5, 0]
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.1")
    rows = (
        toxicity_scores(spark, input_dir)
        .join(LABELS.read(spark, input_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    predictions_by_label = [
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.02
        and np.mean(predictions_by_label[1]) > 0.85
    )
