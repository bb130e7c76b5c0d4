"""Tests for exchange clustering and the class-based language model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from trovemark.llm.class_lm import DISCOUNT, score_texts, train_class_model
from trovemark.llm.queries import language_model_scores
from trovemark.llm.word_classes import (
    count_class_bigrams,
    fit_exchange_clusters,
    log_likelihood,
)


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(1).poisson(2, (14, 14)).astype(float) ** 2
    class_of = fit_exchange_clusters(bigrams, classes=3, sweeps=50)
    fitted_score = log_likelihood(count_class_bigrams(bigrams, class_of, 3))
    for word in range(1, 14):
        for target_class in (1, 2, 3):
            reassigned = np.where(np.arange(14) == word, target_class, class_of)
            assert (
                log_likelihood(count_class_bigrams(bigrams, reassigned, 3))
                <= fitted_score + 1e-5
            )


def test_learned_classes_match_parts_of_speech(spark):
    rng = random.Random(2)
    pos_groups = [
        ["a", "the", "one"],
        ["cat", "dog", "owl", "elk"],
        ["runs", "sleeps", "eats"],
    ]
    rows = [(n, " ".join(map(rng.choice, pos_groups * 3))) for n in range(100)]
    model = train_class_model(documents(spark, rows), classes=3, endings=4)
    actual = [
        model.classes.class_of[model.classes.lexicon.look_up(pa.array(words))[0]]
        for words in pos_groups
    ]
    assert sorted(tuple(set(classes)) for classes in actual) == [(1,), (2,), (3,)]
    scored_df = score_texts(
        documents(spark, [(1, "the owl eats"), (2, "eats owl the")]), model
    )
    fluent_perplexity, garbled_perplexity = (
        row.perplexity for row in scored_df.orderBy("doc_id").collect()
    )
    assert fluent_perplexity < 5 and garbled_perplexity > 100


@pytest.mark.parametrize("listed_words", [20, 100_000])
def test_scores_match_per_word_reference(spark, listed_words):
    train_rows = edge_case_rows() + [(n, generate_text(n, 40)) for n in range(30)]
    rows = train_rows + [(100, generate_text(100, 80) + " Unseen unseen")]
    model = train_class_model(documents(spark, train_rows), 5, 20, 16, listed_words)
    counts = Counter(word for _, text in train_rows for word in split_words(text))
    num_tokens = counts.total() + len(train_rows)
    assert (model.tokens, model.types) == (num_tokens, len(counts) + 1)

    classes = model.classes
    vocab = sorted({w for _, text in rows for w in split_words(text)})
    class_of = dict(
        zip(vocab, classes.class_of[classes.lexicon.look_up(pa.array(vocab))[0]])
    )
    emission_mass = classes.unknown.copy()
    for word, count in counts.items():
        emission_mass[class_of[word]] += count - DISCOUNT
    assert emission_mass[1:] == pytest.approx(classes.mass[1:])
    assert classes.transitions.sum(axis=1) == pytest.approx(1)

    def compute_expected(doc_id: int | None, text: str | None) -> tuple:
        words = split_words(text)
        class_ids = [0, *map(class_of.get, words), 0]
        train_counts = [*(counts[word] for word in words), len(train_rows)]
        probs = [
            classes.transitions[pair] for pair in zip(class_ids, class_ids[1:])
        ] + [
            (count - DISCOUNT if count else classes.unknown[class_id])
            / classes.mass[class_id]
            for class_id, count in zip(class_ids[1:-1], train_counts)
        ]
        base_score = sum(
            math.log10((count + 0.1) / (num_tokens + 0.1 * (len(counts) + 2)))
            for count in train_counts
        )
        return (
            doc_id,
            len(train_counts),
            sum(map(bool, train_counts)),
            base_score,
            sum(map(math.log10, probs)),
        )

    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[3]

    scored_df = score_texts(documents(spark, rows), model).drop("perplexity")
    actual_rows = sorted(map(tuple, scored_df.collect()), key=sort_key)
    for actual, expected in zip(
        actual_rows,
        sorted((compute_expected(*row) for row in rows), key=sort_key),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_model_beats_baseline_on_held_out_documents(spark, sample):
    rows = language_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.95 * len(held_out)


def test_empty_tables(spark):
    model = train_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
