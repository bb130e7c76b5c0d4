"""Tests for the quality classifier and per-site shrinkage. Low-quality documents are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_text, count_by_columns
from trovemark.llm.corpus import DOCUMENTS, LABELS
from trovemark.llm.quality import extract_host, extract_section, shrink_by_site
from trovemark.llm.queries import classify_quality_by_source

EVIDENCE_SCHEMA = "host string, path string, evidence double"


def make_site_rows(host: str, path: str, num_good: int, num_poor: int) -> list[tuple]:
    """Build rows for a site's high- and low-quality documents, plus one with neutral evidence."""
    return [
        (host, path, evidence)
        for evidence in [6.0] * num_good + [-6.0] * num_poor + [0.0]
    ]


def test_site_prior_resolves_ambiguous_documents_and_sparse_sites_are_shrunk(spark):
    rows = (
        make_site_rows("fine", "a", 95, 5)
        + make_site_rows("spam", "a", 5, 95)
        + make_site_rows("tiny", "a", 2, 0)
    )
    rows += make_site_rows("mixed", "news", 90, 10) + make_site_rows(
        "mixed", "tags", 10, 90
    )
    rows += (
        make_site_rows("fine", "new", 0, 0)
        + make_site_rows("spam", "new", 0, 0)
        + make_site_rows("new", "new", 0, 0)
    )
    actual = shrink_by_site(spark.createDataFrame(rows, EVIDENCE_SCHEMA)).collect()
    neutral_scores = {
        (row.host, row.path): row.score for row in actual if not row.evidence
    }
    assert neutral_scores["new", "new"] == pytest.approx(0.5)
    assert (
        neutral_scores["spam", "a"]
        < 0.1
        < 0.5
        < neutral_scores["tiny", "a"]
        < 0.9
        < neutral_scores["fine", "a"]
    )
    assert (
        neutral_scores["mixed", "tags"] < 0.2 and neutral_scores["mixed", "news"] > 0.8
    )
    assert neutral_scores["spam", "new"] < 0.2 and neutral_scores["fine", "new"] > 0.8
    assert all(
        (row.score > 0.5) == (row.evidence > 0) for row in actual if row.evidence
    )


def test_sampling_noise_between_sites_has_little_effect_on_scores(spark):
    rng = random.Random(1)
    good_counts = [rng.binomialvariate(20, 0.7) for _ in range(200)]
    sites = [
        make_site_rows(f"h{n // 4}", f"p{n}", num_good, 20 - num_good)
        for n, num_good in enumerate(good_counts)
    ]
    rows = [row for site_rows in sites for row in site_rows]
    actual = (
        shrink_by_site(spark.createDataFrame(rows, EVIDENCE_SCHEMA))
        .filter("evidence = 0")
        .collect()
    )
    assert all(abs(row.score - 0.5) < 0.1 for row in actual)


def test_duplicates_do_not_bias_site_prior_or_classifier(spark):
    rows = [
        (n, generate_text(n, 30 + n) if n % 4 else "BUY NOW $$$ " * (n + 9))
        for n in range(60)
    ]

    def compute_scores(num_copies: int) -> dict[int, float]:
        input_rows = rows + [(60 * n, rows[0][1]) for n in range(1, num_copies)]
        labels = [(n, int(n % 4 > 0), 0) for n, _ in input_rows]
        labels_df = spark.createDataFrame(labels, LABELS.schema)
        predictions = classify_quality_by_source(
            documents(spark, input_rows), labels_df
        ).collect()
        assert len(predictions) == len(input_rows)
        return {row.doc_id: row.score for row in predictions if row.doc_id < 60}

    assert compute_scores(500) == pytest.approx(compute_scores(1))


def test_held_out_accuracy(spark, sample):
    labels_df = LABELS.read(spark, sample)
    predictions_df = classify_quality_by_source(
        DOCUMENTS.read(spark, sample), labels_df.filter("doc_id % 2 = 0")
    )
    rows = predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    keep_rates = [
        np.mean([row.kept for row in rows if row.quality == label]) for label in (0, 1)
    ]
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.98


def test_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 30 + n) if n % 4 else "BUY NOW $$$ " * (n + 9))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0), None) for n in range(40)]
    labels += [(1, 0, 0), (None, 0, 0), (2, None, 0)]
    docs = documents(spark, rows + edge_case_rows())
    labels_df = spark.createDataFrame(labels, LABELS.schema)
    counts = count_by_columns(
        classify_quality_by_source(docs, labels_df), "doc_id", "kept"
    )
    assert counts.total() == docs.count() and all(
        counts[n, n % 4 > 0] for n in range(80)
    )
    assert (
        counts[900, False] == counts[901, False] == counts[902, False] == 1
        and counts[907, True] == 2
    )


def test_empty_tables(spark):
    empty_labels_df = spark.createDataFrame([], LABELS.schema)
    assert (
        classify_quality_by_source(documents(spark, []), empty_labels_df).collect()
        == []
    )
    predictions_df = classify_quality_by_source(
        documents(spark, [(1, "a b"), (2, ""), (3, "c")]), empty_labels_df
    )
    assert set(count_by_columns(predictions_df, "doc_id", "kept")) == {
        (1, True),
        (2, False),
        (3, True),
    }


def test_extracts_host_and_section_from_urls(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=y",
        "http://m.example.net/page",
        "not a url",
        None,
    ]
    urls_df = spark.createDataFrame(zip(urls), "url string")
    assert urls_df.select(extract_host("url"), extract_section("url")).collect() == [
        ("example.org", "en"),
        ("example.net", ""),
        (None, None),
        (None, None),
    ]
