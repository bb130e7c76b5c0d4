"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each document independently. The scores are summed by host and by path within
the host, giving each group a beta posterior for its rate of good documents: hosts are shrunk
towards the corpus, and paths towards their host. Shrinkage strength is estimated from the observed
variance between groups, so hosts and paths have no effect when they do not differ. The path
posterior then replaces the corpus-wide rate as each document's prior.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.llm.corpus import select_with_text_key, get_valid_labels
from trovemark.llm.slabs import Columns, to_list_array, map_batches, to_numpy
from trovemark.llm.text_signals import SIGNALS, SignalClassifier, compute_text_signals
from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import materialise

# Minimum and maximum prior strength for a host or path, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e9)
# Clip priors this far from 0 and 1 so that strong document evidence can outweigh any site prior.
_PROBABILITY_EPSILON = 0.01
_DOC_SITE_SCHEMA = "doc_id bigint, text_key bigint, host bigint, path bigint"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if absent."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def extract_section(url: Column | str) -> Column:
    """Return the first directory of the URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _compute_signals(slab: pa.RecordBatch) -> Columns:
    signals = compute_text_signals(slab["text"])
    return {
        "signals": to_list_array(
            signals.ravel(), np.arange(len(slab) + 1) * len(SIGNALS)
        )
    }


def _to_signal_matrix(signals: pa.ListArray) -> np.ndarray:
    return to_numpy(signals.flatten()).reshape(-1, len(SIGNALS))


def _fit_classifier(
    features: DataFrame, labels: DataFrame, max_rows: int
) -> SignalClassifier:
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        get_valid_labels(labels, "quality").orderBy(*hash_order).limit(max_rows)
    )
    labelled = features.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
    training_rows = labelled.groupBy("doc_id", "label").agg(
        F.max("signals").alias("signals")
    )
    sample = training_rows.toArrow()
    signals = _to_signal_matrix(sample["signals"].combine_chunks())
    targets = sample["label"].to_numpy()
    _, unique_indices = np.unique(
        np.column_stack([signals, targets]), axis=0, return_index=True
    )
    return SignalClassifier.fit(signals[unique_indices], targets[unique_indices])


def _aggregate_totals(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(prefix + name) for name in ("docs", "good"))
    return df.groupBy(*keys).agg(*sums)


def _estimate_prior_strength(
    groups: DataFrame, parent_docs: Column, parent_good: Column
) -> float:
    """Estimate the parent prior's strength, as a document pseudo-count, by the method of moments.

    Under a beta prior of strength s, a group's expected dispersion is the sampling variance plus
    1 / (s + 1) of the parent's variance for each document after the first.
    """
    n_docs = F.col("docs")
    parent_rate = parent_good / parent_docs
    variance = parent_rate * (1 - parent_rate) * (1 - n_docs / parent_docs)
    dispersion = n_docs * (F.col("good") / n_docs - parent_rate) ** 2
    excess, max_excess = groups.agg(
        F.sum(dispersion - variance), F.sum(variance * (n_docs - 1))
    ).first()
    if excess <= 0 or max_excess <= 0:
        return _PRIOR_STRENGTH_BOUNDS[1]
    return float(np.clip(max_excess / excess - 1, *_PRIOR_STRENGTH_BOUNDS))


def _posterior_mean(
    n_good: Column, n_docs: Column, prior: Column | float, strength: float
) -> Column:
    return (n_good + strength * prior) / (n_docs + strength)


def _log_odds(probability: Column) -> Column:
    probability = F.greatest(
        F.least(probability, F.lit(1 - _PROBABILITY_EPSILON)),
        F.lit(_PROBABILITY_EPSILON),
    )
    return F.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def shrink_by_site(scored: DataFrame, dedup_key: str | None = None) -> DataFrame:
    """Add posteriors and ``score`` to materialised rows with ``host``, ``path`` and ``evidence``.

    ``evidence`` is a classifier's log odds. Priors are leave-one-out to avoid double counting: a
    path's prior uses the host's other paths, and a document's prior uses the path's other documents.
    Rows within a path that share a value in the ``dedup_key`` column count as one document.
    """
    scored = scored.withColumn("document_score", _sigmoid(F.col("evidence")))
    deduplicated = (
        scored.dropDuplicates(["host", "path", dedup_key]) if dedup_key else scored
    )
    observations = deduplicated.withColumns(
        {"docs": F.lit(1), "good": F.col("document_score")}
    )
    path_totals = materialise(_aggregate_totals(observations, "", "host", "path"))
    n_paths, n_docs, n_good = path_totals.agg(
        F.count("*"), F.sum("docs"), F.sum("good")
    ).first()
    site_totals = lookup(
        path_totals, _aggregate_totals(path_totals, "host_", "host"), ["host"]
    )
    corpus_rate = math.nan
    host_strength = math.nan
    path_strength = math.nan
    if n_paths:
        corpus_rate = n_good / n_docs
        host_strength = _estimate_prior_strength(
            _aggregate_totals(path_totals, "", "host"), F.lit(n_docs), F.lit(n_good)
        )
        path_strength = _estimate_prior_strength(
            site_totals, F.col("host_docs"), F.col("host_good")
        )

    n_docs, n_good, host_docs, host_good = map(
        F.col, ("docs", "good", "host_docs", "host_good")
    )
    path_prior = _posterior_mean(
        host_good - n_good, host_docs - n_docs, corpus_rate, host_strength
    )
    doc_prior = _posterior_mean(
        n_good - F.col("document_score"), n_docs - 1, path_prior, path_strength
    )
    return lookup(
        scored, broadcast_if_small(site_totals, n_paths), ["host", "path"]
    ).select(
        *scored.columns,
        _posterior_mean(host_good, host_docs, corpus_rate, host_strength).alias(
            "host_posterior"
        ),
        _posterior_mean(n_good, n_docs, path_prior, path_strength).alias(
            "path_posterior"
        ),
        _sigmoid(
            F.col("evidence") + _log_odds(doc_prior) - _log_odds(F.lit(corpus_rate))
        ).alias("score"),
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score each row using its full text and the other documents in its ``host`` and ``path``.

    Returns ``doc_id``, ``score`` (the probability of being good), ``kept`` (``score`` is at least
    ``threshold``), the classifier's raw ``document_score``, ``host_posterior``, ``path_posterior``
    and ``text_key``. For web pages, pass ``extract_host(url)`` and ``extract_section(url)``.

    The classifier is trained on at most ``max_training_rows`` documents with a ``quality`` label,
    sampled by id hash; the posteriors cover all rows. Null and conflicting labels are ignored, and
    if there are no labels, every text containing words is kept. Null, empty or blank text scores 0.
    A null host or path is treated as its own group. Duplicate rows and exact copies each get a
    result, but count once in the training sample and in their path, so one text cannot skew a site.
    """
    keyed_docs = select_with_text_key(
        docs, host=F.xxhash64(host), path=F.xxhash64(path)
    )
    features = materialise(
        map_batches(
            keyed_docs, _compute_signals, f"{_DOC_SITE_SCHEMA}, signals array<float>"
        )
    )
    has_words = F.col("signals")[SIGNALS.index("words")] > 0
    classifier = _fit_classifier(features.filter(has_words), labels, max_training_rows)

    def score_batch(slab: pa.RecordBatch) -> Columns:
        return {"evidence": classifier.log_odds(_to_signal_matrix(slab["signals"]))}

    scored = materialise(
        map_batches(
            features.filter(has_words),
            score_batch,
            f"{_DOC_SITE_SCHEMA}, evidence double",
        )
    )
    blank_docs = features.filter(~has_words).withColumns(
        {"score": F.lit(0.0), "document_score": F.lit(0.0)}
    )
    return (
        shrink_by_site(scored, "text_key")
        .unionByName(blank_docs, allowMissingColumns=True)
        .select(
            *("doc_id", "score", (F.col("score") >= threshold).alias("kept")),
            *("document_score", "host_posterior", "path_posterior", "text_key"),
        )
    )
