"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Every word is counted over the full training corpus, and the vocabulary remains a Spark DataFrame.
Clustering operates on *units*. Each frequent word is its own unit. Rare words have too little
context to be clustered individually, so they are bucketed by suffix, which also assigns a class to
unseen words. The driver therefore only needs the unit bigram counts, a fixed-size matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.llm.corpus import texts
from trovemark.llm.slabs import (
    Columns,
    WorkerBroadcast,
    to_list_array,
    map_partitions,
    map_batches,
    segment_sums,
    to_numpy,
)
from trovemark.llm.word_classes import (
    BOUNDARY_CLASS,
    count_class_bigrams,
    fit_exchange_clusters,
)
from trovemark.llm.words import hash_strings, split_words
from trovemark.operators.joins import lookup
from trovemark.runtime import materialise, materialise_to_parquet

# Absolute discount reserving mass for unseen events; additive smoothing for the unigram baseline.
DISCOUNT = 0.75
BASELINE_PRIOR = 0.1

_SUFFIX_LENGTH = 3
_MAX_LEXICON_WORD_LENGTH = 64
_MAX_BUFFERED_WORDS = 600_000
_SCORES_SCHEMA = """doc_id bigint, n_tokens bigint, n_known bigint, base double, score double,
    unlisted array<struct<word: string, times: int, if_unknown: double>>"""


def _hash_suffixes(words: pa.Array, endings: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    return (
        1
        + (hash_strings(suffixes.dictionary) % endings).astype(np.int64)[
            to_numpy(suffixes.indices)
        ]
    )


@dataclass(frozen=True)
class Lexicon:
    """The top words by descending frequency, broadcast to every task, and the word-to-unit mapping.

    Unit 0 is the text boundary, followed by the suffix buckets, then the first ``own_units`` words.
    """

    words: pa.Array
    counts: np.ndarray
    endings: int
    own_units: int

    @property
    def units(self) -> int:
        return 1 + self.endings + self.own_units

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit and count (0 if not in the lexicon) of each of the distinct ``words``."""
        input_indices = to_numpy(pc.index_in(self.words, words).fill_null(-1))
        matched_ranks = np.flatnonzero(input_indices >= 0)
        frequent_ranks = matched_ranks[matched_ranks < self.own_units]
        units = _hash_suffixes(words, self.endings)
        counts = np.zeros(len(words), np.int64)
        units[input_indices[frequent_ranks]] = 1 + self.endings + frequent_ranks
        counts[input_indices[matched_ranks]] = self.counts[matched_ranks]
        return units, counts


@dataclass(frozen=True)
class ClassParameters:
    """The fixed-size parameters of the model.

    A word's emission probability is ``(count - DISCOUNT) / mass``. The remaining mass of each
    class, ``unknown``, is assigned to the unknown word.
    """

    lexicon: Lexicon
    class_of: np.ndarray
    transitions: np.ndarray
    mass: np.ndarray
    unknown: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A trained model. The ``tokens`` and ``types`` counts include the end-of-text token."""

    classes: ClassParameters
    vocabulary: DataFrame
    documents: int
    tokens: int
    types: int


def _count_words(endings: int, slabs: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def aggregate_counts(buffer: list[tuple[pa.Array, np.ndarray]]) -> Columns:
        words, counts = zip(*buffer)
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        totals = np.bincount(
            to_numpy(dict_encoded.indices), np.concatenate(counts)
        ).astype(np.int64)
        distinct_words = dict_encoded.dictionary
        return {
            "word": distinct_words,
            "ending": _hash_suffixes(distinct_words, endings),
            "count": totals,
        }

    buffer = []
    for slab in slabs:
        words = split_words(slab["text"])
        buffer.append((words.distinct, np.bincount(words.codes)))
        if (
            sum(len(distinct_words) for distinct_words, _ in buffer)
            >= _MAX_BUFFERED_WORDS
        ):
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _most_frequent_words(vocabulary: DataFrame, top_k: int) -> pa.Table:
    """Return the top words, prefiltering by a count histogram to limit candidates per partition."""
    candidates_df = vocabulary.filter(
        F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH
    )
    count_bucket = F.floor(8 * F.log2("count"))
    running_total = 0
    for min_bucket, n_words in sorted(
        candidates_df.groupBy(count_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        if (running_total := running_total + n_words) >= top_k:
            candidates_df = candidates_df.filter(count_bucket >= min_bucket)
            break
    return candidates_df.orderBy(F.desc("count"), "word").limit(top_k).toArrow()


def _with_boundaries(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert boundary markers before, between and after the texts in a flat unit or class array."""
    return np.insert(values, offsets, BOUNDARY_CLASS)


def _count_bigrams(
    lexicon: WorkerBroadcast, slabs: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    n_units, counts = lexicon.get().units, None
    for slab in slabs:
        words = split_words(slab["text"])
        units, _ = lexicon.get().look_up(words.distinct)
        unit_sequence = _with_boundaries(units[words.codes], words.bounds)
        counts = np.zeros(n_units * n_units, np.uint32) if counts is None else counts
        np.add.at(
            counts, unit_sequence[:-1] * n_units + unit_sequence[1:], np.uint32(1)
        )
    if counts is not None:
        yield {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}


def _build_bigram_matrix(texts_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    frequent = slice(lexicon.own_units)
    pruned_lexicon = Lexicon(
        lexicon.words[frequent],
        lexicon.counts[frequent],
        lexicon.endings,
        lexicon.own_units,
    )
    count_fn = partial(
        _count_bigrams, WorkerBroadcast(texts_df.sparkSession, pruned_lexicon)
    )
    pair_counts_df = (
        map_partitions(texts_df, count_fn, "pair int, count bigint")
        .groupBy("pair")
        .sum("count")
    )
    bigrams = np.zeros(lexicon.units**2)
    for batch in pair_counts_df.toArrow().to_batches():
        bigrams[to_numpy(batch[0])] = to_numpy(batch[1])
    return bigrams.reshape(lexicon.units, -1)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(class | previous class) by absolute discounting, interpolated with P(class)."""
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    backoff_mass = DISCOUNT * np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    smoothed = np.maximum(counts - DISCOUNT, 0) + backoff_mass * unigram_probs
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def train_class_model(
    docs: DataFrame,
    classes: int = 48,
    own_units: int = 1535,
    endings: int = 1024,
    listed_words: int = 200_000,
    sweeps: int = 8,
) -> ClassModel:
    """Train on all words in ``docs``, ASCII-lowercased, plus one end-of-text token per row.

    The exchange algorithm clusters the ``own_units`` most frequent words, and ``endings`` suffix
    buckets of all other words, into ``classes`` classes. Counts for the top ``listed_words`` words
    are broadcast and the rest are joined; this does not affect scores. Frequency ties are broken
    by word. A null or empty text contributes only an end-of-text token, and duplicate rows are
    each counted. With an empty training set, every word is unknown.
    """
    texts_df = texts(docs).select("text")
    partial_counts_df = map_partitions(
        texts_df,
        partial(_count_words, endings),
        "word string, ending int, count bigint",
    )
    vocabulary = materialise(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    top_words = _most_frequent_words(vocabulary, max(listed_words, own_units))
    words = top_words["word"].combine_chunks()
    own_units = min(own_units, len(top_words))
    lexicon = Lexicon(words, top_words["count"].to_numpy(), endings, own_units)

    types_per_unit = np.zeros(lexicon.units)
    for suffix_bucket, count in vocabulary.groupBy("ending").count().collect():
        types_per_unit[suffix_bucket] = count
    types_per_unit -= np.bincount(
        top_words["ending"].to_numpy()[:own_units], minlength=lexicon.units
    )
    types_per_unit[1 + endings :] = 1

    bigrams = _build_bigram_matrix(texts_df, lexicon)
    unit_to_class = fit_exchange_clusters(bigrams, classes, sweeps)
    class_bigrams = count_class_bigrams(bigrams, unit_to_class, classes)
    class_mass = class_bigrams.sum(axis=0) + DISCOUNT
    unknown_mass = DISCOUNT * (
        np.bincount(unit_to_class, types_per_unit, classes + 1) + 1
    )
    documents = int(class_bigrams[BOUNDARY_CLASS].sum())
    return ClassModel(
        ClassParameters(
            lexicon,
            unit_to_class,
            _transition_probabilities(class_bigrams),
            class_mass,
            unknown_mass,
        ),
        vocabulary,
        documents,
        tokens=int(class_bigrams.sum()),
        types=int(types_per_unit.sum()) + (documents > 0),
    )


def _score_lexicon_words(
    shared: WorkerBroadcast, documents: int, slab: pa.RecordBatch
) -> Columns:
    """Compute each text's partial score, omitting the count terms of out-of-lexicon words."""
    model: ClassParameters = shared.get()
    words = split_words(slab["text"])
    units, counts = model.lexicon.look_up(words.distinct)
    classes = model.class_of[units]
    class_sequence = _with_boundaries(classes[words.codes], words.bounds)
    log_transitions = np.log10(model.transitions)[
        class_sequence[:-1], class_sequence[1:]
    ]
    transition_offsets = words.bounds + np.arange(len(words.bounds))

    doc_indices, word_ids, term_freqs = words.frequencies()
    doc_offsets = doc_indices.searchsorted(np.arange(len(slab) + 1))
    in_lexicon = counts > 0

    def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[word_ids] * term_freqs, doc_offsets)

    is_unlisted = ~in_lexicon[word_ids]
    unlisted = pa.StructArray.from_arrays(
        [
            words.distinct.take(word_ids[is_unlisted]),
            term_freqs[is_unlisted].astype(np.int32),
            np.log10(model.unknown)[classes[word_ids[is_unlisted]]],
        ],
        ["word", "times", "if_unknown"],
    )
    emissions = np.where(in_lexicon, counts - DISCOUNT, 1) / model.mass[classes]
    baseline_scores = sum_per_doc(
        np.log10(np.where(in_lexicon, counts + BASELINE_PRIOR, 1))
    )
    return {
        "n_tokens": np.diff(transition_offsets),
        "n_known": sum_per_doc(in_lexicon) + (documents > 0),
        "base": baseline_scores + np.log10(documents + BASELINE_PRIOR),
        "score": segment_sums(log_transitions, transition_offsets)
        + sum_per_doc(np.log10(emissions)),
        "unlisted": to_list_array(
            unlisted, doc_indices[is_unlisted].searchsorted(np.arange(len(slab) + 1))
        ),
    }


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log10 probability (``score``) and ``perplexity`` of each row's full text.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``,
    the log10 probability under a unigram model with add-0.1 smoothing. A null or empty text is a
    single end-of-text token. Rows with a null id and duplicate rows are scored like any other.
    """
    shared = WorkerBroadcast(docs.sparkSession, model.classes)
    partial_scores_df = map_batches(
        texts(docs),
        partial(_score_lexicon_words, shared, model.documents),
        _SCORES_SCHEMA,
    )
    partial_scores_df = materialise_to_parquet(
        partial_scores_df.withColumn("row_no", F.monotonically_increasing_id())
    )

    def sum_adjustment(word_value: Column, name: str) -> Column:
        return F.sum(F.col("times") * word_value).alias(f"more_{name}")

    def apply_adjustment(name: str) -> Column:
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    unlisted_df = partial_scores_df.select("row_no", F.inline("unlisted"))
    count = F.col("count")
    adjustments_df = (
        lookup(unlisted_df, model.vocabulary.select("word", "count"), ["word"])
        .groupBy("row_no")
        .agg(
            sum_adjustment(count.isNotNull().cast("int"), "n_known"),
            sum_adjustment(
                F.log10(F.coalesce(count, F.lit(0)) + BASELINE_PRIOR), "base"
            ),
            sum_adjustment(
                F.coalesce(F.log10(count - DISCOUNT), "if_unknown"), "score"
            ),
        )
    )
    log_baseline_mass = float(
        np.log10(model.tokens + BASELINE_PRIOR * (model.types + 1))
    )
    return partial_scores_df.join(adjustments_df, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        apply_adjustment("n_known").alias("n_known"),
        (apply_adjustment("base") - F.col("n_tokens") * log_baseline_mass).alias(
            "base_score"
        ),
        apply_adjustment("score").alias("score"),
        F.pow(10, -apply_adjustment("score") / F.col("n_tokens")).alias("perplexity"),
    )
