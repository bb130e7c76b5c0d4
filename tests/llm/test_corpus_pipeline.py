"""Tests for the corpus pipeline stages. The low-quality documents are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    count_by_columns,
)
from tests.support import read_output_table
from trovemark.llm.corpus import DOCUMENTS, LABELS
from trovemark.operators import joins
from trovemark.sources.sinks import replace_table

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = generate_text(77, 80)
ROWS = [
    (n, generate_text(n, 150 + n) if n % 4 else "BUY NOW $$$ " * (n + 9))
    for n in range(40)
] + [
    (50, generate_text(1, 151) + "\n"),
    (51, mutate_text(generate_text(2, 152), 1, 1)),
    (52, f"{generate_text(52, 90)}\n{PASSAGE}"),
    (53, f"{generate_text(53, 90)}\n{PASSAGE}"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0), 0) for n in range(30)], LABELS.schema
    )
    replace_table(labels_df, corpus_dir, LABELS.name)
    replace_table(
        documents(spark, ROWS).select(DOCUMENTS.columns), corpus_dir, DOCUMENTS.name
    )
    return corpus_dir


@pytest.fixture(scope="module")
def run_case(spark, corpus):
    rows = {"odd": edge_case_rows(), "empty": []}
    return lambda stage, kind: STAGES[stage](
        spark, documents(spark, rows[kind]), corpus
    ).toArrow()


@pytest.mark.parametrize("kind", ["odd", "empty"])
@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, outcome, stage, kind):
    id_counts = Counter(outcome["doc_id"].to_pylist())
    if stage != "packing":
        assert outcome.column_names == documents(spark, []).columns
    if kind == "empty":
        assert not id_counts
    else:
        assert id_counts[907] == (1 if stage in ("exact_dedup", "near_dedup") else 2)
        assert id_counts[908] == 2 and id_counts[None] and id_counts[905]
        assert id_counts[900] == (stage in ("near_dedup", "packing"))


def test_each_stage_writes_expected_rows_without_broadcast_joins(
    spark, corpus, out, monkeypatch
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", -1)
    pieces_df = corpus_pipeline.run_pipeline(spark, corpus, out)
    remaining_ids = {doc_id for doc_id, _ in ROWS}
    for stage, dropped_ids in zip(
        STAGES, [set(range(0, 40, 4)), {1}, {51}, set(), set()]
    ):
        remaining_ids -= dropped_ids
        assert {
            doc_id
            for (doc_id,) in count_by_columns(
                read_output_table(spark, out, stage), "doc_id"
            )
        } == remaining_ids
    texts = {**dict(ROWS), 53: generate_text(53, 90)}
    cleaned = count_by_columns(
        read_output_table(spark, out, "substring_dedup"), "doc_id", "text", "n_chars"
    )
    assert cleaned == Counter(
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in remaining_ids
    )
    assert pieces_df.count() == len(remaining_ids)
