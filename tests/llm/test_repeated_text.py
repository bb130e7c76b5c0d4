"""Tests for deduplication of lines, paragraphs and passages."""

from __future__ import annotations

import random

from tests.llm.corpora import (
    Rows,
    documents,
    edge_case_rows,
    generate_text,
    count_by_columns,
    split_words,
)
from trovemark.llm.repeated_text import TextDedupConfig, remove_repeats

LINE_DEDUP_CONFIG = TextDedupConfig(passage_words=None, least_words=1)


def deduplicate_and_verify(
    spark,
    rows: Rows,
    config: TextDedupConfig = TextDedupConfig(),
    num_partitions: int = 3,
) -> dict[int, str]:
    """Return deduplicated texts by ID, asserting each is the original minus the reported spans."""
    result_df = remove_repeats(documents(spark, rows, num_partitions), config)
    originals = dict(rows)
    texts = {}
    for doc_id, text, removed_spans, removed_chars in result_df.collect():
        removed_offsets = {
            offset for start, end in removed_spans for offset in range(start, end)
        }
        assert text == "".join(
            c for i, c in enumerate(originals[doc_id]) if i not in removed_offsets
        )
        assert removed_chars == len(removed_offsets)
        texts[doc_id] = text
    return texts


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_line() -> str:
        text = generate_text(seed := rng.choice([0, rng.randrange(150)]), 1 + seed % 6)
        return rng.choice(
            [text, text.capitalize(), f" {text}\r", text.replace(" ", " \t")]
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(1, 9))))
        for n in range(80)
    ]
    seen = set()
    expected = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in rows:
        for tokens in (tuple(split_words(line)) for line in text.split("\n")):
            if tokens not in seen:
                seen.add(tokens)
                expected[doc_id].append(tokens)
    for num_partitions in (1, 7):
        for doc_id, text in deduplicate_and_verify(
            spark, rows, LINE_DEDUP_CONFIG, num_partitions
        ).items():
            assert [
                tuple(split_words(line)) for line in text.split("\n") if line
            ] == expected[doc_id]


def test_deduplicates_by_paragraph_when_enabled(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "e\n \nA\nb c\n\nc")]
    config = TextDedupConfig(paragraphs=True, passage_words=None, least_words=1)
    assert deduplicate_and_verify(spark, rows, config) == {
        1: "a b\nc\n\nd",
        2: "e\n \nc",
    }


def test_inline_duplicate_passage_is_kept_only_in_first_document(spark):
    rows = [
        (
            n,
            f"{generate_text(100 + n, n)} <{n} {generate_text(n % 10, 50)} {n}> {generate_text(200 + n, 30)}",
        )
        for n in range(40)
    ]
    texts = deduplicate_and_verify(spark, rows)
    for doc_id, original in rows:
        prefix, rest = texts[doc_id].split(f"<{doc_id} ")
        remaining_passage, suffix = rest.split(f"{doc_id}> ")
        assert original.startswith(prefix + "<") and original.endswith("> " + suffix)
        assert (
            len(remaining_passage.split()) <= 10
            if doc_id >= 10
            else texts[doc_id] == original
        )


def test_short_duplicate_lines_are_kept_unless_they_form_a_long_span(spark):
    short_lines = "\n".join(generate_text(n, 8) for n in range(6))
    rows = [
        (1, f"Contents\n{short_lines}"),
        (2, "Contents\nown"),
        (3, f"mine\n{short_lines}\nyours"),
    ]
    assert deduplicate_and_verify(spark, rows) == {**dict(rows), 3: "mine\nyours"}


def test_removes_duplicates_within_a_document(spark):
    passage = generate_text(1, 60)
    assert deduplicate_and_verify(spark, [(1, f"{passage}\nand\n{passage}")]) == {
        1: f"{passage}\nand"
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(spark, edge_case_rows())
    assert count_by_columns(
        remove_repeats(docs_df), "doc_id", "text"
    ) == count_by_columns(docs_df, "doc_id", "text")
    passage = generate_text(1, 60)
    assert deduplicate_and_verify(spark, [(None, passage), (5, passage)]) == {
        None: "",
        5: passage,
    }
    assert remove_repeats(documents(spark, [(1, None)])).collect() == [(1, None, [], 0)]
    assert remove_repeats(documents(spark, [])).collect() == []
