"""Tests for exact deduplication."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    Rows,
    documents,
    edge_case_rows,
    generate_text,
    count_by_columns,
)
from tests.support import assert_same_rows
from trovemark.llm import exact_dedup
from trovemark.llm.exact_dedup import DigestCollision, find_exact_duplicates
from trovemark.llm.queries import exact_copies
from trovemark.sql_definitions import load_sql_definition

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force(rows: Rows) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        rank = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((rank, doc_id))
    for normalized_text, group in groups.items():
        ids = [doc_id for _, doc_id in sorted(group, key=lambda row: row[0])]
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), not i, digest)
            for i, member_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (5, 2), (10, 3)])
def test_groups_are_independent_of_partition_count_and_fan_in(
    spark, partitions, fan_in
):
    rows = edge_case_rows() + [
        (n, generate_text(n % 7, 5) + " " * (n % 3)) for n in range(60)
    ]
    rows += [(n, "a crowd") for n in range(100, 200)] + [
        (None, "a crowd"),
        (1000, "A crowd"),
    ]
    actual_df = find_exact_duplicates(
        documents(spark, rows, partitions), fan_in, run_records=20
    )
    assert count_by_columns(actual_df, *COLUMNS) == brute_force(rows)


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = conn.sql(
            load_sql_definition("groups_of_equal_texts")
        ).to_arrow_table()
    assert_same_rows(exact_copies(spark, sample), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, " a")])
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(bytes(32)))
    assert set(count_by_columns(find_exact_duplicates(docs), "doc_id", "keep_id")) == {
        (1, 3),
        (2, 2),
        (3, 3),
    }
    monkeypatch.setattr(exact_dedup, "_witness", lambda text: F.lit(0).cast("bigint"))
    with pytest.raises(DigestCollision):
        find_exact_duplicates(docs)


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
