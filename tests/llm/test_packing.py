"""Tests for the bin packing plan and for packing documents into sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_rows, generate_text, count_by_columns
from trovemark.llm.bin_plan import plan_bins
from trovemark.llm.chunks import resolve_tokenizer_path
from trovemark.llm.configurations import solve_configuration_lp
from trovemark.llm.packing import assemble_sequences, pack_documents
from trovemark.llm.queries import PACKING_TOKENIZER, packed_pieces


def validate_and_count_bins(
    counts: Counter, capacity: int, groups: int, small: int
) -> int:
    """Assert that the plan places each item once and overfills no bin, and return its bin count."""
    plan = plan_bins(counts, capacity, groups, small)
    placed = Counter()
    for bins in plan:
        assert (
            0
            <= bins.free
            == capacity - sum(length * count for length, count in bins.contents)
        )
        for length, count in bins.contents:
            placed[length] += count * bins.number
    assert placed == counts
    return sum(bins.number for bins in plan)


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_item(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 120)
    counts = Counter(
        {rng.randint(1, capacity): 10 ** rng.randrange(12) for _ in range(seed)}
    )
    validate_and_count_bins(
        counts, capacity, rng.randint(1, 20), rng.randrange(capacity)
    )


def test_configuration_lp_beats_best_fit_on_adversarial_input():
    counts = Counter({51: 600, 27: 600, 26: 600, 23: 1200})
    assert validate_and_count_bins(counts, 100, groups=5, small=100) == 1100
    assert validate_and_count_bins(counts, 100, groups=5, small=10) == 900


def test_configuration_lp_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, bin_counts = solve_configuration_lp(sizes, demand, 100)
    assert (
        bin_counts @ patterns == pytest.approx(demand)
        and (patterns @ sizes <= 100).all()
    )
    assert bin_counts.sum() == pytest.approx(452.25)


def expected_pieces(rows: list, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize("tokenizer", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_are_split_and_packed(spark, tokenizer):
    rows = edge_case_rows() + [(n, generate_text(n, n % 50)) for n in range(200)]
    rows += [(1000 + n, " a" * n) for n in (62, 63, 64, 127)] + [(2000, "crowd")] * 100
    pieces_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(tokenizer), 64, end_id=2
    )
    actual = count_by_columns(pieces_df, "doc_id", "piece", "start", "length", "ids")
    assert actual == Counter(expected_pieces(rows, tokenizer, 64))
    pieces = pieces_df.collect()
    assert all(0 < length <= 64 for length in sequence_lengths(pieces))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_sample_is_packed_with_high_utilization(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = expected_pieces(
        list(zip(table["doc_id"], table["text"])), PACKING_TOKENIZER, 1024
    )
    pieces = packed_pieces(spark, sample).collect()
    assert sorted(p[:5] for p in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.995 * 1024


def test_empty_table(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    assert pack_documents(documents(spark, []), path, 64, end_id=2).collect() == []
