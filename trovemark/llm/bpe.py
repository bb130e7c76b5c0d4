"""Byte-level BPE encoding and decoding of a corpus using a token-to-rank vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.llm.chunks import SPLIT_PATTERN, CachingChunkEncoder
from trovemark.llm.corpus import texts
from trovemark.llm.merge_tree import PairRanks, merge_pieces
from trovemark.llm.slabs import (
    Columns,
    WorkerBroadcast,
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    from_lists,
    from_string_array,
    map_batches,
    to_numpy,
)

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def text_encoder(ranks: Ranks) -> CachingChunkEncoder:
    """Build an encoder that maps an array of texts to an array of token id lists."""
    pair_ranks = PairRanks(ranks)
    tokens = _tokens_by_id(ranks)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        matches = pa.array(
            list(map(pretokenize, to_numpy(chunks))), pa.list_(pa.string())
        )
        pieces, piece_offsets = from_lists(matches)
        # Encode a piece found in the vocabulary as one token, even if no merges would produce it.
        piece_ids = to_numpy(
            pc.index_in(pieces.cast(pa.binary()), tokens).fill_null(-1)
        )
        merged_ids, offsets = merge_pieces(
            *from_string_array(pieces.filter(piece_ids < 0)), pair_ranks
        )
        lengths = np.ones(len(pieces), np.int64)
        lengths[piece_ids < 0] = np.diff(offsets)
        ids = np.repeat(piece_ids, lengths)
        ids[ids < 0] = merged_ids
        return to_list_array(ids, lengths_to_offsets(lengths)[piece_offsets])

    return CachingChunkEncoder(encode_chunks)


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode the full text of each row, returning ``doc_id`` and the token ``ids``.

    Each match of the split pattern is encoded independently, with no special tokens. Null and
    empty texts produce no tokens. There is no shuffle, so null ids and duplicate rows pass through.
    """
    encoder = WorkerBroadcast(docs.sparkSession, ranks, text_encoder)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"ids": encoder.get()(batch["text"])}

    return map_batches(texts(docs), encode_batch, "doc_id bigint, ids array<int>")


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    The result is binary because a partial token sequence can end inside a character. Null ``ids``
    decode to empty bytes; an out-of-vocabulary id raises an error.
    """
    vocabulary = WorkerBroadcast(encoded_df.sparkSession, ranks, _tokens_by_id)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids, id_offsets = from_lists(batch["ids"])
        tokens = vocabulary.get().take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, byte_offsets = from_string_array(tokens)
        return {"decoded": to_string_array(data, byte_offsets[id_offsets], pa.binary())}

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_batches(
        ids_df, decode_batch, "doc_id bigint, ids array<int>, decoded binary"
    )
