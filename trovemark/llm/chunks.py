"""Chunk-level caching, so that each distinct chunk of a corpus is tokenised only once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trovemark.llm.slabs import (
    to_list_array,
    to_string_array,
    from_lists,
    from_string_array,
    to_numpy,
)

# Pre-tokenisation pattern used by GPT-2 style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_MEMORY_BYTES = 64 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks; return them and each text's chunk offsets.

    Splits occur before a space or line feed that is definitely not followed by whitespace, and
    between an ASCII letter and a following ASCII non-letter. A match of the split pattern always
    starts at these positions, and the matches on one side do not depend on the other side.
    """
    data, text_offsets = from_string_array(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_non_space = np.logical_and.reduce(
        [data > 0x20, *(data != lead for lead in _UNICODE_SPACE_LEAD_BYTES)]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return to_string_array(data, split_offsets, pa.string()), np.searchsorted(
        split_offsets, text_offsets
    )


class CachingChunkEncoder:
    """Encodes full texts, calling ``encode`` only for chunks that are not cached.

    ``encode`` must split on ``SPLIT_PATTERN``. The cache has a fixed size limit; once exceeded, it
    is reset to the chunks of the latest batch.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        input_indices = to_numpy(
            pc.index_in(self._known, distinct_chunks).fill_null(-1)
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(distinct_chunks.take(misses))]
            )
            self._known = pa.concat_arrays([self._known, distinct_chunks.take(misses)])
        ids = self._ids.take(cache_indices)
        if self._known.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._known, self._ids = distinct_chunks, ids
        return ids

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        ids, id_offsets = from_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(ids, id_offsets[chunk_offsets])
