"""Exact similarity self-join of documents, using Jaccard similarity over word shingles.

1. Deduplicate identical sets into one node, and filter out nodes that cannot have a match.
2. Count shingle frequencies over the remaining nodes and sort each set by ascending frequency.
3. Group sets that share a long posting list into size-bounded families: a pivot set plus deltas.
4. Index the family prefixes and probe the posting lists, skipping blocks by position.
5. Verify each candidate family pair, deriving the members' overlaps from the pivot's.

A large cluster of near-duplicates therefore adds a few entries to a posting list instead of
thousands, and its pairs are evaluated in small matrices instead of as individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.llm.corpus import ROW_KEY, join_on_row_key, select_with_text_key
from trovemark.llm.links import (
    LINK_REPORT_SCHEMA,
    assign_components,
    report,
    reports_to_columns,
    build_pair_tiles,
)
from trovemark.llm.set_relations import IndexEntry, Family, find_candidate_pairs
from trovemark.llm.shingles import (
    SimilarityConfig,
    count_probe_hits,
    profile_sets,
    compute_shingle_sets,
)
from trovemark.llm.slabs import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    from_lists,
    map_partitions,
    map_batches,
    concat_ranges,
    to_numpy,
)
from trovemark.operators.joins import broadcast_if_small, lookup
from trovemark.runtime import materialise

_FAMILY_SETS = 512
_MAX_FAMILY_SHINGLES = 400_000
_TILE_ENTRIES = 512
_FAMILY_BODY_TYPE = (
    f"struct<{', '.join(f'{name}: array<bigint>' for name in Family._fields)}>"
)
_FAMILIES_SCHEMA = f"""family bigint, body {_FAMILY_BODY_TYPE},
    entries array<struct<token: bigint, size: bigint, lateness: bigint>>"""


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
    )


def _shared_shingles(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's shared shingles, rarest first, and its prefix length within them.

    Shingles unique to one set sort first in this order, so only their count is needed.
    """

    def shingle_batch(slab: pa.RecordBatch) -> Columns:
        return {
            "tokens": _to_list_array(
                compute_shingle_sets(slab["text"], similarity.words)
            )
        }

    node_keys = broadcast_if_small(nodes.select(*ROW_KEY, "node"), nodes.count())
    node_texts = (
        join_on_row_key(select_with_text_key(docs), node_keys)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    # Recomputing the shingle sets is cheaper than persisting them, as they are larger than the text.
    sets = map_batches(node_texts, shingle_batch, "node bigint, tokens array<bigint>")
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").count().filter("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    shared_tokens = lookup(tokens, frequencies, ["token"], "inner").repartition("node")
    sorted_sets = shared_tokens.groupBy("node").agg(rarest_first.alias("shared"))
    min_overlap = F.expr(f"({similarity.percent} * size + 99) div 100")
    with_sizes = sorted_sets.join(nodes.select("node", "size", "copies"), "node")
    return with_sizes.withColumn("prefix", F.size("shared") - min_overlap + 1).filter(
        "prefix > 0"
    )


def _index_entries(
    similarity: SimilarityConfig,
    sizes: np.ndarray,
    prefix_lengths: np.ndarray,
    sets: list[np.ndarray],
) -> np.ndarray:
    """Return one entry per prefix shingle of a family, with its minimum set size and lateness."""
    tokens = np.concatenate(
        [shared[:length] for shared, length in zip(sets, prefix_lengths)]
    )
    positions = concat_ranges(sizes - list(map(len, sets)), prefix_lengths)
    sizes = np.repeat(sizes, prefix_lengths)
    entries = np.stack([tokens, sizes, -similarity.reach(sizes, positions)])[
        :, np.argsort(tokens)
    ]
    group_starts = np.flatnonzero(np.append(True, entries[0, 1:] != entries[0, :-1]))
    return np.minimum.reduceat(entries, group_starts, axis=1)


def _build_families(similarity: SimilarityConfig, slab: pa.RecordBatch) -> Columns:
    members, offsets = from_lists(slab["members"])
    *scalar_fields, shared = members.flatten()
    nodes, sizes, copies, prefix_lengths = map(to_numpy, scalar_fields)
    tokens, set_offsets = from_lists(shared)
    sets = np.split(to_numpy(tokens), set_offsets[1:-1])
    spans = list(map(slice, offsets, offsets[1:]))
    families = [
        Family.of(nodes[span], sizes[span], copies[span], sets[span]) for span in spans
    ]
    entries = [
        _index_entries(similarity, sizes[span], prefix_lengths[span], sets[span])
        for span in spans
    ]
    flat_entries = pa.StructArray.from_arrays(
        list(np.hstack(entries)), ["token", "size", "lateness"]
    )
    return {
        "family": [family.nodes.min() for family in families],
        "body": pa.StructArray.from_arrays(
            list(map(_to_list_array, zip(*families))), Family._fields
        ),
        "entries": to_list_array(
            flat_entries, lengths_to_offsets([group.shape[1] for group in entries])
        ),
    }


def _group_into_families(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group sets by their longest posting list, salting large groups to bound the family size."""
    prefix_token = F.explode(F.slice("shared", 1, F.col("prefix").cast("int"))).alias(
        "token"
    )
    postings = sets.select("node", "size", prefix_token)
    with_counts = lookup(
        postings, postings.groupBy("token").count(), ["token"], "inner"
    )
    top_token = F.max(F.struct("count", "token"))["token"].alias("home")
    group_keys = materialise(
        with_counts.filter("count > 1").groupBy("node", "size").agg(top_token)
    )

    load_factor = F.greatest(
        F.count("*") / _FAMILY_SETS, F.sum("size") / _MAX_FAMILY_SHINGLES
    )
    bucket_counts = group_keys.groupBy("home").agg(F.ceil(load_factor).alias("parts"))
    salt = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    assignments = lookup(group_keys, bucket_counts, ["home"]).select(
        "node", "home", salt
    )
    member = F.struct("node", "size", "copies", "prefix", "shared")
    partitioned = sets.join(
        broadcast_if_small(assignments, group_keys.count()), "node"
    ).repartition("home", "part")
    grouped = partitioned.groupBy("home", "part").agg(
        F.collect_list(member).alias("members")
    )
    return map_batches(
        grouped.select("members"),
        partial(_build_families, similarity),
        _FAMILIES_SCHEMA,
    )


def _probe_posting_lists(slabs: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_posting_lists(column: pa.ListArray) -> Iterator[list[IndexEntry]]:
        items, offsets = from_lists(column)
        entries = list(
            map(IndexEntry, *(to_numpy(field).tolist() for field in items.flatten()))
        )
        return (entries[start:end] for start, end in zip(offsets, offsets[1:]))

    pairs: set[tuple[int, int]] = set()
    for slab in slabs:
        for left, right in zip(
            iter_posting_lists(slab["left"]), iter_posting_lists(slab["right"])
        ):
            pairs.update(find_candidate_pairs(left, right or left))
            if len(pairs) >= _TILE_ENTRIES**2:
                yield dict(zip("ab", zip(*pairs)))
                pairs = set()
    if pairs:
        yield dict(zip("ab", zip(*pairs)))


def _candidate_families(families: DataFrame) -> DataFrame:
    """Return the pairs of family bodies to compare; ``right`` is null for a self-comparison."""
    entries = families.select("family", F.inline("entries"))
    tiles = build_pair_tiles(
        entries, ["token"], F.struct(*IndexEntry._fields), _TILE_ENTRIES
    )
    pairs = map_partitions(tiles, _probe_posting_lists, "a bigint, b bigint").distinct()
    bodies = families.select("family", "body")
    pairs = lookup(
        lookup(pairs, bodies.toDF("a", "left"), ["a"]), bodies.toDF("b", "right"), ["b"]
    )
    self_pairs = bodies.filter(F.size("body.nodes") > 1).select(
        F.col("body").alias("left")
    )
    return pairs.select("left", "right").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _read_families(bodies: pa.StructArray) -> Iterator[Family]:
    fields = map(from_lists, bodies.flatten())
    return map(
        Family,
        *(np.split(to_numpy(values), offsets[1:-1]) for values, offsets in fields),
    )


def _verify_candidates(similarity: SimilarityConfig, slab: pa.RecordBatch) -> Columns:
    reports = []
    for left, right in zip(_read_families(slab["left"]), _read_families(slab["right"])):
        other = right if len(right.nodes) else left
        adjacency = similarity.links(
            left.overlaps(other), left.sizes[:, None] + other.sizes
        )
        adjacency &= left.nodes[:, None] != other.nodes
        if adjacency.any():
            nodes = np.append(left.nodes, right.nodes)
            copies = np.append(left.copies, right.copies)
            reports.append(report(nodes, copies, adjacency))
    return reports_to_columns(reports)


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents with similar shingle sets and group them into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the component), ``n_links`` (the number of other rows it links to), ``kept`` (true for one row
    per component, the one with the minimum id) and ``text_key``.

    Words are split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by
    64-bit hash. A text shorter than the shingle size forms a single shingle. Null, empty or blank
    text has no shingles and no links. Duplicate rows link to each other like any exact copies.
    ``component_id`` ignores null ids, so it is null only if every id in the component is null.
    """
    with_row_ids = profile_sets(docs, similarity).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    profiles = materialise(with_row_ids)
    first_row = F.min(F.struct(F.col("doc_id").isNull(), *ROW_KEY, "row_no"))
    nodes = materialise(
        profiles.filter("size > 0")
        .groupBy("set_key", "tag", "size")
        .agg(
            first_row.alias("row"),
            F.count("*").alias("copies"),
            F.min("needed").alias("needed"),
        )
        .select("*", "row.doc_id", "row.text_key", F.col("row.row_no").alias("node"))
        .drop("row")
    )
    with_hits = nodes.join(count_probe_hits(profiles), "tag", "left")
    candidate_nodes = materialise(
        with_hits.filter(F.coalesce("hits", F.lit(0)) >= F.col("needed"))
    )

    sets = materialise(_shared_shingles(docs, candidate_nodes, similarity))
    families = materialise(_group_into_families(sets, similarity))
    reports = map_batches(
        _candidate_families(families),
        partial(_verify_candidates, similarity),
        LINK_REPORT_SCHEMA,
    )

    graph_nodes = nodes.select(
        "set_key", "node", "copies", F.col("doc_id").alias("least_id")
    )
    components = assign_components(graph_nodes, reports)
    rows = lookup(
        profiles.select(*ROW_KEY, "row_no", "set_key", "size"), components, ["set_key"]
    )
    is_empty = F.col("size") == 0
    return rows.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.col("class_id"))
        .alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (is_empty | (F.col("row_no") == F.col("first_node"))).alias("kept"),
        "text_key",
    )
