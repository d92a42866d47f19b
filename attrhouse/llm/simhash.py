"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into similarly sized shards, even under
skew. The top-level index has one leaf per shard and routes each fingerprint to the shards that
could contain a near duplicate. Each shard then builds and searches its own local index.

Fingerprints within Hamming distance d match exactly on at least one of d + 1 bit blocks. The index
is therefore built once with each block as the prefix, and searched only where that prefix matches.
This finds every pair while routing most fingerprints only to their own shard.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from attrhouse.functions.columns import ColumnOrName
from attrhouse.llm.gray_index import GrayIndex, gray_rank
from attrhouse.llm.texts import sanitize_text, unwrap_rows, utf8_values
from attrhouse.llm.workers import (
    Batches,
    arrow_column,
    map_batches,
    get_shuffle_partitions,
)
from attrhouse.operators.components import connected_components
from attrhouse.operators.frames import keep_last
from attrhouse.operators.skew import salted_join
from attrhouse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

SHARD_ROWS = 500_000
MIN_SHARD_ROWS = 1_000
SAMPLES_PER_SHARD = 16
# Caps the size of the sample and the broadcast top-level index. Past this limit, shards get larger.
MAX_SHARDS = 2**17

_VOTE_BATCH_SIZE = 2**15


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    A bit is set if it is set in the XXH64 of more than half of the text's word shingles, including
    duplicates. Text is ASCII-lowercased and split on ASCII whitespace. A text with too few words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(value, shingle_words) for value in utf8_values(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return arrow_column(compute_fingerprints, "BIGINT", sanitize_text(text))


def near_duplicate_components(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs_df``.

    See ``simhash`` for the fingerprint and ``fingerprint_components`` for the component. Empty and
    null texts are treated as duplicates of each other.
    """
    fingerprints_df = docs_df.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return fingerprint_components(
        materialize(fingerprints_df), max_distance, shard_rows
    )


def fingerprint_components(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Assign a ``component_id`` to each row of ``doc_id`` and ``fingerprint``.

    The ID is the smallest ``doc_id`` in the connected component, where edges link fingerprints
    within Hamming distance ``max_distance``. Duplicate and null IDs do not affect connectivity; a
    component with only null IDs gets a null ID. Empty input produces empty output.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = _find_near_duplicate_edges(
        distinct_df.select("fingerprint").dropna(), max_distance, shard_rows
    )
    components_df = connected_components(materialize(edges_df)).selectExpr(
        "node AS fingerprint", "component"
    )
    members_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = salted_join(members_df, min_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    labelled_df = salted_join(
        fingerprints_df.select("doc_id", "fingerprint"), labels_df, ["fingerprint"]
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each component, preserving all columns.

    If several rows share that ID, the one whose text sorts last is kept. Rows with a null ID cannot
    be identified, so they bypass deduplication and are all kept.
    """
    with_id_df = docs_df.where("doc_id IS NOT NULL")
    components_df = near_duplicate_components(with_id_df, shingle_words, max_distance)
    min_ids_df = (
        components_df.where("doc_id = component_id").select("doc_id").distinct()
    )
    deduped_df = keep_last(
        with_id_df.select(F.struct("*").alias("row"), "doc_id"),
        ["doc_id"],
        ["row.text"],
    )
    return unwrap_rows(deduped_df.join(min_ids_df, "doc_id", "left_semi")).union(
        docs_df.where("doc_id IS NULL")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


@dataclass(frozen=True)
class _Rotation:
    """A bit rotation that moves one fingerprint block into the most significant bits."""

    block: int
    blocks: int

    @property
    def leading_bits(self) -> int:
        return 2**64 - 2 ** (64 - 64 // self.blocks)

    def codes(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = fingerprints.view(np.uint64)
        shift = self.block * (64 // self.blocks)
        return (bits << shift) | (bits >> (64 - shift)) if shift else bits


def _find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return fingerprint edges with the same connectivity as the full near-duplicate graph."""
    rotations = [
        _Rotation(block, max_distance + 1) for block in range(max_distance + 1)
    ]
    boundaries_bc = fingerprints_df.sparkSession.sparkContext.broadcast(
        _compute_shard_boundaries(fingerprints_df, rotations, shard_rows)
    )

    def route_to_shards(batches: Batches) -> Batches:
        top_indexes = [
            GrayIndex.of_ranges(start_ranks) for start_ranks in boundaries_bc.value
        ]
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for rotation, start_ranks, top_index in zip(
                rotations, boundaries_bc.value, top_indexes
            ):
                codes = rotation.codes(values)
                owner_shards = (
                    np.searchsorted(start_ranks, gray_rank(codes), "right") - 1
                )
                for row, shard in top_index.search(
                    codes, max_distance, rotation.leading_bits
                ):
                    # Cross-shard pairs are found in the higher-numbered shard.
                    route_mask = shard >= owner_shards[row]
                    row, shard = row[route_mask], shard[route_mask]
                    block = np.full_like(shard, rotation.block)
                    columns = [block, shard, values[row], shard == owner_shards[row]]
                    yield pa.record_batch(
                        columns, ["block", "shard", "fingerprint", "at_home"]
                    )

    def search_shard(table: pa.Table) -> pa.Table:
        rotation = rotations[table["block"][0].as_py()]
        values = table["fingerprint"].to_numpy()
        codes = rotation.codes(values)
        local_rows = np.flatnonzero(table["at_home"])
        local_rows = local_rows[np.argsort(gray_rank(codes[local_rows]))]
        index = GrayIndex.of_codes(codes[local_rows])
        roots = np.arange(len(codes))
        for row, leaf in index.search(codes, max_distance, rotation.leading_bits):
            roots = _union_trees(roots, row, local_rows[leaf])
        is_child = values != values[roots]
        return pa.table(
            {"fingerprint": values[is_child], "root": values[roots][is_child]}
        )

    routed_df = map_batches(
        fingerprints_df,
        route_to_shards,
        "block BIGINT, shard BIGINT, fingerprint BIGINT, at_home BOOLEAN",
    )
    by_shard = routed_df.groupBy("block", "shard")
    return by_shard.applyInArrow(search_shard, "fingerprint BIGINT, root BIGINT")


def _compute_shard_boundaries(
    fingerprints_df: DataFrame, rotations: list[_Rotation], shard_rows: int
) -> list[np.ndarray]:
    """Return each shard's starting Gray rank, per rotation. These affect only partitioning."""
    total_rows = fingerprints_df.count()
    rows_per_partition = total_rows // get_shuffle_partitions(
        fingerprints_df.sparkSession
    )
    target_rows = max(
        min(shard_rows, max(rows_per_partition, MIN_SHARD_ROWS)),
        total_rows // MAX_SHARDS,
    )
    stride = max(target_rows // SAMPLES_PER_SHARD, 1)
    sample_df = fingerprints_df.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
    )
    values = sample_df.toArrow()["fingerprint"].to_numpy()
    return [_bisect_ranges(gray_rank(rotation.codes(values))) for rotation in rotations]


def _bisect_ranges(sampled_ranks: np.ndarray) -> np.ndarray:
    """Bisect ranges with more than ``SAMPLES_PER_SHARD`` samples and return all starting ranks.

    Each range covers exactly one prefix. A range crossing the boundary of a short prefix would have
    few common bits, so a large fraction of all fingerprints would be routed to it.
    """
    starts = [np.zeros(1, np.uint64)]
    for bit in reversed(range(64)):
        prefixes, counts = np.unique(sampled_ranks >> bit >> 1, return_counts=True)
        starts.append((prefixes[counts > SAMPLES_PER_SHARD] << 1 | 1) << bit)
    return np.sort(np.concatenate(starts))


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (left, right) pair and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
