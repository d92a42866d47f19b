"""Tests for SimHash fingerprints and connected components against reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from attrhouse.llm import queries
from attrhouse.llm.gray_index import GrayIndex, gray_rank
from attrhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_components,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    read_texts,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def generate_near_duplicate_fingerprints(rng, count):
    """Generate chains and clusters of fingerprints a few bits apart, a third near one value."""
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < count:
        base = (
            fingerprints[3] if len(fingerprints) % 3 == 0 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    return fingerprints


def test_consecutive_gray_codes_differ_in_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << 54
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("size", [0, 1, 5, 1500])
def test_index_matches_brute_force_hamming_search(size):
    codes = np.array(
        generate_near_duplicate_fingerprints(random.Random(size), 1500), np.uint64
    )
    leaves = codes[:size][np.argsort(gray_rank(codes[:size]))]
    actual = [
        pair
        for block in GrayIndex.of_codes(leaves).search(codes, 3)
        for pair in zip(*block)
    ]
    assert actual == list(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ leaves) <= 3))
    )


@pytest.mark.parametrize(("max_distance", "shard_rows"), [(2, 20), (3, 64), (0, 1000)])
def test_components_include_cross_shard_edges(
    spark, as_if_large, max_distance, shard_rows
):
    fingerprints = generate_near_duplicate_fingerprints(
        random.Random(max_distance), 1200
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(
        spark, enumerate(signed), doc_id=pa.int64(), fingerprint=pa.int64()
    )
    result_df = fingerprint_components(fingerprints_df, max_distance, shard_rows)
    expected = reference_components(dict(enumerate(fingerprints)), max_distance)
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == sorted(
        expected.items()
    )


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts(sample_dir).items()
    }
    components = reference_components(fingerprints, 2)
    assert len(set(components.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        collect_sorted_rows(queries.simhash_components(spark, sample_dir)) == expected
    )


def test_fingerprints_edge_cases_and_treats_blank_texts_as_duplicates(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "ONE")]
    actual = collect_sorted_rows(
        near_duplicate_components(with_conflicting_columns(documents(spark, rows)))
    )
    assert [row[2] for row in actual] == [4, 0, 0, 0, 0, 4, 4, 5, 6, 7, 8]
    assert all(
        fingerprint % 2**64 == reference_fingerprint(dict(rows)[doc_id])
        for doc_id, fingerprint, _ in actual
    )


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(1), 4000)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (5, "other"),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (None, "theirs"),
        (3, "theirs"),
        (5, "theirs"),
    ]
