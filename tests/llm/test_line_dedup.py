"""Tests for line deduplication against a reference implementation, including inserts and deletes."""

import random
import re
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from attrhouse.llm.cuckoo import CuckooFilter, FilterFullError
from attrhouse.llm.line_dedup import SHARD_KEYS, LineIndex, deduplicate_lines
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

OUTPUT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_dedup(texts):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, lines in sorted(lines_by_doc.items()):
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or min(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        yield doc_id, texts[doc_id] and "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines)


def hashes(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def test_filter_retains_remaining_keys_after_deletes_with_low_false_positive_rate():
    keys = hashes(1, 30_000)
    cuckoo = CuckooFilter.of(keys)
    cuckoo.insert(hashes(2, 25_000))
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all() and cuckoo.contains(hashes(2, 25_000)).all()
    )
    assert cuckoo.contains(keys[::2]).mean() < 0.001


def test_colliding_keys_are_deleted_individually():
    duplicate_keys = hashes(3, 1).repeat(8)
    cuckoo = CuckooFilter.of(duplicate_keys)
    cuckoo.delete(duplicate_keys[:7])
    assert cuckoo.contains(duplicate_keys).all()
    cuckoo.delete(duplicate_keys[:1])
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(duplicate_keys[:1])


def test_insert_beyond_capacity_raises_filter_full_error():
    with pytest.raises(FilterFullError):
        CuckooFilter.of(hashes(4, 3)).insert(hashes(5, 100))


def test_dedup_matches_reference_on_edge_cases_and_skewed_lines(spark, as_if_large):
    multiline_texts = [
        "Ten Points\n\nshort\n ten points\t\r",
        "TEN POINTS\nshort\nnine pnts\nnine pnts\n" + "é" * 9 + "\n" + "😀" * 10,
        "nine pnts\n" + "é" * 9 + "\n" + "😀" * 10 + "\nÉCOLE ÉCOLE",
        "école école\n\u00a0ten points\ntwice in one text\ntwice in one text",
        "ten points\nten points",
    ]
    boilerplate_texts = [f"all rights reserved\npage number {n}" for n in range(300)]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *multiline_texts, *EDGE_CASE_TEXTS, *boilerplate_texts],
            -5,
        )
    )
    docs = with_conflicting_columns(documents(spark, texts.items()))
    deduplicated_df = deduplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, *OUTPUT_COLUMNS, "lost") == [
        (*row, "theirs") for row in reference_dedup(texts)
    ]


def test_rows_sharing_id_are_one_document_and_null_id_rows_are_unchanged(
    spark, as_if_large
):
    line = "a line that repeats"
    rows = [(None, line), (1, line), (1, line), *[(2, f"{line}\nend")] * 30]
    deduplicated_df = deduplicate_lines(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *rows[:3],
        *[(2, "end")] * 30,
    ]


@pytest.mark.parametrize("shard_keys", [16, SHARD_KEYS])
def test_incremental_updates_match_full_recompute(spark, tmp_path, shard_keys):
    rng = random.Random(6)
    texts = {
        doc_id: "\n".join(f"shared line {rng.randrange(400)}" for _ in range(12))
        for doc_id in range(90)
    }
    indexed_ids = set()

    def update_index(method, doc_ids):
        index = LineIndex(spark, str(tmp_path), shards=2, shard_keys=shard_keys)
        getattr(index, method)(
            documents(spark, [(doc_id, texts.get(doc_id)) for doc_id in doc_ids])
        )
        (indexed_ids.update if method == "insert" else indexed_ids.difference_update)(
            doc_ids
        )
        return index

    def assert_matches_reference(index):
        remaining_texts = {doc_id: texts[doc_id] for doc_id in indexed_ids}
        deduplicated_df = index.deduplicate(documents(spark, remaining_texts.items()))
        assert collect_sorted_rows(deduplicated_df, *OUTPUT_COLUMNS) == list(
            reference_dedup(remaining_texts)
        )
        assert index.counts().where("n_docs >= 2").count() <= index.shards * shard_keys

    update_index("insert", range(40, 48))
    # This batch overlaps the first, and its duplicate lines far exceed the initial filter capacity.
    assert_matches_reference(update_index("insert", range(90)))
    assert_matches_reference(
        update_index("delete", [*range(0, 90, 2), *range(30), 999])
    )
    update_index("insert", range(10)).compact()
    assert_matches_reference(update_index("delete", range(5, 50)))


def test_failed_commit_leaves_index_unchanged(spark, tmp_path):
    docs = documents(spark, [(1, "a line that repeats"), (2, "a line that repeats")])
    LineIndex(spark, str(tmp_path)).insert(docs)
    with mock.patch.object(LineIndex, "_commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        LineIndex(spark, str(tmp_path)).delete(docs.where("doc_id = 1"))
    assert collect_sorted_rows(
        LineIndex(spark, str(tmp_path)).counts(), "n_docs", "first_id"
    ) == [(2, 1)]
