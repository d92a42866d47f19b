"""Tests that sequence packing places every token exactly once with minimal padding."""

from collections import defaultdict
from unittest import mock
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from attrhouse.llm import packing, queries
from attrhouse.llm.packing import assemble_sequences, pack_documents, pack_pieces
from attrhouse.llm.packing_plan import (
    cut_lengths,
    non_negative_least_squares,
    plan_packing,
    plan_with_cuts,
)
from attrhouse.session import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    read_texts,
    with_conflicting_columns,
)


def get_planned_sequence_lengths(lengths, window):
    """Return the number of tokens the packing plan assigns to each sequence."""
    sorted_lengths = np.sort(lengths)
    runs = plan_packing(np.bincount(sorted_lengths, minlength=window + 1)).runs
    run_ends = [run.first_piece for run in runs[1:]] + [len(sorted_lengths)]
    sequence_ids = [
        run.first_sequence + np.arange(end - run.first_piece) // run.per_sequence
        for run, end in zip(runs, run_ends)
    ]
    sequence_lengths = np.bincount(np.concatenate(sequence_ids), sorted_lengths)
    assert 0 < sequence_lengths.min() and sequence_lengths.max() <= window
    return sequence_lengths


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    encodings = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False)
        for doc_id, text in texts
    }
    return {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in encodings.items()
    }


def test_least_squares_solution_is_optimal_and_sparse():
    rng = np.random.default_rng(1)
    matrix = rng.random((30, 200))
    target = rng.normal(1, 2, 30)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and 0 < np.count_nonzero(solution) <= 30
    assert neg_gradient.max() < 1e-6 and np.allclose(
        neg_gradient[solution > 0], 0, atol=1e-6
    )


def test_plan_fills_windows_where_best_fit_leaves_padding():
    assert set(get_planned_sequence_lengths([5] * 600 + [4] * 600 + [3] * 600, 12)) == {
        12
    }


@pytest.mark.parametrize("window", [1, 7, 300, 1001, 2048])
def test_padding_is_under_one_percent_for_lognormal_lengths(window):
    lengths = (
        np.random.default_rng(window)
        .lognormal(np.log(window / 4), 1, 50_000)
        .astype(int)
    )
    assert (
        get_planned_sequence_lengths(lengths % window + 1, window).mean()
        > 0.99 * window
    )


@pytest.mark.parametrize(("length", "sequences"), [(1, 3), (1024, 2500), (1025, 5000)])
def test_equal_length_pieces_use_minimum_sequence_count(length, sequences):
    assert len(get_planned_sequence_lengths([length] * 5000, 2048)) == sequences


def test_plan_size_does_not_grow_with_piece_count():
    histogram = np.append(0, np.random.default_rng(2).integers(0, 10**9, 512))
    assert len(plan_packing(histogram).runs) < 5000


def test_pieces_are_split_again_only_without_complementary_lengths():
    lognormal_lengths = (
        np.random.default_rng(3).lognormal(6.3, 1, 20_000).astype(int) % 2048 + 1
    )
    assert plan_with_cuts(np.bincount(lognormal_lengths, minlength=2049))[0] == set()
    for lengths in (
        [*lognormal_lengths, *[1100] * 10_000],
        [1724] * 3000,
        [*range(1025, 2048)] * 5,
    ):
        lengths_to_split, _ = plan_with_cuts(np.bincount(lengths, minlength=2049))
        parts = [
            part
            for length in lengths
            for part in cut_lengths(length, 2048, lengths_to_split)
        ]
        assert (
            sum(parts) == sum(lengths)
            and get_planned_sequence_lengths(parts, 2048).mean() > 0.98 * 2048
        )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "a " * 62, "a " * 63, "a " * 64, *["a b " * 17] * 500]
        )
    )
    docs_df = with_conflicting_columns(documents(spark, texts))
    packed_df = materialize(
        pack_documents(docs_df, queries.resolve_tokenizer_path(), 64)
    )
    assert (
        packed_df.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[0]
        > 63
    )
    sequences = {}
    for sequence_id, ids, _, lengths in assemble_sequences(
        packed_df, 64, pad_id=7
    ).collect():
        num_tokens, sequences[sequence_id] = (
            sum(lengths),
            np.frombuffer(ids, "<u4").tolist(),
        )
        assert sequences[sequence_id][num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (64 - num_tokens)
        )
    restored = defaultdict(list)
    placements = collect_sorted_rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    )
    for doc_id, start, sequence_id, offset, length in placements:
        assert start == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == {
        doc_id: ids.tolist() for doc_id, ids in reference_token_ids(texts).items()
    }


def test_retokenizes_only_documents_that_need_further_splits(spark, as_if_large):
    rows_to_split = [
        (doc_id, "a " * 34) for doc_id in [*[None] * 50, *[7] * 50, *range(100, 200)]
    ]
    exact_fit_rows = [(doc_id, "b " * 63) for doc_id in range(200, 300)]
    with mock.patch.object(
        packing, "cut_pieces", wraps=packing.cut_pieces
    ) as cut_pieces_spy:
        packed_df = pack_documents(
            documents(spark, rows_to_split + exact_fit_rows),
            queries.resolve_tokenizer_path(),
            64,
        )
    assert [call.args[0].count() for call in cut_pieces_spy.call_args_list] == [
        300,
        200,
    ]
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens == 200 * 35 + 100 * 64 > 63 * num_sequences


def test_duplicate_pieces_get_distinct_positions_and_invalid_lengths_get_null(
    spark, as_if_large
):
    pieces_df = table(spark, [(None,), (0,), (9,), *[(4,)] * 200], length=pa.int64())
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), window=8)
    positions = [(None, None)] * 3 + [(n // 2, n % 2 * 4) for n in range(200)]
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "number") == [
        (*p, "theirs") for p in positions
    ]


def test_query_packs_every_token_once_without_gaps(spark, sample_dir):
    token_ids = reference_token_ids(read_texts(sample_dir).items())
    pieces = collect_sorted_rows(queries.packed_pieces(spark, sample_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(token_ids[doc_id]))
        assert checksum == crc32(token_ids[doc_id][start : start + length].tobytes())
        doc_lengths[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-2:]
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert sum(sequence_lengths.values()) > 0.97 * 2048 * len(sequence_lengths)
