"""Tests for top-k inner-product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from attrhouse.llm.ball_tree import LOWEST_SCORE, NO_ID, BallTree, TopKScores
from attrhouse.llm.search import quantize, top_inner_products
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import table, with_conflicting_columns


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def reference_search(query_ids, vectors, k):
    for query_id in sorted(query_ids):
        scores = {
            vec_id: max(
                min(sum(a * b for a, b in zip(vectors[query_id], vector)), NO_ID),
                -NO_ID,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def test_prunes_most_clustered_vectors_and_lower_bound_improves_pruning():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-99, 99, (40, 8)).repeat(100, axis=0) + rng.integers(
        -3, 3, (4000, 8)
    )
    tree = BallTree(np.arange(4000), vectors, leaf_rows=16)

    def run_search(lower_bound):
        top_k = TopKScores(5, np.full(1, lower_bound), np.full(1, NO_ID))
        return (
            tree.search(np.arange(1), vectors[:1], top_k),
            top_k.results()[2].tolist(),
        )

    num_computed, scores = run_search(LOWEST_SCORE)
    assert scores == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert run_search(2 * scores[0])[0] < num_computed < 1000


@pytest.mark.parametrize("shard_components", [150, 10**6])
def test_ties_and_duplicates_are_ranked_by_id_across_shards_and_batches(
    spark, shard_components
):
    matrix = np.random.default_rng(2).integers(-3, 4, (900, 3))
    matrix[::3], matrix[1] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist(), -1))
    vectors_df = make_vectors_df(spark, vectors.items())
    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 20, shard_components
    )
    assert collect_sorted_rows(result_df) == list(
        reference_search(range(0, 899, 10), vectors, 20)
    )


def test_handles_nulls_duplicate_ids_and_overflow(spark):
    valid_vectors = {
        1: [2**31 + 1, 1],
        2: [2**31 + 1, 2],
        3: [],
        4: [-1],
        5: [2**62, 0, 5],
        6: [-(2**62)],
    }
    edge_case_rows = [
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (4, [-1]),
        (4, [-2, 9]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows])
    )
    assert collect_sorted_rows(top_inner_products(df, df, 9)) == list(
        reference_search(valid_vectors, valid_vectors, 9)
    )


def test_result_is_empty_without_other_vectors(spark):
    single_vector_df = make_vectors_df(spark, [(1, [1])])
    assert top_inner_products(single_vector_df, single_vector_df, 3).isEmpty()
    assert top_inner_products(single_vector_df, make_vectors_df(spark, []), 3).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.999, -0.001, 1e30, math.nan, math.inf, -math.inf, None]
    df = table(spark, [(values,)], embedding=pa.list_(pa.float32()))
    assert df.select(quantize("embedding", 64)).first()[0] == [
        63,
        -1,
        2**63 - 1,
        *[None] * 4,
    ]
