"""Tests for connected components against a brute-force set-merging reference."""

import random

import pytest

from attrhouse.operators.components import connected_components
from attrhouse.operators.frames import inline_table
from tests.helpers import collect_sorted_rows, settings

RNG = random.Random(3)
GRAPHS = {
    "long chain": [(node, node + 1) for node in range(500)],
    "hub": [(500, node) for node in range(400)] + [(7, 7), (900, 901), (901, 900)],
    "sparse": [(RNG.randrange(400), RNG.randrange(400)) for _ in range(220)],
}


@pytest.fixture
def small_batches(spark):
    """Limit the Arrow batch size so each graph spans batches and needs multiple iterations."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force(
    spark, as_if_large, small_batches, shape
):
    components: dict[int, set[int]] = {}
    for src, dst in GRAPHS[shape]:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        inline_table(spark, GRAPHS[shape], "a BIGINT, b BIGINT")
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)
