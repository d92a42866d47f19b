"""Tests that sort-heavy stages scale partition counts with input size without changing results."""

import re

import pytest

from attrhouse.operators import sizing
from attrhouse.operators.feeds import deduplicate_feed
from attrhouse.operators.intervals import build_version_changes
from attrhouse.queries import discover_queries, get_expected_sql
from attrhouse.sources.bank import CLIENT_CARDS
from attrhouse.sources.inputs import read_feed
from tests.helpers import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_TASK", 1000)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)


def get_explicit_shuffle_partition_counts(df):
    """Return the partition count of each shuffle that sets one explicitly."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def test_partition_count_scales_with_number_of_versions(spark, odd_dir):
    versions_df = deduplicate_feed(read_feed(spark, odd_dir, CLIENT_CARDS))
    (base_count,) = get_explicit_shuffle_partition_counts(
        build_version_changes(versions_df, ["id"], "version")
    )
    (scaled_count,) = get_explicit_shuffle_partition_counts(
        build_version_changes(versions_df.union(versions_df), ["id"], "version")
    )
    assert scaled_count >= 2 * base_count - 1


@pytest.mark.parametrize(
    "name",
    [
        "monthly_client_mart",
        "point_in_time_profile",
        "rolling_client_amounts",
    ],
)
def test_client_windows_derive_partition_count_from_input_size(
    spark, odd_dir, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, first_arg, *args):
        partition_counts.append(first_arg)
        return original_repartition(df, first_arg, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    result_df = QUERIES[name](spark, odd_dir)
    assert [type(count) for count in partition_counts] == [int, int]
    assert_matches_sql(result_df, odd_dir, get_expected_sql(QUERIES[name]))
