"""Tests comparing sketches, samples and iterative statistics with exact, brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from attrhouse.analytics.monthly import unpivot_amounts
from attrhouse.analytics.sketches import estimate_attribute_cardinality
from attrhouse.operators.feeds import sample_clients
from attrhouse.queries import profiling, staging
from attrhouse.sources.bank import BANK_SOURCES, CREDIT_CARDS, MONTHLY_SOURCES
from attrhouse.sources.inputs import read_feed, read_feeds
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module", params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def all_amounts(spark, data_dir):
    return (
        unpivot_amounts(read_feeds(spark, data_dir, MONTHLY_SOURCES))
        .toArrow()
        .to_pandas()
    )


def count_rows_by_id(data_dir, table):
    ids = pq.read_table(f"{data_dir}/{table}.parquet", columns=["id"])["id"]
    return Counter(ids.drop_null().to_pylist())


def is_close(estimate, exact, scale):
    return abs(estimate - exact) <= max(0.05 * scale, 2 if scale else 0)


def test_cardinalities_are_independent_of_duplicates_and_partitioning(spark):
    observations = spark.range(60_000, numPartitions=1).selectExpr(
        "1 AS source_id",
        "STRING(id < 2000) AS attribute_name",
        "STRING(id)",
        "id attribute_value",
    )
    columns = ["attribute_name", "approx_clients", "approx_values"]
    with_duplicates = estimate_attribute_cardinality(
        observations.union(observations).repartition(7)
    )
    assert collect_sorted_rows(with_duplicates, *columns) == collect_sorted_rows(
        estimate_attribute_cardinality(observations), *columns
    )


def test_cardinalities_are_within_five_percent(spark, data_dir):
    observations = pq.read_table(f"{data_dir}/attr_observations.parquet").to_pandas()
    groups = dict(list(observations.groupby(["source_id", "attribute_name"])))
    estimates = collect_sorted_rows(
        profiling.approx_attribute_cardinality(spark, data_dir)
    )
    assert len(estimates) == len(groups)
    for source_id, name, row_count, approx_clients, approx_values in estimates:
        rows = groups[source_id, name]
        exact_clients = rows["id"].nunique()
        exact_values = rows["attribute_value"].nunique()
        assert row_count == len(rows)
        assert is_close(approx_clients, exact_clients, exact_clients)
        assert is_close(approx_values, exact_values, exact_values)


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, all_amounts
):
    groups = (
        all_amounts.dropna()
        .groupby(["attribute_name", "report_dt"])["amount"]
        .agg(sorted)
    )
    estimates = collect_sorted_rows(profiling.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for name, report_dt, count, *quantiles in estimates:
        values = groups[name, report_dt]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_hot_ids_include_all_heavy_hitters_and_exclude_infrequent_ids(spark, data_dir):
    hot_ids = collect_sorted_rows(profiling.approx_hot_ids(spark, data_dir))
    for table in [*(source.name for source in BANK_SOURCES), "attr_observations"]:
        exact_counts = count_rows_by_id(data_dir, table)
        approx_counts = {
            client: count for name, client, count in hot_ids if name == table
        }
        margin = 0.005 * exact_counts.total()
        assert {
            client for client, count in exact_counts.items() if count >= 2 * margin
        } <= set(approx_counts)
        assert all(
            exact_counts[c] >= margin >= abs(count - exact_counts[c])
            for c, count in approx_counts.items()
        )


def test_overlap_errors_are_within_five_percent_of_union_size(
    spark, data_dir, all_amounts
):
    source_id = (
        all_amounts["attribute_name"]
        .isin(CREDIT_CARDS.columns)
        .map({True: 2, False: 3})
    )
    slices = all_amounts.groupby([source_id, "report_dt"])["id"].agg(set).to_dict()
    estimates = collect_sorted_rows(profiling.approx_slice_overlap(spark, data_dir))
    assert [(row[:2], row[2:4]) for row in estimates] == list(
        combinations(sorted(slices), 2)
    )
    for *pair, approx_union, approx_intersection in estimates:
        left_ids = slices[tuple(pair[:2])]
        right_ids = slices[tuple(pair[2:])]
        union_size = len(left_ids | right_ids)
        assert 0 <= approx_intersection <= approx_union
        assert is_close(approx_union, union_size, union_size) and is_close(
            approx_intersection, len(left_ids & right_ids), union_size
        )


@pytest.mark.parametrize("deviations", [4, 1.5])
def test_sigma_clipping_matches_numpy_reference(
    spark, data_dir, all_amounts, deviations
):
    expected = []
    for name, amounts in all_amounts.dropna().groupby("attribute_name")["amount"]:
        inliers = positive_amounts = amounts[amounts > 0].to_numpy()
        iterations = 0
        while inliers.min() < inliers.max():
            log_amounts = np.log(inliers.astype(float))
            is_inlier = (
                abs(log_amounts - log_amounts.mean()) <= deviations * log_amounts.std()
            )
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        outlier_count = len(positive_amounts) - len(inliers)
        expected.append(
            (
                name,
                iterations,
                len(inliers),
                outlier_count,
                inliers.min(),
                inliers.max(),
            )
        )
    assert (
        collect_sorted_rows(profiling.clip_amount_outliers(spark, data_dir, deviations))
        == expected
    )


def test_sample_contains_ten_percent_of_clients_with_all_their_rows(spark, data_dir):
    exact_counts = [count_rows_by_id(data_dir, source.name) for source in BANK_SOURCES]
    client_count = len(set().union(*exact_counts))
    sample = collect_sorted_rows(staging.sample_clients(spark, data_dir))
    assert abs(len(sample) - client_count / 10) <= 1.5 * math.sqrt(client_count) + 1
    assert all(
        counts == [feed_counts[client] for feed_counts in exact_counts]
        for client, *counts in sample
    )


def test_client_sampling_is_independent_of_other_rows(spark, large_dir):
    feed = read_feed(spark, large_dir, CREDIT_CARDS)
    subset = feed.where(feed.rows.report_dt == "2023-05-31")
    full_sample, subset_sample = (
        set(collect_sorted_rows(sample_clients(f, 0.1).rows, "id"))
        for f in (feed, subset)
    )
    assert subset_sample == full_sample & set(collect_sorted_rows(subset.rows, "id"))
