"""Tests that skew-aware operators match standard joins and windows and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from attrhouse.operators.asof import CHANGE_DATE_COLUMN, as_of_join
from attrhouse.operators.skew import (
    HotKeys,
    salted_join,
    with_last_value,
    with_previous_value,
)
from tests.helpers import get_physical_plan, collect_sorted_rows

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr(
        key_expr, "id * 7919 % 100003 AS seq"
    )


def get_max_partition_fraction(df):
    return (
        max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        / ROW_COUNT
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_with_different_key_types(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(0, 1000, 2).selectExpr("INT(id) AS key", "-id AS value")
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        salted_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_salting_distributes_duplicate_rows_deterministically(
    spark, skewed, as_if_large
):
    duplicates_df = skewed.select("key")
    lookup_df = spark.range(1000).toDF("key")
    assert get_max_partition_fraction(duplicates_df.repartition(8, "key")) > 1 / 3
    assert (
        get_max_partition_fraction(salted_join(duplicates_df, lookup_df, ["key"]))
        < 1 / 4
    )
    salted_df = HotKeys(duplicates_df, ["key"]).scatter(duplicates_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        HotKeys(duplicates_df, ["key"]).scatter(duplicates_df)
    )


def test_salted_join_broadcasts_only_small_lookups(spark, skewed):
    small_df = spark.range(1000).toDF("key")
    large_df = spark.range(10**10).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        salted_join(skewed, small_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(salted_join(skewed, large_df, ["key"]))


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], "full")


def test_with_previous_value_matches_lag(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("seq")
    expected_df = skewed.withColumn("previous", F.lag("seq").over(window))
    result_df = with_previous_value(skewed, ["key"], "seq", F.col("seq"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert get_max_partition_fraction(result_df) < 1 / 4


def test_with_last_value_matches_window_max(skewed, as_if_large):
    non_null_df = skewed.dropna()
    expected_df = non_null_df.withColumn(
        "last", F.max("seq").over(Window.partitionBy("key"))
    )
    assert collect_sorted_rows(
        with_last_value(non_null_df, ["key"], ["seq"], F.col("seq"))
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, skewed, as_if_large, forward):
    left_df = skewed.withColumn(
        "day", F.expr("date_from_unix_date(INT(nullif(seq % 40, 0)))")
    )
    changes_df = spark.range(400).selectExpr(
        "nullif(id % 50, 49) AS key",
        f"date_from_unix_date(INT(id DIV 50 * 4 + 3)) AS {CHANGE_DATE_COLUMN}",
        "nullif(id % 7, 0) AS state",
    )
    change_rows = collect_sorted_rows(changes_df)

    def get_expected_state(key, day):
        if key is None or day is None:
            return None
        matches = [
            s
            for k, d, s in change_rows
            if k == key and (d >= day if forward else d <= day)
        ]
        return matches[0 if forward else -1] if matches else None

    hot_keys = HotKeys(left_df, ["key"])
    joined_df = as_of_join(
        left_df, F.col("day"), ["key"], changes_df, hot=hot_keys, forward=forward
    )
    assert collect_sorted_rows(joined_df) == [
        (k, seq, day, get_expected_state(k, day))
        for k, seq, day in collect_sorted_rows(left_df)
    ]
