"""Tests for DataFrame row numbering, key lookups, schema enforcement and reshaping."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from attrhouse.operators.catalog import attach_attribute_ids, build_attribute_catalog
from attrhouse.operators.eav import to_facts, to_wide, unpivot
from attrhouse.operators.frames import conform_to_schema, inline_table
from attrhouse.operators.keys import (
    assign_surrogate_keys,
    join_client_keys,
    get_distinct_clients,
    assign_new_keys,
)
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.queries.keys import resolve_observation_keys
from attrhouse.sources.registry import registry_table
from tests.helpers import INCOME, STATUS, make_income_feed, collect_sorted_rows


def clients(spark, *ids):
    return get_distinct_clients(
        [inline_table(spark, [(natural_key,) for natural_key in ids], "id STRING")]
    )


@pytest.mark.parametrize("input_partitions", [1, 13])
def test_row_numbers_are_consecutive_and_ordered_across_partitions(
    spark, as_if_large, input_partitions
):
    df = spark.range(5000, numPartitions=input_partitions).selectExpr(
        "STRING(id) AS text"
    )
    expected = sorted(map(str, range(5000)))
    numbered_df = add_row_numbers(df, ["text"], "number", after=40)
    assert collect_sorted_rows(numbered_df) == [
        (text, 41 + index) for index, text in enumerate(expected)
    ]


def test_surrogate_keys_follow_lexicographic_order_and_are_stable(spark):
    existing_keys = assign_surrogate_keys(clients(spark, "2", "10", "1", "2", None))
    assert collect_sorted_rows(existing_keys) == [("1", 1), ("10", 2), ("2", 3)]
    assert collect_sorted_rows(
        assign_new_keys(existing_keys, clients(spark, "0", "2", ""))
    ) == [("", 4), ("0", 5)]


@pytest.mark.parametrize("unknown", ["b", None])
def test_strict_key_lookup_fails_even_if_only_rows_are_counted(spark, unknown):
    keys = assign_surrogate_keys(clients(spark, "a"))
    df = inline_table(spark, [("a",), (unknown,)], "id STRING")
    assert dict(collect_sorted_rows(join_client_keys(df, keys))) == {
        "a": 1,
        unknown: None,
    }
    with pytest.raises(PySparkException, match="No client key"):
        join_client_keys(df, keys, strict=True).count()


def test_attributes_are_looked_up_by_source_and_name(spark):
    catalog = build_attribute_catalog(registry_table(spark, [INCOME, STATUS]))
    schema = "source_id BIGINT, attribute_name STRING"
    df = inline_table(spark, [(2, "city"), (1, "city")], schema)
    assert collect_sorted_rows(attach_attribute_ids(df, catalog)) == [
        (1, "city", None),
        (2, "city", 3),
    ]
    with pytest.raises(PySparkException, match="Source 1 has no attribute city"):
        attach_attribute_ids(df, catalog, strict=True).count()


def test_strict_resolution_fails_on_an_unresolved_observation(spark, odd_dir):
    with pytest.raises(PySparkException, match="No client key|has no attribute"):
        resolve_observation_keys(spark, odd_dir, strict=True).count()


def test_conform_to_schema_reorders_and_casts_columns(spark):
    df = inline_table(spark, [("x", "7", 1)], "name STRING, size STRING, extra INT")
    assert collect_sorted_rows(
        conform_to_schema(df, "size BIGINT NOT NULL, name VARCHAR(1)")
    ) == [(7, "x")]


@pytest.mark.parametrize(
    ("value", "schema", "message"),
    [
        (None, "value STRING NOT NULL", "must not be null"),
        ("abc", "value VARCHAR(2)", "longer than 2"),
        ("abc", "value INT", "CAST_INVALID_INPUT"),
    ],
)
def test_conform_to_schema_rejects_invalid_values(spark, value, schema, message):
    with pytest.raises(PySparkException, match=message):
        conform_to_schema(
            inline_table(spark, [(value,)], "value STRING"), schema
        ).collect()


def test_unpivot_preserves_nulls_and_handles_mixed_types_and_special_column_names(
    spark,
):
    wide_df = inline_table(
        spark, [("a", 5, "Tver"), ("b", None, None)], "id STRING, n INT, t STRING"
    )
    column_names = ["net.income", "home town "]
    assert collect_sorted_rows(
        unpivot(wide_df.toDF("id", *column_names), ["id"], column_names)
    ) == [
        ("a", "home town ", "Tver"),
        ("a", "net.income", "5"),
        ("b", "home town ", None),
        ("b", "net.income", None),
    ]


def test_wide_to_facts_round_trip_preserves_rows(spark):
    feed = make_income_feed(
        spark,
        [
            (1, "a", "2023-01-31", Decimal("1.5"), None),
            (2, "", "2023-01-31", None, "Tver"),
        ],
    )
    wide_df = to_wide(
        to_facts(feed.rows, INCOME, ["id"]), ["id", "report_dt"], INCOME.attributes
    )
    typed_df = wide_df.withColumn(
        "income_amt", F.col("income_amt").cast("decimal(18,2)")
    )
    assert collect_sorted_rows(typed_df) == collect_sorted_rows(
        feed.rows, *wide_df.columns
    )
