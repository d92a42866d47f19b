"""Tests that values shared by all facts of a row, or all rows of a file, are computed once."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from attrhouse.model import MONTHLY_FACTS
from attrhouse.operators.frames import storage_schema
from attrhouse.plans.refresh import refresh_facts
from attrhouse.sources import slices, tables
from attrhouse.sources.parquet import write_parquet
from tests.helpers import (
    INCOME,
    make_income_feed,
    get_physical_plan,
    collect_sorted_rows,
)

JANUARY = "2023-01-31"


@pytest.fixture
def folders(spark, tmp_path):
    """Create two slices without sequence numbers, containing clients b, a and c in that order."""
    for day, clients in ((JANUARY, "ba"), ("2023-02-28", "c")):
        feed = make_income_feed(
            spark, [(0, client, day, 1, "Omsk") for client in clients]
        )
        write_parquet(
            feed.rows.drop("arrival_seq"), f"{tmp_path}/income/report_dt='{day}'"
        )
    return slices.find_slices(spark, str(tmp_path), INCOME)


def get_clients_in_arrival_order(df):
    return [client for _, client in collect_sorted_rows(df, "arrival_seq", "id")]


def test_months_and_timestamps_are_converted_before_explode(spark, warehouse):
    with mock.patch.object(
        tables, "write_clustered", wraps=tables.write_clustered
    ) as write_spy:
        refresh_facts(
            warehouse, [make_income_feed(spark, [(1, "a", JANUARY, 1, "Omsk")])]
        )
    facts_df = write_spy.call_args.args[0]
    plan_after_explode, _ = get_physical_plan(facts_df).split("Generate posexplode")
    assert (
        "substring" not in plan_after_explode
        and "timestampadd" not in plan_after_explode
    )
    assert dict(facts_df.dtypes)["row_update_dtime"] == "timestamp_ntz"
    stored_df = spark.read.parquet(
        *warehouse.table(MONTHLY_FACTS).paths({"month": ["2023-01"]})
    )
    assert stored_df.columns == storage_schema(MONTHLY_FACTS.schema).names


def test_paths_are_not_parsed_for_every_row(spark, folders):
    df = slices.read_slices(spark, INCOME, folders, allow_file_order=True).rows
    assert "substring_index" not in get_physical_plan(df)
    assert get_clients_in_arrival_order(df) == ["b", "a", "c"]


def test_file_order_is_preserved_on_hash_collision(spark, folders, monkeypatch):
    monkeypatch.setattr(slices, "file_hash", lambda uri: F.xxhash64(uri) % 1)
    df = slices.read_slices(spark, INCOME, folders, allow_file_order=True).rows
    assert get_clients_in_arrival_order(df) == ["b", "a", "c"]
