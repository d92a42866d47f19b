"""Tests for looking up facts affected by a change with low memory use at any table size."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from attrhouse.model import LOAD_ATTEMPTS, MONTHLY_FACTS
from attrhouse.operators.frames import inline_table
from attrhouse.plans import monthly
from attrhouse.plans.refresh import refresh_facts
from tests.helpers import files_of, make_income_feed, collect_sorted_rows

JANUARY, FEBRUARY = "2023-01-31", "2023-02-28"


@pytest.fixture
def feed(spark, warehouse):
    """Load and return a feed in which load 1 overwrites one row from load 0."""
    rows = [
        (1, "a", JANUARY, 1, "Omsk"),
        (2, "b", JANUARY, 2, "Perm"),
        (3, "a", FEBRUARY, 3, "Tula"),
        (10, "a", JANUARY, 4, "Ufa"),
    ]
    feed = make_income_feed(spark, rows)
    refresh_facts(warehouse, [feed])
    return feed


def read_cities(warehouse):
    facts = warehouse.table(MONTHLY_FACTS).read().where("attribute_id = 3")
    return [city for (city,) in collect_sorted_rows(facts, "attribute_value")]


def test_small_rollback_groups_only_affected_facts(spark, warehouse, feed):
    failed_attempt = (
        1,
        1,
        2,
        JANUARY,
        "2023-02-01 00:00:00",
        None,
        "failed",
        None,
        None,
    )
    attempts = inline_table(spark, [failed_attempt], LOAD_ATTEMPTS.schema)
    with mock.patch.object(
        monthly, "stored_rows", wraps=monthly.stored_rows
    ) as stored_rows_spy:
        monthly.roll_back_failed_loads(warehouse, [feed], attempts)
    assert collect_sorted_rows(
        stored_rows_spy.call_args.args[0], "attribute_value"
    ) == [("4.00",), ("Ufa",)]
    assert read_cities(warehouse) == ["Omsk", "Perm", "Tula"]


def test_upsert_preserves_facts_on_file_hash_collision(
    spark, warehouse, feed, monkeypatch
):
    for module in ("operators.scd1", "sources.tables"):
        monkeypatch.setattr(
            f"attrhouse.{module}.file_hash", lambda uri: F.xxhash64(uri) % 1
        )
    files_before = files_of(warehouse.table(MONTHLY_FACTS))
    batch = make_income_feed(
        spark, [(20, "b", JANUARY, 5, "Orel"), (21, "c", FEBRUARY, 6, "Tver")]
    )
    table = monthly.upsert_feeds(warehouse, [batch])
    assert not files_before & files_of(table)
    assert read_cities(warehouse) == ["Orel", "Tula", "Tver", "Ufa"]
