"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from attrhouse.operators import scd2
from attrhouse.queries import discover_queries
from attrhouse.sources.inputs import read_table
from tests.helpers import get_physical_plan, settings

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("unpivot_wide", 0),
        ("source_to_eav", 0),
        ("values_as_of", 1),
        ("values_known_at", 1),
        ("pivot_monthly_wide", 1),
        ("select_clients_by_attributes", 1),
        ("overdue_spells", 2),
        ("time_weighted_monthly_debt", 2),
        ("wide_client_timeline", 2),
        ("rolling_client_amounts", 4),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan(name))) == shuffles


@pytest.mark.parametrize(
    "name", ["dedup_keep_last", "slice_preview", "top_clients_per_attribute"]
)
def test_partial_window_group_limit_precedes_every_shuffle(plan, name):
    lines = plan(name).splitlines()
    shuffle_inputs = [
        next_line for line, next_line in zip(lines, lines[1:]) if "Exchange " in line
    ]
    assert shuffle_inputs and all(
        re.search("WindowGroupLimit.*Partial", x) for x in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("values_as_of", "LessThanOrEqual(row_actual_from,2023-04-03)"),
        ("history_as_of", "GreaterThanOrEqual(end_date,2024-02-22)"),
        ("select_clients_by_attributes", "In(attribute_id"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


def test_scan_prunes_unused_columns(plan):
    (schema,) = re.findall("ReadSchema: (.*)", plan("daily_overdue_totals"))
    assert "lne_tot_debt_ovrd_rub_amt" in schema
    assert "cc_stoplist" not in schema and "row_hash_val" not in schema


def test_late_change_detection_does_not_broadcast_history(spark, odd_dir):
    keys = ["id", "attribute_name"]
    history_df = QUERIES["scd2_apply_changes"](spark, odd_dir)
    daily_df = scd2.get_daily_values(
        read_table(spark, odd_dir, "attr_observations"), keys
    )
    late_df = scd2.find_unapplied_values(
        scd2.late_changes(history_df, daily_df, keys), history_df, keys
    )
    assert re.findall(r"\w+Join", get_physical_plan(late_df)) == ["SortMergeJoin"] * 2
