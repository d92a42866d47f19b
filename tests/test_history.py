"""Tests for SCD Type 2 attribute history as a source goes from five to ten to seven attributes."""

from itertools import product

import pytest
from pyspark.errors import PySparkException

from attrhouse.model import ATTRIBUTE_HISTORY
from attrhouse.operators import history
from attrhouse.operators.frames import inline_table
from attrhouse.plans import history as jobs
from attrhouse.plans.reading import create_views
from tests.helpers import collect_sorted_rows, crash_before_commit

OPEN_END_DATE = "9999-12-31"
CHANGE_STEPS = [
    ("add", range(1, 6), "2024-01-22"),
    ("add", range(6, 11), "2024-02-22"),
    ("retire", range(1, 4), "2024-03-22"),
]
SNAPSHOTS_BY_DATE = {
    "2024-01-22": range(1, 6),
    "2024-02-22": range(1, 11),
    "2024-03-22": range(4, 11),
}
EXPECTED_HISTORY = sorted(
    [(1, f"attr_{n}", "2024-01-22", "2024-03-21", 0, 1) for n in (1, 2, 3)]
    + [(1, f"attr_{n}", "2024-01-22", OPEN_END_DATE, 1, 0) for n in (4, 5)]
    + [(1, f"attr_{n}", "2024-02-22", OPEN_END_DATE, 1, 0) for n in range(6, 11)]
)


def make_requests(spark, *steps):
    requests = [
        (1, f"attr_{n}", action, day)
        for action, attr_numbers, day in steps
        for n in attr_numbers
    ]
    rows = [(index, *request) for index, request in enumerate(requests)]
    return inline_table(spark, rows, history.REQUEST_SCHEMA)


def make_snapshots(spark, *days):
    rows = [
        (index, 1, day, [f"attr_{n}" for n in SNAPSHOTS_BY_DATE[day]])
        for index, day in enumerate(days)
    ]
    schema = "listing_id BIGINT, source_id BIGINT, listed_dt DATE, attribute_names ARRAY<STRING>"
    return inline_table(spark, rows, schema)


@pytest.fixture
def final(spark):
    other_source_row = (2, "attr_0", "2024-01-01", OPEN_END_DATE, 1, 0)
    return inline_table(
        spark, [other_source_row, *reversed(EXPECTED_HISTORY)], ATTRIBUTE_HISTORY.schema
    )


def test_add_and_retire_attributes_are_idempotent(spark, warehouse):
    table = jobs.create_history(warehouse)
    assert table.exists() and table.read().columns == history.HISTORY_COLUMNS
    for action, attr_numbers, day in CHANGE_STEPS:
        job = jobs.add_attributes if action == "add" else jobs.retire_attributes
        changes = history.build_change_requests(
            spark, action, 1, [f"attr_{n}" for n in attr_numbers], day
        )
        job(warehouse, changes)
        job(warehouse, changes)
    assert (
        collect_sorted_rows(jobs.create_history(warehouse).read()) == EXPECTED_HISTORY
    )
    create_views(warehouse)
    assert (
        collect_sorted_rows(spark.sql("SELECT * FROM dim_attributes_history"))
        == EXPECTED_HISTORY
    )


def test_sync_attributes_from_snapshots_is_idempotent(spark, warehouse):
    for day in [*SNAPSHOTS_BY_DATE, "2024-03-22"]:
        table = jobs.sync_attributes(warehouse, make_snapshots(spark, day))
    assert collect_sorted_rows(table.read()) == EXPECTED_HISTORY


def test_out_of_order_requests_and_snapshots_produce_the_same_history(spark):
    assert (
        collect_sorted_rows(
            history.replay_requests(make_requests(spark, *reversed(CHANGE_STEPS)))
        )
        == EXPECTED_HISTORY
    )
    assert (
        collect_sorted_rows(
            history.build_history_from_listings(
                make_snapshots(spark, *reversed(SNAPSHOTS_BY_DATE))
            )
        )
        == EXPECTED_HISTORY
    )


def test_active_counts_change_exactly_on_effective_dates(final):
    as_of_dates = [
        "2024-01-21",
        "2024-01-22",
        "2024-02-21",
        "2024-02-22",
        "2024-03-21",
        "2024-03-22",
    ]
    counts = history.count_active_attributes(final, as_of_dates).where("source_id = 1")
    assert collect_sorted_rows(counts, "as_of_dt", "active_count") == list(
        zip(as_of_dates, [0, 5, 5, 10, 10, 7])
    )


def test_as_of_query_includes_later_retired_attributes_sorted_by_name(final):
    rows = history.get_history_as_of(final, "2024-02-22", source_id=1).collect()
    assert [(row.attribute_name, row.is_deleted) for row in rows] == [
        (r[1], r[5]) for r in EXPECTED_HISTORY
    ]
    assert [row.attribute_name for row in rows[:3]] == ["attr_1", "attr_10", "attr_2"]


def test_current_attributes_are_sorted_by_name_across_sources(final):
    names = [
        row.attribute_name for row in history.get_current_attributes(final).collect()
    ]
    assert names == [f"attr_{n}" for n in (0, 10, 4, 5, 6, 7, 8, 9)]


def test_crash_during_retirement_leaves_history_unchanged(spark, warehouse, final):
    table = jobs.import_history(warehouse, final)
    with crash_before_commit(ATTRIBUTE_HISTORY.name):
        jobs.retire_attributes(
            warehouse, make_requests(spark, ("retire", [4], "2024-06-01"))
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(final)


def test_names_over_max_length_are_quarantined_and_rejected_on_append(spark, warehouse):
    invalid_requests = make_requests(spark, ("add", ["x" * 251], "2024-01-22"))
    table = jobs.rebuild_from_requests(warehouse, invalid_requests)
    assert collect_sorted_rows(
        warehouse.quarantine(jobs.REQUESTS_TABLE).read(), "reject_reason"
    ) == [("long_name",)]
    invalid_history = inline_table(
        spark, [(1, "x" * 256, *EXPECTED_HISTORY[0][2:])], ATTRIBUTE_HISTORY.schema
    )
    with pytest.raises(PySparkException, match="longer than 255"):
        table.append(invalid_history)


def test_replay_matches_sequential_reference_for_all_short_request_sequences(spark):
    patterns = [
        actions
        for length in range(4)
        for actions in product(["add", "retire"], repeat=length)
    ]
    steps, expected = [], []
    for attr_number, daily_actions in enumerate(product(patterns, repeat=3)):
        start_day = None
        for day, actions in zip((11, 12, 13), daily_actions):
            for action in actions:
                steps.append((action, [attr_number], f"2024-01-{day}"))
                if action == "add":
                    start_day = start_day or day
                elif start_day not in (None, day):
                    expected.append(
                        (
                            f"attr_{attr_number}",
                            f"2024-01-{start_day}",
                            f"2024-01-{day - 1}",
                        )
                    )
                    start_day = None
        if start_day:
            expected.append(
                (f"attr_{attr_number}", f"2024-01-{start_day}", OPEN_END_DATE)
            )
    replayed = history.replay_requests(make_requests(spark, *steps))
    assert collect_sorted_rows(
        replayed, "attribute_name", "start_date", "end_date"
    ) == sorted(expected)
