"""Tests for building SCD Type 2 history from observations and resolving effective versions."""

import datetime as dt
import random

from attrhouse.model import VALUE_HISTORY
from attrhouse.operators import intervals
from attrhouse.operators.frames import inline_table
from attrhouse.plans import versions
from tests.helpers import collect_sorted_rows, make_status_feed, crash_before_commit

OPEN_END_DATE = "9999-12-31"
COMPARED_COLUMNS = ["id", "row_actual_from", "row_actual_to", "attribute_value"]


def observations(spark, *records):
    """Build a DataFrame of status observations from ``(id, observed_dt, attribute_value)`` tuples."""
    schema = (
        "observation_id BIGINT, id STRING, observed_dt DATE, attribute_value STRING"
    )
    rows = [
        (observation_id, *record, "status")
        for observation_id, record in enumerate(records)
    ]
    return inline_table(spark, rows, f"{schema}, attribute_name STRING")


def january(day):
    return str(dt.date(2023, 1, 1) + dt.timedelta(days=day - 1))


def test_change_closes_previous_version_on_preceding_day(spark, warehouse):
    feed = make_status_feed(spark, [(1, "a", january(1), None, "A")])
    table = versions.init_value_history(warehouse, feed)
    changes_df = observations(
        spark,
        ("a", january(1), "too late"),
        ("a", january(9), "A"),
        ("a", "2023-03-02", "B"),
    )
    with crash_before_commit(VALUE_HISTORY.name):
        versions.apply_observations(warehouse, changes_df)
    assert collect_sorted_rows(table.read(), *COMPARED_COLUMNS) == [
        ("a", january(1), OPEN_END_DATE, "A")
    ]

    expected = [
        ("a", january(1), "2023-03-01", "A"),
        ("a", "2023-03-02", OPEN_END_DATE, "B"),
    ]
    assert (
        collect_sorted_rows(
            versions.apply_observations(warehouse, changes_df).read(), *COMPARED_COLUMNS
        )
        == expected
    )
    late_changes_df = warehouse.quarantine(versions.LATE_CHANGES).read()
    assert collect_sorted_rows(late_changes_df, "attribute_value") == [("too late",)]
    closed_paths = table.paths({"open": ["false"]})
    assert (
        collect_sorted_rows(
            versions.apply_observations(warehouse, changes_df).read(), *COMPARED_COLUMNS
        )
        == expected
    )
    assert table.paths({"open": ["false"]}) == closed_paths
    assert collect_sorted_rows(
        warehouse.quarantine(versions.LATE_CHANGES).read()
    ) == collect_sorted_rows(late_changes_df)


def test_incremental_load_matches_rebuild_and_treats_null_as_a_value(spark, warehouse):
    records = [
        ("a", january(day), value)
        for day, value in enumerate([None, "A", "A", None], 1)
    ]
    for record in records:
        table = versions.apply_observations(warehouse, observations(spark, record))
    all_observations_df = observations(spark, *records).selectExpr(
        "*", "1L AS source_id"
    )
    rebuilt_table = versions.rebuild_from_observations(warehouse, all_observations_df)
    assert collect_sorted_rows(table.read(), *COMPARED_COLUMNS) == collect_sorted_rows(
        rebuilt_table.read(), *COMPARED_COLUMNS
    )
    assert collect_sorted_rows(table.read(), *COMPARED_COLUMNS) == [
        ("a", january(1), january(1), None),
        ("a", january(2), january(3), "A"),
        ("a", january(4), OPEN_END_DATE, None),
    ]


def make_edge_case_feed(spark):
    """Generate nested, overlapping, adjacent, open-ended and reversed intervals for 40 clients."""
    rng = random.Random(5)
    rows = [
        (
            0,
            client_id,
            january(start),
            rng.choice([None, *map(january, range(start - 2, 26))]),
            "",
        )
        for client_id in map(str, range(40))
        for start in rng.sample(range(1, 22), rng.randrange(1, 9))
    ]
    return rows, make_status_feed(spark, rows)


def test_effective_intervals_match_brute_force_daily_lookup(spark):
    rows, feed = make_edge_case_feed(spark)
    days = [january(day) for day in range(3, 30)]
    expected = {}
    for _, client_id, start, end, _ in sorted(rows, key=lambda row: row[2]):
        expected.update(
            {
                (client_id, day): start
                for day in days
                if start <= day <= (end or OPEN_END_DATE)
            }
        )
    intervals_df = intervals.get_effective_intervals(
        feed.rows, ["id"], days[0], days[-1]
    )
    interval_rows = collect_sorted_rows(
        intervals_df, "id", "first_dt", "last_dt", "version.row_actual_from"
    )
    daily_versions = [
        ((client_id, day), start)
        for client_id, first_dt, last_dt, start in interval_rows
        for day in days
        if first_dt <= day <= last_dt
    ]
    assert sorted(daily_versions) == sorted(expected.items())


def test_repair_quarantines_reversed_versions_and_removes_overlaps(spark, warehouse):
    rows, feed = make_edge_case_feed(spark)
    repaired_df = versions.repair_history(warehouse, feed).read()
    quarantined_count = warehouse.quarantine(versions.REVERSED_VERSIONS).read().count()
    assert quarantined_count > 0 and repaired_df.count() + quarantined_count == len(
        rows
    )
    assert set(
        collect_sorted_rows(
            intervals.find_interval_issues(repaired_df, ["id"]), "problem"
        )
    ) == {("gap",)}
    assert intervals.trim_overlaps(repaired_df, ["id"]).where("shortened").isEmpty()
