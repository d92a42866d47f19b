"""Tests that streaming jobs match batch results despite out-of-order input and crashes."""

import random

import pyarrow.parquet as pq
import pytest

from attrhouse import Feed
from attrhouse.model import CLIENT_KEYS
from attrhouse.operators.feeds import get_rejected_rows
from attrhouse.operators.frames import inline_table
from attrhouse.queries import get_expected_sql, streams
from attrhouse.sources.bank import CLIENT_CARDS
from attrhouse.sources.inputs import read_feed, read_table
from attrhouse.streaming.arrivals import ARRIVAL_COUNTS, maintain_arrival_counts
from attrhouse.streaming.catalog import LIVE_CATALOG, maintain_catalog
from attrhouse.streaming.facts import LIVE_FACTS, maintain_facts
from attrhouse.streaming.keys import maintain_client_keys
from attrhouse.streaming.lookups import (
    start_as_of_lookups,
    get_lookup_results_table,
    get_or_build_timeline,
)
from attrhouse.streaming.runner import read_file_stream
from attrhouse.streaming.versions import LIVE_VERSIONS, OBSERVED_DAYS, maintain_versions
from tests.helpers import (
    assert_matches_sql,
    files_of,
    collect_sorted_rows,
    settings,
    make_status_feed,
    crash_after_commit,
)


@pytest.fixture
def run_with_restarts(spark, odd_dir, tmp_path):
    """Stream a table as three files of randomly ordered rows, restarting the job for each file.

    The job crashes in its second micro-batch, right after committing to ``crash_table_name``, so
    Spark replays a batch whose output is already partially or fully committed.
    """

    def run(table_name, start_query, crash_table_name):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        row_order = random.Random(2).sample(range(len(table)), len(table))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = read_file_stream(
            spark, str(input_dir), read_table(spark, odd_dir, table_name).schema
        )
        for file_index in range(3):
            pq.write_table(
                table.take(row_order[file_index::3]),
                input_dir / f"{file_index}.parquet",
            )
            if file_index == 1:
                with crash_after_commit(crash_table_name):
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return run


def test_facts_match_batch_after_restarts(spark, warehouse, odd_dir, run_with_restarts):
    def start_query(stream_df):
        return maintain_facts(warehouse, [Feed.of(CLIENT_CARDS, stream_df)])

    run_with_restarts(CLIENT_CARDS.name, start_query, LIVE_FACTS["daily"].name)
    facts_df = warehouse.table(LIVE_FACTS["daily"]).read()
    assert_matches_sql(
        facts_df, odd_dir, get_expected_sql(streams.stream_daily_scd2), ["arrival_seq"]
    )
    rejected_df = get_rejected_rows(read_feed(spark, odd_dir, CLIENT_CARDS))
    assert collect_sorted_rows(
        warehouse.quarantine(f"live_{CLIENT_CARDS.name}").read()
    ) == collect_sorted_rows(rejected_df)


def test_versions_match_batch_after_restarts(warehouse, odd_dir, run_with_restarts):
    run_with_restarts(
        "attr_observations",
        lambda df: maintain_versions(warehouse, df),
        LIVE_VERSIONS.name,
    )
    versions_df = warehouse.table(LIVE_VERSIONS).read()
    assert_matches_sql(
        versions_df, odd_dir, get_expected_sql(streams.stream_scd2_changes)
    )
    assert warehouse.table(OBSERVED_DAYS).labels("batch") == ["0", "1", "2"]


def test_late_values_split_and_merge_versions_without_rewriting_older_partitions(
    spark, warehouse, tmp_path
):
    schema = """observation_id BIGINT, id STRING, source_id BIGINT, attribute_name STRING,
        observed_dt DATE, attribute_value STRING"""
    input_dir = str(tmp_path / "inbox")
    history_table = warehouse.table(LIVE_VERSIONS)

    def ingest_observations(observation_id, values_by_day):
        rows = [
            (observation_id, "a", 1, "status", f"2024-{day}", value)
            for day, value in values_by_day.items()
        ]
        inline_table(spark, rows, schema).write.mode("append").parquet(input_dir)
        maintain_versions(
            warehouse, read_file_stream(spark, input_dir, schema)
        ).awaitTermination()
        return collect_sorted_rows(
            history_table.read(), "row_actual_to", "attribute_value"
        )

    ingest_observations(1, {"01-01": "A", "01-20": "B", "03-10": "B"})
    january_paths = history_table.paths({"month": ["2024-01"]})
    first_version = ("2024-01-19", "A")
    last_version = ("9999-12-31", "B")
    assert ingest_observations(2, {"03-01": "C"}) == [
        first_version,
        ("2024-02-29", "B"),
        ("2024-03-09", "C"),
        last_version,
    ]
    assert ingest_observations(3, {"03-01": "B"}) == [first_version, last_version]
    assert history_table.paths({"month": ["2024-01"]}) == january_paths


def test_backdated_value_does_not_rewrite_files_of_other_keys(
    spark, warehouse, tmp_path
):
    schema = """observation_id BIGINT, id STRING, source_id BIGINT, attribute_name STRING,
        observed_dt DATE, attribute_value STRING"""
    input_dir = str(tmp_path / "inbox")
    history_table = warehouse.table(LIVE_VERSIONS)

    def ingest_observations(rows):
        inline_table(spark, rows, schema).write.mode("append").parquet(input_dir)
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            maintain_versions(
                warehouse, read_file_stream(spark, input_dir, schema)
            ).awaitTermination()
        return files_of(history_table)

    dates = ["2024-01-10", "2024-02-10", "2024-03-10"]
    files_before = ingest_observations(
        [(1, client, 1, "status", day, day) for client in "abc" for day in dates]
    )
    files_after = ingest_observations([(2, "b", 1, "status", "2024-01-15", "late")])
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (9, 1, 2)


def test_listing_does_not_rewrite_files_of_other_sources(spark, warehouse, tmp_path):
    schema = "listing_id BIGINT, source_id BIGINT, listed_dt DATE, attribute_names ARRAY<STRING>"
    input_dir = str(tmp_path / "inbox")
    catalog_table = warehouse.table(LIVE_CATALOG)

    def ingest_listings(rows):
        inline_table(spark, rows, schema).write.mode("append").parquet(input_dir)
        maintain_catalog(
            warehouse, read_file_stream(spark, input_dir, schema)
        ).awaitTermination()
        return files_of(catalog_table)

    files_before = ingest_listings(
        [(source_id, source_id, "2024-01-01", ["x", "y"]) for source_id in (1, 2, 3)]
    )
    (replaced_file,) = files_before - ingest_listings([(4, 2, "2024-02-01", ["x"])])
    assert collect_sorted_rows(spark.read.parquet(str(replaced_file)), "source_id") == [
        (2,),
        (2,),
    ]


def test_timeline_is_rebuilt_only_when_feed_changes(spark, warehouse):
    rows = [(1, "a", "2023-01-01", None, "old"), (2, "a", "2023-02-01", None, "new")]
    initial_paths = get_or_build_timeline(
        warehouse, make_status_feed(spark, rows[:1])
    ).paths()
    assert (
        get_or_build_timeline(warehouse, make_status_feed(spark, rows[:1])).paths()
        == initial_paths
    )
    assert (
        get_or_build_timeline(warehouse, make_status_feed(spark, rows)).read().count()
        == 2
    )


def test_arrival_counts_match_batch_after_restarts(
    warehouse, odd_dir, run_with_restarts
):
    def start_query(stream_df):
        return maintain_arrival_counts(warehouse, stream_df)

    run_with_restarts("attr_observations", start_query, ARRIVAL_COUNTS.name)
    counts_df = warehouse.table(ARRIVAL_COUNTS).read()
    assert_matches_sql(
        counts_df, odd_dir, get_expected_sql(streams.stream_arrival_counts)
    )


def test_catalog_matches_batch_after_restarts(warehouse, odd_dir, run_with_restarts):
    run_with_restarts(
        "attribute_listings",
        lambda df: maintain_catalog(warehouse, df),
        LIVE_CATALOG.name,
    )
    catalog_df = warehouse.table(LIVE_CATALOG).read().drop("listing")
    assert_matches_sql(
        catalog_df, odd_dir, get_expected_sql(streams.stream_attribute_catalog)
    )


def test_lookup_results_match_batch_after_restarts(
    spark, warehouse, odd_dir, run_with_restarts
):
    feed = read_feed(spark, odd_dir, CLIENT_CARDS)
    results_table = get_lookup_results_table(warehouse, feed)
    run_with_restarts(
        "lookup_requests",
        lambda df: start_as_of_lookups(warehouse, df, feed),
        results_table.spec.name,
    )
    assert_matches_sql(
        results_table.read(), odd_dir, get_expected_sql(streams.stream_lookup_requests)
    )


def test_client_keys_are_contiguous_and_stable(
    spark, warehouse, odd_dir, run_with_restarts
):
    keys_table = warehouse.table(CLIENT_KEYS).overwrite(
        read_table(spark, odd_dir, "stored_client_keys")
    )
    snapshots = []

    def start_query(stream_df):
        snapshots.append(set(collect_sorted_rows(keys_table.read())))
        return maintain_client_keys(warehouse, stream_df)

    run_with_restarts("attr_observations", start_query, CLIENT_KEYS.name)
    final_rows = collect_sorted_rows(keys_table.read())
    assert all(snapshot <= set(final_rows) for snapshot in snapshots)
    assert len(dict(final_rows)) == len(final_rows)
    assert sorted(key for _, key in set(final_rows) - snapshots[0]) == list(
        range(41, 50)
    )
