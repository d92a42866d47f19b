"""Queries that inspect and stage incoming feeds before loading."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from attrhouse.operators.eav import to_facts, unpivot
from attrhouse.operators.feeds import (
    count_rows_per_client,
    preview_slices,
    summarize_slices,
    superseded,
)
from attrhouse.operators.frames import union_all
from attrhouse.operators.keys import (
    assign_surrogate_keys,
    join_client_keys,
    get_distinct_clients,
)
from attrhouse.operators.skew import HotKeys
from attrhouse.plans.staging import sample_feeds, validate_feeds
from attrhouse.session import run_concurrently, new_scratch_path
from attrhouse.sources.inputs import read_feeds
from attrhouse.sources.registry import Feed
from attrhouse.sources.slices import find_slices, read_slices, write_slices
from attrhouse.sources.warehouse import Warehouse


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feeds into accepted and quarantined rows, and return the latter with reasons."""
    return validate_feeds(Warehouse.scratch(spark), read_feeds(spark, data_dir))


def scan_slice_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds to quoted slice directories, read them back and summarize each slice."""
    source_dir = new_scratch_path(spark, "deliveries")

    def write_and_summarize(feed: Feed) -> DataFrame:
        write_slices(feed, source_dir)
        slice_dirs = find_slices(spark, source_dir, feed.source)
        return summarize_slices(read_slices(spark, feed.source, slice_dirs))

    feeds = read_feeds(spark, data_dir)
    return union_all(
        run_concurrently(spark, *(partial(write_and_summarize, feed) for feed in feeds))
    )


def slice_preview(
    spark: SparkSession, data_dir: str, rows_per_slice: int = 3
) -> DataFrame:
    """Unpivot the first rows of each slice to preview the output of a load."""
    return union_all(
        unpivot(
            preview_slices(feed, rows_per_slice),
            [feed.source.tag(), "slice_value", "arrival_seq", "id"],
            feed.source.columns,
        )
        for feed in read_feeds(spark, data_dir)
    )


def source_to_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feeds to EAV facts with ids and audit columns, keeping duplicate and invalid rows."""
    feeds = read_feeds(spark, data_dir)
    keys = assign_surrogate_keys(get_distinct_clients(feed.rows for feed in feeds))

    def stage_feed(feed: Feed) -> DataFrame:
        keyed_df = join_client_keys(feed.rows, keys, hot=HotKeys(feed.rows, ["id"]))
        return to_facts(keyed_df, feed.source, ["arrival_seq", "client_id"])

    return union_all(map(stage_feed, feeds), fill_missing=True).select(
        "source_id",
        "arrival_seq",
        "attribute_id",
        "attribute_name",
        "client_id",
        "attribute_value",
        "report_dt",
        "row_actual_from",
        "row_actual_to",
        "row_update_dtime",
        "row_loading_id",
        "row_hash_val",
    )


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows superseded by a later delivery, indicating whether their values differ."""
    feeds = read_feeds(spark, data_dir)
    return union_all(
        run_concurrently(spark, *(partial(superseded, feed) for feed in feeds))
    )


def sample_clients(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Store a deterministic client-level sample and count each client's rows in the three feeds."""
    samples = sample_feeds(
        Warehouse.scratch(spark), read_feeds(spark, data_dir), fraction
    )
    daily, credit, debit = (sample.rows for sample in samples)
    return count_rows_per_client(
        {"daily_rows": daily, "credit_rows": credit, "debit_rows": debit}
    )
