"""Incremental load: merge data that arrived since the last run into the fact tables."""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.dates import utc_now
from attrhouse.model import LOAD_LOG, NUMBERED_FILES
from attrhouse.operators.feeds import count_rows_per_slice
from attrhouse.operators.frames import get_max_id, union_all
from attrhouse.operators.keys import get_distinct_clients
from attrhouse.operators.loads import build_log_entries
from attrhouse.plans.dimensions import extend_client_keys, register_sources
from attrhouse.plans.facts import (
    group_by_fact_table,
    merge_facts,
    quarantine_rejected_rows,
)
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.registry import Feed, Source
from attrhouse.sources.slices import (
    find_slices,
    read_slices,
    find_slices_with_new_files,
)
from attrhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Load log properties: the ``arrival_seq`` watermark by source id, and the completed run count.
LOADED_UP_TO = "loaded_up_to"
FINISHED_RUNS = "finished_runs"


def load_new_files(
    warehouse: Warehouse,
    source_dir: str,
    sources: Sequence[Source],
    run_time: dt.datetime | None = None,
) -> bool:
    """Run ``load_new_deliveries`` on slice folders, whose files may lack ``arrival_seq``.

    Without that column, new files are ordered after all previously seen files regardless of name,
    and slices with no new files are skipped. Such files must be immutable once delivered; the load
    fails if a file's size has changed. File order is persisted before any row is loaded, so a
    restarted run uses the same order.
    """
    spark = warehouse.spark
    warehouse = warehouse.pinned()
    files_table = warehouse.table(NUMBERED_FILES)
    watermarks = warehouse.table(LOAD_LOG).properties().get(LOADED_UP_TO, {})

    def read_source(source: Source) -> Feed:
        folders = find_slices(spark, source_dir, source)
        saved_files = files_table.read().where(F.col("source_id") == source.source_id)
        watermark = watermarks.get(str(source.source_id))
        if saved_files.isEmpty():
            return read_slices(
                spark, source, folders, allow_file_order=watermark is None
            )
        loaded_files = saved_files.where(F.col("first_seq") <= (watermark or 0))
        folders = find_slices_with_new_files(spark, folders, loaded_files)
        return read_slices(
            spark, source, folders, allow_file_order=True, saved_files=saved_files
        )

    feeds = run_concurrently(
        spark, *(partial(read_source, source) for source in sources)
    )
    if new_files := [feed.new_files for feed in feeds if feed.new_files is not None]:
        files_table.append(union_all(new_files))
    return load_new_deliveries(warehouse, feeds, run_time)


def load_new_deliveries(
    warehouse: Warehouse, feeds: Sequence[Feed], run_time: dt.datetime | None = None
) -> bool:
    """Load the rows whose ``arrival_seq`` is above their source's watermark.

    Any sequence of runs produces the same facts as a full refresh, except that clients and
    attributes keep their original ids. New sources and attributes are added to the dimensions.

    A run is committed once its log entries are written together with its watermarks. All earlier
    steps are idempotent, so after an interruption the next run reprocesses the same rows.

    Returns:
        Whether there was anything to load.
    """
    warehouse = warehouse.pinned()
    load_log = warehouse.table(LOAD_LOG)
    checkpoint = load_log.properties()
    watermarks = checkpoint.get(LOADED_UP_TO, {})
    run_number = checkpoint.get(FINISHED_RUNS, 0) + 1
    pending_dfs = [
        _filter_after_watermark(feed, watermarks.get(str(feed.source.source_id)))
        for feed in feeds
    ]
    if all(df.isEmpty() for df in pending_dfs):
        return False
    run_time = run_time or utc_now()
    sources = register_sources(warehouse, [feed.source for feed in feeds], run_time)
    pending_feeds = [Feed(source, df) for source, df in zip(sources, pending_dfs)]

    def prepare_log() -> tuple[DataFrame, dict[str, int]]:
        slice_counts = materialize(count_rows_per_slice(pending_feeds))
        entries = build_log_entries(
            slice_counts,
            sources,
            run_time,
            after=get_max_id(load_log.read(), "load_id"),
        )
        return entries, get_arrival_watermarks(slice_counts)

    (entries, new_watermarks), *_ = run_concurrently(
        warehouse.spark,
        prepare_log,
        lambda: _merge_feeds(warehouse, pending_feeds),
        lambda: quarantine_rejected_rows(
            warehouse, pending_feeds, batch=f"run-{run_number}"
        ),
    )
    load_log.append(
        entries,
        properties={
            LOADED_UP_TO: watermarks | new_watermarks,
            FINISHED_RUNS: run_number,
        },
    )
    logger.info(
        "Run %d loaded arrivals up to %s, by source id", run_number, new_watermarks
    )
    return True


def get_arrival_watermarks(slice_counts: DataFrame) -> dict[str, int]:
    """Return the highest ``arrival_seq`` by source id, omitting sources with no rows."""
    watermarks = slice_counts.groupBy("source_id").agg(F.max("last_seq")).dropna()
    return {str(source_id): last_seq for source_id, last_seq in watermarks.collect()}


def _filter_after_watermark(feed: Feed, watermark: int | None) -> DataFrame:
    return (
        feed.rows
        if watermark is None
        else feed.rows.where(F.col("arrival_seq") > watermark)
    )


def _merge_feeds(warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    client_keys = extend_client_keys(
        warehouse, get_distinct_clients(feed.rows for feed in feeds)
    )
    merge_jobs = [
        partial(
            merge_facts, warehouse.table(group[0].source.target), group, client_keys
        )
        for group in group_by_fact_table(feeds)
    ]
    run_concurrently(warehouse.spark, *merge_jobs)
