"""Full refresh of the five core warehouse tables from source slice directories."""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from attrhouse.functions.dates import utc_now
from attrhouse.model import CLIENT_KEYS, LOAD_LOG, NUMBERED_FILES
from attrhouse.operators.feeds import count_rows_per_slice
from attrhouse.operators.frames import union_all
from attrhouse.operators.keys import assign_surrogate_keys, get_distinct_clients
from attrhouse.operators.loads import build_log_entries
from attrhouse.plans.dimensions import refresh_dimensions
from attrhouse.plans.facts import group_by_fact_table, replace_facts
from attrhouse.plans.incremental import LOADED_UP_TO, get_arrival_watermarks
from attrhouse.plans.reading import summarize_warehouse
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.bank import BANK_SOURCES
from attrhouse.sources.registry import FACT_TABLES, Feed, Source, SourceError
from attrhouse.sources.slices import SliceFolder, find_slices, read_slices
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: dt.datetime | None = None,
    *,
    sources: Sequence[Source] = BANK_SOURCES,
    registry: DataFrame | None = None,
    slices: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Atomically replace both dimensions, the load log, both fact tables and the client key map.

    Nothing is written if a slice has no Parquet file or lacks a required column. Rows without a
    valid key are quarantined. An interrupted run has no effect and is safe to retry.

    Args:
        spark: The Spark session.
        source_dir: Input directory, with one subdirectory of slices per source.
        warehouse_dir: Root directory of the warehouse tables.
        run_time: Timestamp for the dimensions and load log. Defaults to the current time.
        sources: The sources to load.
        registry: Registry table used to build the dimensions. It may list more sources than are
            loaded, and then determines the attribute ids. By default, the dimensions cover only
            ``sources``.
        slices: The slices to load, by source name. Defaults to all slices of all sources.

    Returns:
        ``table_name`` and ``row_count`` for the five core tables as written.
    """
    if unknown := set(slices or ()) - {source.name for source in sources}:
        raise SourceError(f"Slices were named for unknown sources: {sorted(unknown)}")

    def read_source(source: Source) -> tuple[Feed, list[SliceFolder]]:
        slice_values = None if slices is None else slices.get(source.name, ())
        folders = find_slices(spark, source_dir, source, slice_values)
        return read_slices(spark, source, folders, allow_file_order=True), folders

    source_inputs = run_concurrently(
        spark, *(partial(read_source, source) for source in sources)
    )
    discovered_slices = [
        (feed.source.source_id, folder.value)
        for feed, folders in source_inputs
        for folder in folders
        if folder.value is not None
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = [feed for feed, _ in source_inputs]
    build = write_build(
        warehouse,
        feeds,
        run_time,
        registry=registry,
        announced=discovered_slices,
        complete=slices is None,
    )
    warehouse.publish(build)
    return summarize_warehouse(build)


def refresh_tables(
    warehouse: Warehouse, feeds: Sequence[Feed], run_time: dt.datetime | None = None
) -> None:
    """Run the same full refresh as ``build_warehouse`` on feeds already read from any source."""
    warehouse.publish(write_build(warehouse, feeds, run_time))


def write_build(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    run_time: dt.datetime | None = None,
    *,
    registry: DataFrame | None = None,
    announced: Sequence[tuple[int, str]] = (),
    complete: bool = True,
) -> Warehouse:
    """Write all tables of a full refresh to a new build, which can be validated before publishing.

    The (source id, slice) pairs in ``announced`` are logged even if the slices are empty. If
    ``complete`` is true, arrival watermarks are saved for later incremental loads to resume from.
    """
    spark = warehouse.spark
    sources = [feed.source for feed in feeds]
    build, run_time = warehouse.new_build(), run_time or utc_now()

    def write_log() -> None:
        counts = materialize(count_rows_per_slice(feeds, announced))
        properties = {LOADED_UP_TO: get_arrival_watermarks(counts) if complete else {}}
        build.table(LOAD_LOG).overwrite(
            build_log_entries(counts, sources, run_time), properties=properties
        )

    def write_dimensions_and_facts() -> None:
        resolved_sources, keys = run_concurrently(
            spark,
            lambda: refresh_dimensions(build, sources, registry, run_time),
            lambda: _build_client_keys(feeds),
        )
        _write_facts(
            build,
            [Feed(source, feed.rows) for source, feed in zip(resolved_sources, feeds)],
            keys,
        )

    def write_file_numbers() -> None:
        numbered_files = [
            feed.new_files for feed in feeds if feed.new_files is not None
        ]
        if numbered_files or warehouse.table(NUMBERED_FILES).exists():
            table = build.table(NUMBERED_FILES)
            table.overwrite(union_all(numbered_files or [table.read()]))

    truncate_unused = partial(_truncate_unused_fact_tables, build, sources)
    run_concurrently(
        spark,
        write_dimensions_and_facts,
        write_log,
        write_file_numbers,
        truncate_unused,
    )
    return build


def refresh_facts(warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Regenerate client keys from the feeds and atomically replace the key map and fact tables."""
    build = warehouse.new_build()
    run_concurrently(
        warehouse.spark,
        lambda: _write_facts(build, feeds, _build_client_keys(feeds)),
        lambda: _truncate_unused_fact_tables(build, [feed.source for feed in feeds]),
    )
    warehouse.publish(build)


def refresh_log(
    warehouse: Warehouse, feeds: Sequence[Feed], run_time: dt.datetime
) -> StoredTable:
    """Overwrite only the load log, with one entry per feed slice."""
    entries = build_log_entries(
        count_rows_per_slice(feeds), [feed.source for feed in feeds], run_time
    )
    return warehouse.table(LOAD_LOG).overwrite(entries)


def _build_client_keys(feeds: Sequence[Feed]) -> DataFrame:
    return assign_surrogate_keys(get_distinct_clients(feed.rows for feed in feeds))


def _write_facts(build: Warehouse, feeds: Sequence[Feed], keys: DataFrame) -> None:
    run_concurrently(
        build.spark,
        *(
            partial(replace_facts, build, group, keys)
            for group in group_by_fact_table(feeds)
        ),
        lambda: build.table(CLIENT_KEYS).overwrite(keys),
    )


def _truncate_unused_fact_tables(build: Warehouse, sources: Sequence[Source]) -> None:
    """Truncate fact tables that have no source, as their rows would retain stale client keys."""
    for cadence, spec in FACT_TABLES.items():
        if all(source.cadence != cadence for source in sources):
            table = build.table(spec)
            table.overwrite(table.read())
