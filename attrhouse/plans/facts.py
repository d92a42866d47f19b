"""Steps shared by all fact table loaders.

Rows are deduplicated, keyed, compared and clustered in wide format. They are unpivoted into facts
only in the task that writes them, so new facts are never shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.dates import month_label
from attrhouse.operators.eav import to_facts
from attrhouse.operators.feeds import get_rejected_rows, deduplicate_feed
from attrhouse.operators.frames import conform_to_schema, union_all
from attrhouse.operators.keys import join_client_keys
from attrhouse.operators.scd1 import OWNER, collisions, owning_source
from attrhouse.operators.skew import HotKeys, fits_broadcast, salted_join
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.registry import Feed
from attrhouse.sources.tables import (
    Partitions,
    StoredTable,
    parse_partition_values,
    get_prepared_columns,
)
from attrhouse.sources.warehouse import Warehouse


def group_by_fact_table(feeds: Sequence[Feed]) -> list[list[Feed]]:
    """Group feeds by their target fact table."""
    cadences = dict.fromkeys(feed.source.cadence for feed in feeds)
    return [
        [feed for feed in feeds if feed.source.cadence == cadence]
        for cadence in cadences
    ]


def deduplicate_with_client_keys(
    feeds: Sequence[Feed], keys: DataFrame | None
) -> list[Feed]:
    """Deduplicate each feed, adding ``client_id`` if a key map is provided."""
    return [
        Feed(
            feed.source,
            (
                deduplicate_feed(feed)
                if keys is None
                else join_client_keys(deduplicate_feed(feed), keys)
            ),
        )
        for feed in feeds
    ]


def build_clustered_facts(table: StoredTable, updates: Sequence[Feed]) -> DataFrame:
    """Unpivot wide rows into fact rows, clustered and prepared for writing."""

    def build_feed_facts(feed: Feed) -> DataFrame:
        wide_rows = table.prepare(
            table.cluster(feed.rows.withColumn("source_id", feed.source.tag()))
        )
        prepared_cols = get_prepared_columns(wide_rows)
        facts = to_facts(
            wide_rows,
            feed.source,
            [_get_client_key_column(table), "arrival_seq", *prepared_cols],
        )
        return conform_to_schema(
            facts, table.spec.schema, enforce_limits=False, keep=prepared_cols
        )

    return union_all(map(build_feed_facts, updates))


def quarantine_rejected_rows(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    batch: str | None = None,
    prefix: str = "",
) -> None:
    """Quarantine rows without a valid key, under ``prefix`` plus the source name."""

    def quarantine_feed_rejects(feed: Feed) -> None:
        warehouse.set_aside(prefix + feed.source.name, get_rejected_rows(feed), batch)

    run_concurrently(
        warehouse.spark, *(partial(quarantine_feed_rejects, feed) for feed in feeds)
    )


def replace_facts(
    warehouse: Warehouse, feeds: Sequence[Feed], keys: DataFrame
) -> StoredTable:
    """Rebuild the feeds' shared fact table and quarantine their rejected rows."""
    table = warehouse.table(feeds[0].source.target)
    run_concurrently(
        warehouse.spark,
        lambda: table.overwrite(
            build_clustered_facts(table, deduplicate_with_client_keys(feeds, keys)),
            clustered=True,
        ),
        lambda: quarantine_rejected_rows(warehouse, feeds),
    )
    return table


def merge_facts(
    table: StoredTable,
    feeds: Sequence[Feed],
    keys: DataFrame | None,
    tie_break: Sequence[str] = (),
) -> StoredTable:
    """Upsert the deduplicated feeds into a table, skipping rows that ``collisions`` finds stale.

    Deduplicated rows are computed once. Only files containing superseded facts are rewritten. The
    merge is idempotent.
    """
    updates, client_key_col = deduplicate_with_client_keys(
        feeds, keys
    ), _get_client_key_column(table)
    if not table.paths():
        return table.append(build_clustered_facts(table, updates), clustered=True)
    materialized = run_concurrently(
        table.spark, *(partial(materialize, feed.rows) for feed in updates)
    )
    updates = [Feed(feed.source, df) for feed, df in zip(feeds, materialized)]
    period_col = feeds[0].source.period
    partitions = get_month_partitions(
        union_all(df.select(period_col) for df in materialized), period_col
    )
    if not table.paths(partitions):
        return table.append(build_clustered_facts(table, updates), clustered=True)
    existing_facts = table.read(partitions, located=True)
    conflicts = materialize(
        collisions(existing_facts, updates, client_key_col, tie_break)
    )

    def drop_stale_updates(feed: Feed) -> Feed:
        stale_updates = conflicts.where(
            ~F.col("overrules") & (F.col(OWNER) == feed.source.source_id)
        )
        return Feed(
            feed.source,
            feed.rows.join(stale_updates, [client_key_col, period_col], "left_anti"),
        )

    # Without slices or tie-break columns to rank rows with the same key, every update is applied.
    if tie_break or feeds[0].source.slice_column != period_col:
        updates = list(map(drop_stale_updates, updates))
    return apply_fact_changes(table, partitions, conflicts.where("overrules"), updates)


def apply_fact_changes(
    table: StoredTable,
    partitions: Partitions,
    superseded: DataFrame,
    updates: Sequence[Feed],
) -> StoredTable:
    """Delete the facts of ``superseded`` wide rows and insert those of ``updates`` in one commit.

    ``superseded`` holds each row's client, period and ``OWNER``, and the ``FILE_HASH_COL`` of its
    facts, which are in the given month ``partitions``. A file matched only by a hash collision is
    rewritten unchanged.
    """
    sources = [feed.source for feed in updates]
    period_col = sources[0].period
    owner = owning_source(sources)
    join_keys = [_get_client_key_column(table), period_col, OWNER]
    files = table.files_by_hash(superseded, partitions)
    delete_keys = superseded.select(*join_keys)
    existing_facts = table.read_paths(files).select("*", owner)
    hot = HotKeys(existing_facts, join_keys)

    def get_retained_facts(month: str) -> DataFrame:
        facts = table.read_paths(
            [path for path in files if parse_partition_values(path)["month"] == month]
        )
        month_delete_keys = delete_keys.where(month_label(period_col) == month)
        return salted_join(
            facts.select("*", owner), month_delete_keys, join_keys, "left_anti", hot=hot
        )

    # Retained facts stay clustered: either there is no shuffle, or each month shuffles separately.
    if fits_broadcast(delete_keys):
        retained_facts = [
            salted_join(existing_facts, delete_keys, join_keys, "left_anti")
        ]
    else:
        retained_facts = [
            get_retained_facts(month)
            for month in {parse_partition_values(path)["month"] for path in files}
        ]
    unchanged_facts = [table.prepare(df.drop(OWNER)) for df in retained_facts]
    return table.replace_files(
        files, union_all([build_clustered_facts(table, updates), *unchanged_facts])
    )


def get_month_partitions(df: DataFrame, period_col: str) -> Partitions:
    """Return the fact table month partitions that cover the periods in ``df``."""
    return {
        "month": [
            month
            for (month,) in df.select(month_label(period_col)).distinct().collect()
        ]
    }


def _get_client_key_column(table: StoredTable) -> str:
    return table.spec.key[0]
