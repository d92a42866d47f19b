"""Jobs that correct an existing monthly fact table.

These jobs rewrite only the affected files. They also support tables imported from a loader without
validation: rows that are not replaced are preserved, including duplicates and nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.dates import DateLike, to_iso_date
from attrhouse.model import CLIENT_KEYS, DAILY_FACTS, MONTHLY_FACTS
from attrhouse.operators.feeds import get_valid_rows
from attrhouse.operators.frames import union_all
from attrhouse.operators.keys import (
    join_client_keys,
    get_distinct_clients,
    remap_client_keys,
)
from attrhouse.operators.loads import find_rollback_records
from attrhouse.operators.scd1 import OWNER, narrowed_to, stored_rows
from attrhouse.plans.dimensions import extend_client_keys
from attrhouse.plans.facts import (
    build_clustered_facts,
    apply_fact_changes,
    deduplicate_with_client_keys,
    merge_facts,
    get_month_partitions,
)
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.registry import Feed
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse


def import_facts(warehouse: Warehouse, facts: DataFrame, keys: DataFrame) -> None:
    """Atomically replace the monthly facts and client key map with the given data, unchanged.

    Fails if the warehouse has daily facts, as the new keys would map them to the wrong clients.
    """
    daily_table = warehouse.table(DAILY_FACTS)
    if daily_table.exists() and not daily_table.read().isEmpty():
        raise ValueError(
            f"The daily facts in {warehouse.root} need the key map that it has"
        )
    build = warehouse.new_build()
    run_concurrently(
        warehouse.spark,
        lambda: _get_fact_table(build).overwrite(facts),
        lambda: build.table(CLIENT_KEYS).overwrite(keys),
    )
    warehouse.publish(build)


def upsert_feeds(warehouse: Warehouse, feeds: Sequence[Feed]) -> StoredTable:
    """Upsert deduplicated monthly feeds into the fact table, assigning keys to new clients.

    An incoming value replaces all existing values for its key, even if it is null or has an
    earlier timestamp.
    """
    warehouse = warehouse.pinned()
    return merge_facts(
        _get_fact_table(warehouse), feeds, _extend_keys_from_feeds(warehouse, feeds)
    )


def replace_month(warehouse: Warehouse, feed: Feed, report_dt: DateLike) -> StoredTable:
    """Reload one source's facts for a reporting date, deleting those no longer in the feed."""
    warehouse = warehouse.pinned()
    table = _get_fact_table(warehouse)
    iso_date = to_iso_date(report_dt)
    in_slice = F.col("report_dt") == iso_date
    partition = {"month": [iso_date[:7]], "source": [str(feed.source.source_id)]}
    slice_feeds = [feed.where(in_slice)]
    reloaded = build_clustered_facts(
        table,
        deduplicate_with_client_keys(
            slice_feeds, _extend_keys_from_feeds(warehouse, slice_feeds)
        ),
    )
    facts = table.prepare(table.read(partition).where(~in_slice)).unionByName(reloaded)
    return table.overwrite(facts, partition, clustered=True)


def roll_back_failed_loads(
    warehouse: Warehouse, feeds: Sequence[Feed], attempts: DataFrame
) -> DataFrame:
    """Remove facts written by failed loads and restore the values they overwrote.

    Returns one row per rolled-back record; see ``find_rollback_records``.
    """
    warehouse = warehouse.pinned()
    table = _get_fact_table(warehouse)
    keys = warehouse.table(CLIENT_KEYS).read()
    rollback_records = materialize(
        union_all(find_rollback_records(feed, attempts) for feed in feeds)
    )

    def build_restore_feed(feed: Feed) -> Feed:
        source_rollbacks = rollback_records.where(
            F.col("source_id") == feed.source.source_id
        )
        rows = feed.rows.join(
            source_rollbacks.selectExpr("restored_seq AS arrival_seq"),
            "arrival_seq",
            "semi",
        )
        return Feed(feed.source, join_client_keys(rows, keys, strict=True))

    key_cols = ["client_id", "report_dt"]
    sources = [feed.source for feed in feeds]
    rollback_keys = materialize(
        join_client_keys(rollback_records, keys).select(
            *key_cols, F.col("source_id").alias(OWNER)
        )
    )
    partitions = get_month_partitions(rollback_keys, "report_dt")
    facts = narrowed_to(
        table.read(partitions, located=True), rollback_keys.select(*key_cols)
    )
    stale_rows = stored_rows(facts, sources, "client_id").join(
        rollback_keys, rollback_keys.columns, "left_semi"
    )
    apply_fact_changes(
        table, partitions, materialize(stale_rows), list(map(build_restore_feed, feeds))
    )
    return rollback_records


def migrate_facts(
    warehouse: Warehouse, facts: DataFrame, old_keys: DataFrame, new_keys: DataFrame
) -> DataFrame:
    """Remap existing monthly facts to new client keys and write them to the warehouse.

    Facts whose client has no new key are quarantined. Returns all facts; see ``remap_client_keys``.
    """
    remapped = materialize(remap_client_keys(facts, old_keys, new_keys))
    is_mapped = F.col("status") == "mapped"
    run_concurrently(
        warehouse.spark,
        lambda: import_facts(warehouse, remapped.where(is_mapped), new_keys),
        lambda: warehouse.set_aside(MONTHLY_FACTS.name, remapped.where(~is_mapped)),
    )
    return remapped


def _get_fact_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(MONTHLY_FACTS.unchecked())


def _extend_keys_from_feeds(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    return extend_client_keys(
        warehouse, get_distinct_clients(get_valid_rows(feed) for feed in feeds)
    )
