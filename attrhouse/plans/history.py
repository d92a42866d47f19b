"""Jobs that maintain the attribute history table. All are idempotent and none deletes rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.model import ATTRIBUTE_HISTORY
from attrhouse.operators import history
from attrhouse.session import run_concurrently
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse

REQUESTS_TABLE = "attribute_requests"


def create_history(warehouse: Warehouse) -> StoredTable:
    """Create an empty history table if none exists. It rejects names over 255 characters."""
    table = warehouse.table(ATTRIBUTE_HISTORY)
    return table if table.exists() else table.overwrite(table.read())


def import_history(warehouse: Warehouse, df: DataFrame) -> StoredTable:
    """Import a manually maintained history as is, without validation."""
    return _get_unchecked_history_table(warehouse).overwrite(df)


def rebuild_from_requests(warehouse: Warehouse, requests: DataFrame) -> StoredTable:
    """Rebuild the history by replaying all requests, quarantining invalid ones."""
    table, _ = run_concurrently(
        warehouse.spark,
        lambda: create_history(warehouse).overwrite(history.replay_requests(requests)),
        lambda: warehouse.set_aside(
            REQUESTS_TABLE, history.get_rejected_requests(requests)
        ),
    )
    return table


def rebuild_from_listings(warehouse: Warehouse, listings: DataFrame) -> StoredTable:
    """Rebuild the history from all listings, including late-arriving ones."""
    return warehouse.table(ATTRIBUTE_HISTORY).overwrite(
        history.build_history_from_listings(listings)
    )


def add_attributes(warehouse: Warehouse, requests: DataFrame) -> StoredTable:
    """Apply the add requests, quarantining invalid ones. Existing files are not rewritten."""
    table = warehouse.table(ATTRIBUTE_HISTORY)
    add_requests = requests.where(F.col("change_kind") == history.ADD)
    run_concurrently(
        warehouse.spark,
        lambda: table.append(history.build_insert_rows(table.read(), add_requests)),
        lambda: warehouse.add_to_quarantine(
            REQUESTS_TABLE, history.get_rejected_requests(add_requests)
        ),
    )
    return table


def retire_attributes(warehouse: Warehouse, requests: DataFrame) -> StoredTable:
    """Apply the retire requests."""
    table = _get_unchecked_history_table(warehouse)
    return table.overwrite(history.retire(table.read(), requests))


def sync_attributes(warehouse: Warehouse, listings: DataFrame) -> StoredTable:
    """Synchronize the history with each source's latest listing."""
    table = _get_unchecked_history_table(warehouse)
    return table.overwrite(history.sync_history(table.read(), listings))


def _get_unchecked_history_table(warehouse: Warehouse) -> StoredTable:
    """Return the history table without validation, so existing invalid rows can be rewritten."""
    return warehouse.table(ATTRIBUTE_HISTORY.unchecked())
