"""Jobs that maintain SCD Type 2 histories of client attribute values, keyed by raw client id."""

from pyspark.sql import DataFrame

from attrhouse.functions.dates import OPEN_END_DATE, coalesce_open_end
from attrhouse.model import VALUE_HISTORY
from attrhouse.operators import intervals, scd2
from attrhouse.operators.eav import unpivot
from attrhouse.operators.feeds import get_valid_rows, deduplicate_feed
from attrhouse.operators.frames import keep_last
from attrhouse.operators.intervals import END_COL, START_COL
from attrhouse.operators.observations import OBSERVATION_KEY
from attrhouse.session import run_concurrently
from attrhouse.sources.registry import Feed
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse

OBSERVED_HISTORY = "observed_value_history"
COMPACT_HISTORY = "compact_value_history"
REPAIRED_HISTORY = "repaired_daily_history"
LATE_CHANGES = "late_changes"
REVERSED_VERSIONS = "reversed_versions"

_SERIES_KEY = ["id", "attribute_name"]
_OPEN_PARTITION = {"open": ["true"]}


def init_value_history(warehouse: Warehouse, feed: Feed) -> StoredTable:
    """Initialize the value history with each client's latest open version from a daily feed."""
    open_versions = get_valid_rows(
        feed.where(coalesce_open_end(END_COL) == OPEN_END_DATE)
    )
    latest_versions = keep_last(open_versions, ["id"], [START_COL, "arrival_seq"])
    versions = unpivot(
        latest_versions,
        ["id", START_COL, coalesce_open_end(END_COL).alias(END_COL)],
        feed.source.columns,
    )
    return warehouse.table(VALUE_HISTORY).overwrite(versions, clustered=True)


def apply_observations(warehouse: Warehouse, observations: DataFrame) -> StoredTable:
    """Apply one source's observations to the value history, quarantining late-arriving changes.

    Only the open partition is overwritten; newly closed versions are appended to the closed one.
    Reapplying the same observations is idempotent for both the history and the quarantine.
    """
    table = warehouse.table(VALUE_HISTORY)
    open_versions = table.read(_OPEN_PARTITION)
    daily_values = scd2.get_daily_values(observations, _SERIES_KEY)
    updated = scd2.apply_changes(open_versions, daily_values, _SERIES_KEY)
    late_changes = scd2.find_unapplied_values(
        scd2.late_changes(open_versions, daily_values, _SERIES_KEY),
        table.read(),
        _SERIES_KEY,
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.overwrite(updated, _OPEN_PARTITION, clustered=True),
        lambda: warehouse.add_to_quarantine(LATE_CHANGES, late_changes),
    )
    return table


def rebuild_from_observations(
    warehouse: Warehouse, observations: DataFrame
) -> StoredTable:
    """Rebuild the full history from raw observations, applying late arrivals in date order."""
    versions = scd2.build_versions_with_stats(
        scd2.get_daily_values(observations, OBSERVATION_KEY), OBSERVATION_KEY
    )
    return warehouse.table(OBSERVED_HISTORY).overwrite(versions)


def compact_history(warehouse: Warehouse, feed: Feed) -> StoredTable:
    """Write a daily feed as per-attribute history, merging adjacent versions with equal values."""
    # Repartition by client before unpivoting so the windows for all attributes share one shuffle.
    unpivoted = unpivot(
        deduplicate_feed(feed).repartition("id"),
        ["id", START_COL, END_COL],
        feed.source.columns,
    )
    compacted = intervals.merge_adjacent_equal_versions(
        unpivoted, _SERIES_KEY, "attribute_value"
    )
    return warehouse.table(COMPACT_HISTORY).overwrite(compacted)


def repair_history(warehouse: Warehouse, feed: Feed) -> StoredTable:
    """Write a daily feed with overlaps trimmed, quarantining versions that end before they start."""
    versions = deduplicate_feed(feed)
    repaired = intervals.trim_overlaps(versions, ["id"])
    table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(REPAIRED_HISTORY).overwrite(
            repaired.select("id", START_COL, END_COL, "shortened", *feed.source.columns)
        ),
        lambda: warehouse.set_aside(
            REVERSED_VERSIONS, intervals.reversed_versions(versions)
        ),
    )
    return table
