"""Streaming as-of lookups of clients' daily attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrhouse.analytics.profiles import join_states_as_of, build_state_changes
from attrhouse.functions.columns import quoted
from attrhouse.functions.dates import month_label
from attrhouse.model import TableSpec
from attrhouse.operators.skew import HotKeys
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.registry import Feed
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse
from attrhouse.streaming.runner import start_job

CLIENT_BUCKETS = 32


def get_lookup_results_table(warehouse: Warehouse, feed: Feed) -> StoredTable:
    """Return a feed's results table, holding each request and its matched row's date and values."""
    source = feed.source
    value_schema = feed.rows.select(
        source.period, *map(quoted, source.columns)
    ).schema.toNullable()
    spec = TableSpec(
        f"answers/{source.name}",
        f"request_id BIGINT NOT NULL, id STRING, as_of_dt DATE, {value_schema.toDDL()}",
        key=("request_id",),
        partitioning={"month": lambda: month_label("as_of_dt")},
    )
    return warehouse.table(spec)


def get_or_build_timeline(warehouse: Warehouse, feed: Feed) -> StoredTable:
    """Return a feed's state changes, bucketed and sorted by client, rebuilding the table if stale.

    Delivered rows are immutable, so their sequence numbers are enough to fingerprint the feed.
    """
    source = feed.source
    partitioning = {"bucket": lambda: F.pmod(F.xxhash64("id"), F.lit(CLIENT_BUCKETS))}
    table = warehouse.table(
        TableSpec(f"timelines/{source.name}", None, ("id",), partitioning)
    )
    arrival_stats = feed.rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64("arrival_seq"))
    ).first()
    fingerprint = {
        "arrivals": list(arrival_stats),
        "columns": get_lookup_results_table(warehouse, feed).spec.schema,
    }
    if table.properties() != fingerprint:
        table.overwrite(
            build_state_changes(feed, source.period), properties=fingerprint
        )
    return table


def start_as_of_lookups(
    warehouse: Warehouse,
    requests: DataFrame,
    feed: Feed,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append, for each request, the client version that was effective on its ``as_of_dt``.

    Each micro-batch reads only its clients' buckets of the ``get_or_build_timeline`` table.
    Requests that are redelivered or replayed after a restart are deduplicated against the results
    in their month partition.
    """
    results = get_lookup_results_table(warehouse, feed)
    timeline = get_or_build_timeline(warehouse, feed)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        months, buckets, client_ids = run_concurrently(
            warehouse.spark,
            lambda: results.partitions_of(batch_df),
            lambda: timeline.partitions_of(batch_df),
            lambda: materialize(batch_df.select("id").distinct()),
        )
        pending_df = batch_df.distinct().join(
            results.read(months), "request_id", "left_anti"
        )
        changes_df = timeline.read(buckets).join(client_ids, "id", "left_semi")
        hot_keys = HotKeys(batch_df, ["id"])
        results.append(
            join_states_as_of(pending_df, F.col("as_of_dt"), [changes_df], hot_keys)
        )

    stream_df = requests.select("request_id", "id", "as_of_dt")
    return start_job(
        warehouse, results.spec.name, stream_df, process_batch, trigger_interval
    )
