"""Streaming jobs, each backfilled by replaying a full table as a file stream."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.model import CLIENT_KEYS
from attrhouse.operators.frames import get_max_id
from attrhouse.session import run_concurrently
from attrhouse.sources.bank import CLIENT_CARDS, MONTHLY_SOURCES
from attrhouse.sources.inputs import read_feed, read_table, read_tables
from attrhouse.sources.registry import Feed, Source
from attrhouse.sources.warehouse import Warehouse
from attrhouse.streaming.arrivals import ARRIVAL_COUNTS, maintain_arrival_counts
from attrhouse.streaming.catalog import LIVE_CATALOG, maintain_catalog
from attrhouse.streaming.facts import LIVE_FACTS, maintain_facts
from attrhouse.streaming.keys import maintain_client_keys
from attrhouse.streaming.lookups import start_as_of_lookups, get_lookup_results_table
from attrhouse.streaming.runner import replay_as_stream
from attrhouse.streaming.versions import LIVE_VERSIONS, maintain_versions


def stream_monthly_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly facts as files from both monthly feeds arrive."""
    return _run_fact_stream(spark, data_dir, MONTHLY_SOURCES)


def stream_daily_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily facts as closed and open SCD2 versions arrive."""
    return _run_fact_stream(spark, data_dir, [CLIENT_CARDS])


def stream_scd2_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD2 versions of observed values, correcting them when late observations arrive."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(
        read_table(spark, data_dir, "attr_observations"), "observation_id"
    )
    maintain_versions(warehouse, stream).awaitTermination()
    return warehouse.table(LIVE_VERSIONS).read()


def stream_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored surrogate key mapping as new clients appear in the observations."""
    stored_keys, observations = read_tables(
        spark, data_dir, "stored_client_keys", "attr_observations"
    )
    warehouse = Warehouse.scratch(spark)
    keys_table, stream, max_stored_id = run_concurrently(
        spark,
        lambda: warehouse.table(CLIENT_KEYS).overwrite(stored_keys),
        lambda: replay_as_stream(observations, "observation_id"),
        lambda: get_max_id(stored_keys, "client_id"),
    )
    maintain_client_keys(warehouse, stream).awaitTermination()
    return keys_table.read().withColumn("is_new", F.col("client_id") > max_stored_id)


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming observations per source and hour, deduplicating redeliveries."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(
        read_table(spark, data_dir, "attr_observations"), "observation_id"
    )
    maintain_arrival_counts(warehouse, stream).awaitTermination()
    return warehouse.table(ARRIVAL_COUNTS).read()


def stream_attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalog from each source's listings, soft-deleting attributes no longer listed."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(
        read_table(spark, data_dir, "attribute_listings"), "listing_id"
    )
    maintain_catalog(warehouse, stream).awaitTermination()
    return warehouse.table(LIVE_CATALOG).read().drop("listing")


def stream_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each request once, looking up its client's daily attributes as of its date."""
    warehouse = Warehouse.scratch(spark)
    feed = read_feed(spark, data_dir, CLIENT_CARDS)
    stream = replay_as_stream(
        read_table(spark, data_dir, "lookup_requests"), "request_id"
    )
    start_as_of_lookups(warehouse, stream, feed).awaitTermination()
    return get_lookup_results_table(warehouse, feed).read()


def _run_fact_stream(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> DataFrame:
    def replay_feed(source: Source) -> Feed:
        return Feed(
            source,
            replay_as_stream(read_feed(spark, data_dir, source).rows, "arrival_seq"),
        )

    warehouse = Warehouse.scratch(spark)
    streams = run_concurrently(
        spark, *(partial(replay_feed, source) for source in sources)
    )
    maintain_facts(warehouse, streams).awaitTermination()
    return warehouse.table(LIVE_FACTS[sources[0].cadence]).read().drop("arrival_seq")
