"""Assign, extend and look up client surrogate keys and attribute ids."""

from pyspark.sql import DataFrame, SparkSession
from attrhouse.functions.dates import utc_now
from attrhouse.model import CLIENT_KEYS
from attrhouse.operators.catalog import build_attribute_catalog, group_linked_sources
from attrhouse.operators.keys import assign_surrogate_keys, get_distinct_clients
from attrhouse.operators.observations import resolve_keys
from attrhouse.plans import dimensions
from attrhouse.plans.monthly import migrate_facts
from attrhouse.sources.inputs import read_feeds, read_table, read_tables
from attrhouse.sources.warehouse import Warehouse


def assign_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys from 1 to the clients of all feeds, in lexicographic raw id order."""
    return assign_surrogate_keys(
        get_distinct_clients(feed.rows for feed in read_feeds(spark, data_dir))
    )


def extend_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keys to new clients, continuing the sequence and preserving existing keys."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(CLIENT_KEYS).overwrite(
        read_table(spark, data_dir, "stored_client_keys")
    )
    clients = get_distinct_clients(feed.rows for feed in read_feeds(spark, data_dir))
    return dimensions.extend_client_keys(warehouse, clients)


def rekey_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap stored facts to the keys of a new full build, which regenerates all client keys."""
    facts, old_keys = read_tables(
        spark, data_dir, "stored_monthly_attrs", "stored_client_keys"
    )
    new_keys = assign_client_keys(spark, data_dir)
    return migrate_facts(Warehouse.scratch(spark), facts, old_keys, new_keys).select(
        "old_client_id",
        "client_id",
        "attribute_id",
        "report_dt",
        "attribute_value",
        "status",
    )


def extend_attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly observed attributes to the catalog, preserving existing attribute ids."""
    registry, observations = read_tables(
        spark, data_dir, "source_registry", "attr_observations"
    )
    warehouse = Warehouse.scratch(spark)
    run_time = utc_now()
    dimensions.refresh_attributes(warehouse, registry, run_time)
    catalog = dimensions.extend_attributes(warehouse, registry, observations, run_time)
    return catalog.select(
        "attribute_id", "source_id", "attribute_name", "data_type", "is_new"
    )


def resolve_observation_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up each observation's client key and attribute id; with ``strict``, both must exist."""
    observations, keys, registry = read_tables(
        spark, data_dir, "attr_observations", "stored_client_keys", "source_registry"
    )
    return resolve_keys(
        observations, keys, build_attribute_catalog(registry), strict=strict
    )


def linked_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sources whose attribute ids would collide if they were keyed by name alone."""
    return group_linked_sources(read_table(spark, data_dir, "source_registry"))
