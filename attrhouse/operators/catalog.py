"""The source and attribute dimensions, built from a registry table of any size.

Attributes are keyed by source and name, so a name used by two sources has two ids.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.functions.attributes import attribute_description, attribute_type
from attrhouse.functions.dates import OPEN_END_DATE, timestamp_literal
from attrhouse.model import DIM_ATTRIBUTES, DIM_SOURCES
from attrhouse.operators.components import connected_components
from attrhouse.operators.frames import conform_to_schema, get_max_id, inline_table
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.operators.skew import HotKeys, salted_join
from attrhouse.session import materialize
from attrhouse.sources.registry import Source

ATTRIBUTE_KEY = ["source_id", "attribute_name"]

# The validity period assigned to every registered source.
VALID_FROM = dt.datetime(2023, 1, 1)
VALID_TO = dt.datetime.fromisoformat(OPEN_END_DATE)


def add_audit_timestamps(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Set the created and updated audit timestamps to ``run_time``."""
    run_ts = timestamp_literal(run_time)
    return df.withColumns({"row_create_dtime": run_ts, "row_update_dtime": run_ts})


def build_source_dimension(registry: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Build one row per registered source, with audit timestamps and the default validity period."""
    validity = {
        "valid_from": timestamp_literal(VALID_FROM),
        "valid_to": timestamp_literal(VALID_TO),
    }
    return conform_to_schema(
        add_audit_timestamps(registry, run_time).withColumns(validity),
        DIM_SOURCES.schema,
    )


def get_registered_attributes(registry: DataFrame) -> DataFrame:
    """Return each source's distinct non-null column names, with ``position`` in first-seen order."""
    names = F.array_distinct(F.array_compact("business_columns"))
    return registry.select(
        "source_id",
        "update_frequency",
        F.posexplode(names).alias("position", "attribute_name"),
    )


def build_attribute_catalog(registry: DataFrame) -> DataFrame:
    """Assign data types and ids to registered attributes, numbered from 1 by source and position."""
    return _build_catalog_entries(
        get_registered_attributes(registry), ["source_id", "position"], after=0
    )


def get_defined_attributes(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Return catalog entries for ``sources``, using the attribute ids they define."""
    entries = [
        (attribute_id, source.source_id, name, source.cadence)
        for source in sources
        for name, attribute_id in source.attributes.items()
    ]
    schema = "attribute_id INT, source_id BIGINT, attribute_name STRING, update_frequency STRING"
    entries_df = inline_table(spark, entries, schema)
    return entries_df.withColumn("data_type", attribute_type("attribute_name"))


def discover_new_attributes(
    catalog_df: DataFrame, registry: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Return entries for uncatalogued attributes of registered sources, with ids after the max id."""
    unmatched_df = (
        observations_df.select(*ATTRIBUTE_KEY)
        .dropna()
        .distinct()
        .join(catalog_df, ATTRIBUTE_KEY, "left_anti")
    )
    frequencies_df = registry.select("source_id", "update_frequency")
    hot = HotKeys(observations_df, ["source_id"])
    new_attributes_df = salted_join(
        unmatched_df, frequencies_df, ["source_id"], "inner", hot=hot
    )
    return _build_catalog_entries(
        new_attributes_df, ATTRIBUTE_KEY, after=get_max_id(catalog_df, "attribute_id")
    )


def build_attribute_dimension(
    catalog_df: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Convert catalog entries to attribute dimension rows."""
    attributes_df = catalog_df.withColumn(
        "attribute_description", attribute_description("attribute_name")
    )
    return conform_to_schema(
        add_audit_timestamps(attributes_df, run_time), DIM_ATTRIBUTES.schema
    )


def attach_attribute_ids(
    df: DataFrame,
    catalog_df: DataFrame,
    *,
    strict: bool = False,
    hot: HotKeys | None = None
) -> DataFrame:
    """Look up ``attribute_id`` by source and name. Unmatched rows get null, or raise if ``strict``.

    The catalog grows with the registry, so it is not assumed to be small enough to broadcast.
    """
    joined_df = salted_join(
        df, catalog_df.select(*ATTRIBUTE_KEY, "attribute_id"), ATTRIBUTE_KEY, hot=hot
    )
    if not strict:
        return joined_df
    message = F.format_string("Source %s has no attribute %s", *ATTRIBUTE_KEY)
    return joined_df.where(
        F.isnull(F.assert_true(F.isnotnull("attribute_id"), message))
    )


def group_linked_sources(registry: DataFrame) -> DataFrame:
    """Group sources that are directly or transitively connected by shared column names.

    Within a group, attribute ids would collide if they were keyed by name alone. Returns each source
    with its group's lowest source id, the group size, and its number of shared column names.
    """
    attributes_df = get_registered_attributes(registry).select(*ATTRIBUTE_KEY)
    # Linking each source to the lowest source id per name connects them without a pairwise join.
    min_sources_df = (
        attributes_df.groupBy("attribute_name")
        .agg(F.min("source_id").alias("first_user"), F.count("*").alias("users"))
        .where("users > 1")
    )
    shared_df = salted_join(attributes_df, min_sources_df, ["attribute_name"], "inner")
    edges_df = materialize(shared_df.select("source_id", "first_user"))
    groups_df = connected_components(edges_df).toDF(
        "source_id", "group_id", "group_size"
    )
    shared_counts_df = edges_df.groupBy("source_id").agg(
        F.count("*").alias("shared_names")
    )
    return (
        registry.select("source_id")
        .join(groups_df, "source_id", "left")
        .join(shared_counts_df, "source_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "source_id"))
        .fillna({"group_size": 1, "shared_names": 0})
    )


def _build_catalog_entries(
    attributes_df: DataFrame, order_by: Sequence[str], after: int
) -> DataFrame:
    return add_row_numbers(attributes_df, order_by, "attribute_id", after=after).select(
        F.col("attribute_id").cast("int"),
        *ATTRIBUTE_KEY,
        attribute_type("attribute_name").alias("data_type"),
        "update_frequency",
    )
