"""Jobs that maintain the client key map and the source and attribute dimensions."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.model import CLIENT_KEYS, DIM_ATTRIBUTES, DIM_SOURCES
from attrhouse.operators import catalog
from attrhouse.operators.frames import get_max_id
from attrhouse.operators.keys import assign_new_keys
from attrhouse.session import run_concurrently
from attrhouse.sources.registry import Source, registry_table
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse


def refresh_sources(
    warehouse: Warehouse, registry: DataFrame, run_time: dt.datetime
) -> StoredTable:
    """Overwrite the source dimension."""
    return warehouse.table(DIM_SOURCES).overwrite(
        catalog.build_source_dimension(registry, run_time)
    )


def refresh_attributes(
    warehouse: Warehouse, registry: DataFrame, run_time: dt.datetime
) -> StoredTable:
    """Overwrite the attribute dimension, reassigning all attribute ids."""
    dimension = catalog.build_attribute_dimension(
        catalog.build_attribute_catalog(registry), run_time
    )
    return warehouse.table(DIM_ATTRIBUTES).overwrite(dimension)


def register_sources(
    warehouse: Warehouse, sources: Sequence[Source], run_time: dt.datetime
) -> list[Source]:
    """Register missing sources and attributes, and return the sources with their persisted ids.

    An existing attribute keeps its id, even if its definition now specifies another. A new one
    gets its defined id if that exceeds all existing ids, and otherwise the next available one.
    """
    spark = warehouse.spark
    warehouse = warehouse.pinned()
    dim_attributes = warehouse.table(DIM_ATTRIBUTES)
    dim_sources = warehouse.table(DIM_SOURCES)
    (resolved_sources, additions), existing_source_ids = run_concurrently(
        spark,
        lambda: _bind_attribute_ids(
            dim_attributes.read(), sources, prefer_defined=True
        ),
        dim_sources.read().where(_source_filter(sources)).select("source_id").collect,
    )
    if new_sources := [
        source for source in sources if (source.source_id,) not in existing_source_ids
    ]:
        dim_sources.append(
            catalog.build_source_dimension(registry_table(spark, new_sources), run_time)
        )
    if additions:
        new_attributes = catalog.get_defined_attributes(spark, additions)
        dim_attributes.append(
            catalog.build_attribute_dimension(new_attributes, run_time)
        )
    return resolved_sources


def refresh_dimensions(
    warehouse: Warehouse,
    sources: Sequence[Source],
    registry: DataFrame | None,
    run_time: dt.datetime,
) -> Sequence[Source]:
    """Overwrite both dimensions, and return the sources with the attribute ids that facts must use.

    Without a registry, the dimensions contain only ``sources``, with their defined ids. With one,
    its attribute ids are reassigned, and any source columns missing from it are appended.
    """
    spark = warehouse.spark
    if registry is None:
        registry = registry_table(spark, sources)
        entries = catalog.get_defined_attributes(spark, sources)
    else:
        entries = catalog.build_attribute_catalog(registry)
        sources, additions = _bind_attribute_ids(entries, sources, prefer_defined=False)
        entries = entries.unionByName(catalog.get_defined_attributes(spark, additions))
    dim_attributes = warehouse.table(DIM_ATTRIBUTES)
    run_concurrently(
        spark,
        lambda: refresh_sources(warehouse, registry, run_time),
        lambda: dim_attributes.overwrite(
            catalog.build_attribute_dimension(entries, run_time)
        ),
    )
    return sources


def extend_attributes(
    warehouse: Warehouse,
    registry: DataFrame,
    observations: DataFrame,
    run_time: dt.datetime,
) -> DataFrame:
    """Append newly observed attributes to the dimension, preserving existing ids.

    Returns the extended dimension, with ``is_new`` marking the added rows.
    """
    table = warehouse.table(DIM_ATTRIBUTES)
    existing_attributes = table.read()
    entries = catalog.discover_new_attributes(
        existing_attributes, registry, observations
    )
    new_attributes = catalog.build_attribute_dimension(entries, run_time)
    table.append(new_attributes)
    return _union_with_new_flag(existing_attributes, new_attributes)


def extend_client_keys(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Assign surrogate keys to new clients, given distinct raw ids. Existing keys are preserved.

    Returns the extended key map, with ``is_new`` marking the added rows. Keys are persisted before
    any fact can reference them, so a restarted job reuses the same keys.
    """
    table = warehouse.table(CLIENT_KEYS)
    existing_keys = table.read()
    new_keys = assign_new_keys(existing_keys, clients)
    table.append(new_keys)
    return _union_with_new_flag(existing_keys, new_keys)


def _bind_attribute_ids(
    entries: DataFrame, sources: Sequence[Source], *, prefer_defined: bool
) -> tuple[list[Source], list[Source]]:
    """Resolve attribute ids against catalog entries, assigning ids to new attributes.

    Returns all resolved sources, and the sources with new attributes narrowed to just those.
    """
    # The collect is bounded by the number of columns these sources have ever had.
    max_id, source_entries = run_concurrently(
        entries.sparkSession,
        lambda: get_max_id(entries, "attribute_id"),
        entries.where(_source_filter(sources))
        .select("attribute_id", *catalog.ATTRIBUTE_KEY)
        .collect,
    )
    existing_ids = {
        (entry.source_id, entry.attribute_name): entry.attribute_id
        for entry in source_entries
    }
    resolved_sources, additions = {}, []
    for source in sorted(sources, key=lambda source: source.source_id):
        ids = {
            name: existing_ids.get((source.source_id, name))
            for name in source.attributes
        }
        new_names = [name for name, attribute_id in ids.items() if attribute_id is None]
        for name in new_names:
            ids[name] = max_id = max(
                source.attributes[name] if prefer_defined else 0, max_id + 1
            )
        resolved_sources[source.source_id] = replace(source, attributes=ids)
        additions += (
            [resolved_sources[source.source_id].narrowed(new_names)]
            if new_names
            else []
        )
    return [resolved_sources[source.source_id] for source in sources], additions


def _source_filter(sources: Sequence[Source]) -> Column:
    return F.col("source_id").isin([source.source_id for source in sources])


def _union_with_new_flag(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    flagged = existing_rows.withColumn("is_new", F.lit(False))
    return flagged.unionByName(new_rows.withColumn("is_new", F.lit(True)))
