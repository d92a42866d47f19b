"""Load monthly feeds whose schema evolves between slices."""

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.functions.dates import parse_date, utc_now
from attrhouse.model import ATTRIBUTE_HISTORY, DIM_ATTRIBUTES, MONTHLY_FACTS
from attrhouse.operators.catalog import ATTRIBUTE_KEY
from attrhouse.operators.feeds import get_rejected_rows
from attrhouse.operators.frames import inline_table, union_all
from attrhouse.operators.history import build_history_from_listings
from attrhouse.operators.keys import get_distinct_clients
from attrhouse.operators.skew import salted_join
from attrhouse.plans.dimensions import extend_client_keys, register_sources
from attrhouse.plans.facts import build_clustered_facts, deduplicate_with_client_keys
from attrhouse.session import run_concurrently
from attrhouse.sources.registry import (
    MONTHLY,
    Feed,
    Source,
    SourceError,
    enumerate_attributes,
)
from attrhouse.sources.slices import SliceFolder, find_slices, read_slices, slice_schema
from attrhouse.sources.warehouse import Warehouse


def load_evolving_feed(
    warehouse: Warehouse,
    source_dir: str,
    source: Source,
    run_time: dt.datetime | None = None,
) -> None:
    """Reload a source from all its slices, inferring its attributes from the file schemas.

    Every non-standard column is an attribute. New ones are added to the attribute dimension, and
    the attribute history records when each was added or removed. A column produces facts only for
    slices that contain it, so the fact table schema is unchanged. Other sources are not affected.
    """
    if source.cadence != MONTHLY:
        raise SourceError(
            f"The slices of {source.name} are not snapshots that could date a column"
        )
    spark, warehouse = warehouse.spark, warehouse.pinned()
    folders = find_slices(spark, source_dir, source)
    if not folders:
        return
    scans, listings = _discover_slice_schemas(spark, source, folders)
    attribute_ids = enumerate_attributes(
        1, (name for scan in scans for name in scan.source.columns)
    )
    discovered_source = replace(source, attributes=attribute_ids)
    (registered_source,), client_keys = run_concurrently(
        spark,
        lambda: register_sources(warehouse, [discovered_source], run_time or utc_now()),
        lambda: extend_client_keys(
            warehouse, get_distinct_clients(scan.rows for scan in scans)
        ),
    )
    feeds = [
        Feed(registered_source.narrowed(scan.source.columns), scan.rows)
        for scan in scans
    ]

    fact_table = warehouse.table(MONTHLY_FACTS)
    history_table = warehouse.table(ATTRIBUTE_HISTORY)
    source_partitions = {"source": [str(source.source_id)]}
    other_sources_history = history_table.read().where(
        ~F.col("source_id").eqNullSafe(source.source_id)
    )
    rejected_rows = union_all(
        (get_rejected_rows(feed) for feed in feeds), fill_missing=True
    )
    run_concurrently(
        spark,
        lambda: fact_table.overwrite(
            build_clustered_facts(
                fact_table, deduplicate_with_client_keys(feeds, client_keys)
            ),
            source_partitions,
            clustered=True,
        ),
        lambda: history_table.overwrite(
            other_sources_history.unionByName(build_history_from_listings(listings))
        ),
        lambda: warehouse.set_aside(source.name, rejected_rows),
    )


def get_attribute_usage(warehouse: Warehouse) -> DataFrame:
    """Return each history row with its attribute's monthly ``fact_rows`` and ``null_values``."""
    warehouse = warehouse.pinned()
    counts = (
        warehouse.table(MONTHLY_FACTS)
        .read()
        .groupBy("attribute_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull("attribute_value")).alias("null_values"),
        )
    )
    attributes = (
        warehouse.table(DIM_ATTRIBUTES).read().select("attribute_id", *ATTRIBUTE_KEY)
    )
    usage = attributes.join(counts, "attribute_id").drop("attribute_id")
    history = warehouse.table(ATTRIBUTE_HISTORY).read()
    return salted_join(history, usage, ATTRIBUTE_KEY).fillna(
        {"fact_rows": 0, "null_values": 0}
    )


def _discover_slice_schemas(
    spark: SparkSession, source: Source, folders: Sequence[SliceFolder]
) -> tuple[list[Feed], DataFrame]:
    """Return one feed per distinct slice schema, and a listing of each slice's attributes."""
    schemas = run_concurrently(
        spark, *(partial(slice_schema, spark, folder) for folder in folders)
    )
    folders_by_schema = defaultdict(list)
    for folder, schema in zip(folders, schemas):
        folders_by_schema[schema].append(folder)

    scans, listing_rows = [], []
    for schema, schema_folders in folders_by_schema.items():
        columns = [name for name in schema.names if name not in source.standard_columns]
        discovered_source = replace(source, attributes=enumerate_attributes(1, columns))
        scans.append(
            read_slices(spark, discovered_source, schema_folders, allow_file_order=True)
        )
        listing_rows += [
            (0, source.source_id, folder.value, columns) for folder in schema_folders
        ]
    listing_schema = "listing_id BIGINT, source_id BIGINT, listed_dt STRING, attribute_names ARRAY<STRING>"
    listings = inline_table(spark, listing_rows, listing_schema)
    return scans, listings.withColumn("listed_dt", parse_date("listed_dt"))
