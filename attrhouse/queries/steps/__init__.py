"""Individual load steps, exposed for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from attrhouse.functions.attributes import attribute_description, attribute_type
from attrhouse.model import MONTHLY_FACTS
from attrhouse.operators import catalog, eav, feeds, keys
from attrhouse.operators.frames import conform_to_schema
from attrhouse.operators.skew import HotKeys
from attrhouse.queries.warehouse import ORDERS
from attrhouse.session import new_scratch_path
from attrhouse.sources.bank import CLIENT_CARDS, CREDIT_CARDS, DEBIT_CARDS
from attrhouse.sources.inputs import read_feed, read_feeds, read_table, read_tables
from attrhouse.sources.registry import Source
from attrhouse.sources.slices import find_slices, read_slices, write_slices
from attrhouse.sources.warehouse import Warehouse


def scan_partition(
    spark: SparkSession, data_dir: str, source: Source = CREDIT_CARDS
) -> DataFrame:
    """Write a feed to slice directories and read the full rows back as a load would."""
    feed = read_feed(spark, data_dir, source)
    source_dir = new_scratch_path(spark, "deliveries")
    write_slices(feed, source_dir)
    scanned_feed = read_slices(spark, source, find_slices(spark, source_dir, source))
    return conform_to_schema(scanned_feed.rows, feed.rows.schema.toDDL())


def normalize_audit_columns(
    spark: SparkSession, data_dir: str, source: Source = ORDERS
) -> DataFrame:
    """The source id and the standard columns that a registry entry derives for each row."""
    return read_feed(spark, data_dir, source).rows.select(
        source.tag(), *source.standard_columns
    )


def slice_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest arrival for each feed slice."""
    return feeds.count_rows_per_slice(read_feeds(spark, data_dir))


def dedup_keep_last(
    spark: SparkSession, data_dir: str, source: Source = CLIENT_CARDS
) -> DataFrame:
    """Deduplicate a feed, keeping the latest wide row per client and period."""
    return feeds.deduplicate_feed(read_feed(spark, data_dir, source))


def distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw client ids across all feeds."""
    return keys.get_distinct_clients(feed.rows for feed in read_feeds(spark, data_dir))


def lookup_client_key(
    spark: SparkSession, data_dir: str, source: Source = CLIENT_CARDS
) -> DataFrame:
    """Look up the stored client key for each feed row, returning null if there is no match."""
    df = read_feed(spark, data_dir, source).rows.select("id", "arrival_seq")
    stored_keys = read_table(spark, data_dir, "stored_client_keys")
    return keys.join_client_keys(df, stored_keys, hot=HotKeys(df, ["id"]))


def assign_attribute_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an attribute id to each registered business column."""
    attribute_catalog = catalog.build_attribute_catalog(
        read_table(spark, data_dir, "source_registry")
    )
    return attribute_catalog.select(*catalog.ATTRIBUTE_KEY, "attribute_id")


def lookup_attribute_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog id to each attribute history row, or null if its name is not registered."""
    history, registry = read_tables(
        spark, data_dir, "dim_attributes_history", "source_registry"
    )
    return catalog.attach_attribute_ids(
        history, catalog.build_attribute_catalog(registry)
    )


def classify_attribute_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the catalog type and description for each name in the attribute history."""
    history = read_table(spark, data_dir, "dim_attributes_history")
    attribute_names = history.select("attribute_name").dropna().distinct()
    return attribute_names.withColumns(
        {
            "data_type": attribute_type("attribute_name"),
            "attribute_description": attribute_description("attribute_name"),
        }
    )


def stringify_values(
    spark: SparkSession, data_dir: str, source: Source = DEBIT_CARDS
) -> DataFrame:
    """Cast a feed's business columns to the string format used in the fact tables."""
    df = read_feed(spark, data_dir, source).rows.select("arrival_seq", *source.columns)
    return df.withColumns(
        dict(zip(source.columns, eav.cast_values_to_string(source.columns)))
    )


def unpivot_wide(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "customer",
    key_column: str = "c_custkey",
) -> DataFrame:
    """Unpivot any wide table, registered or not, into attribute names and string values."""
    df = read_table(spark, data_dir, table_name)
    return eav.unpivot(
        df, [key_column], [name for name in df.columns if name != key_column]
    )


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write another loader's monthly facts to the partitioned layout and read them back."""
    facts = read_table(spark, data_dir, "stored_monthly_attrs")
    return (
        Warehouse.scratch(spark)
        .table(MONTHLY_FACTS.unchecked())
        .overwrite(facts)
        .read()
    )
