"""Data quality checks that report constraint violations in stored tables and feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from attrhouse.model import ATTRIBUTE_HISTORY, MONTHLY_FACTS, ForeignKey
from attrhouse.operators import history
from attrhouse.operators.catalog import get_registered_attributes
from attrhouse.operators.constraints import (
    find_duplicate_keys,
    count_nulls,
    find_orphan_keys,
)
from attrhouse.operators.feeds import misleading_hashes, deduplicate_feed
from attrhouse.operators.frames import union_all
from attrhouse.operators.intervals import find_interval_issues
from attrhouse.session import run_concurrently
from attrhouse.sources.bank import BANK_SOURCES, CLIENT_CARDS, MONTHLY_SOURCES
from attrhouse.sources.inputs import read_feed, read_feeds, read_table, read_tables

PRIMARY_KEYS = {
    "stored_monthly_attrs": MONTHLY_FACTS.key,
    "dim_attributes_history": ATTRIBUTE_HISTORY.key,
    **{source.name: ("id", source.period) for source in BANK_SOURCES},
}

FOREIGN_KEYS = (
    ForeignKey("stored_monthly_attrs", "source_id", "source_registry", "source_id"),
    ForeignKey("stored_monthly_attrs", "client_id", "stored_client_keys", "client_id"),
    ForeignKey("stored_monthly_attrs", "attribute_id", "catalog", "attribute_id"),
    ForeignKey("stored_monthly_attrs", "row_loading_id", "load_attempts", "loading_id"),
    ForeignKey("load_attempts", "source_id", "source_registry", "source_id"),
    ForeignKey("dim_attributes_history", "source_id", "source_registry", "source_id"),
    *(
        ForeignKey(source.name, "loading_id", "load_attempts", "loading_id")
        for source in BANK_SOURCES
    ),
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the stored tables and feeds."""
    return find_duplicate_keys(
        _read_tables_by_name(spark, data_dir, *PRIMARY_KEYS), PRIMARY_KEYS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each primary key column."""
    return count_nulls(
        _read_tables_by_name(spark, data_dir, *PRIMARY_KEYS), PRIMARY_KEYS
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys that reference missing sources, attributes, clients or loads."""
    parent_tables = ("source_registry", "stored_client_keys", "load_attempts")
    tables = _read_tables_by_name(spark, data_dir, *PRIMARY_KEYS, *parent_tables)
    attribute_count = get_registered_attributes(tables["source_registry"]).count()
    tables["catalog"] = spark.range(1, attribute_count + 1).toDF("attribute_id")
    return find_orphan_keys(tables, FOREIGN_KEYS)


def check_scd2_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversed intervals, overlaps and gaps in the daily feed, which a build loads as is."""
    return find_interval_issues(
        deduplicate_feed(read_feed(spark, data_dir, CLIENT_CARDS)), ["id"]
    )


def check_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered rows whose hash changed while their values did not, or vice versa."""
    feeds = read_feeds(spark, data_dir)
    return union_all(
        run_concurrently(spark, *(partial(misleading_hashes, feed) for feed in feeds))
    )


def check_history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attribute history rows with missing fields, reversed dates, wrong flags or overlaps."""
    return history.count_inconsistencies(
        read_table(spark, data_dir, "dim_attributes_history")
    )


def observations_outside_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations that fall outside the validity intervals of their source attribute."""
    tables = read_tables(spark, data_dir, "dim_attributes_history", "attr_observations")
    return history.count_observations_outside_validity(*tables)


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))
