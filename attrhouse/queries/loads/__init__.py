"""Audit loads and recover from load failures."""

from pyspark.sql import DataFrame, SparkSession

from attrhouse.analytics.lineage import build_fact_lineage
from attrhouse.functions.dates import DateLike, utc_now
from attrhouse.model import LOAD_ATTEMPTS
from attrhouse.operators import loads
from attrhouse.plans import recovery
from attrhouse.plans.monthly import roll_back_failed_loads
from attrhouse.plans.refresh import refresh_facts, refresh_log
from attrhouse.sources.bank import MONTHLY_SOURCES
from attrhouse.sources.inputs import read_feeds, read_table, read_tables
from attrhouse.sources.warehouse import Warehouse


def log_load_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the finished attempts to the log of a full build, and return the new entries."""
    warehouse = Warehouse.scratch(spark)
    refresh_log(warehouse, read_feeds(spark, data_dir), utc_now())
    attempts, registry = read_tables(
        spark, data_dir, "load_attempts", "source_registry"
    )
    return recovery.log_outcomes(warehouse, attempts, registry)


def resume_pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the loads that have no successful attempt, and return those loads."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(LOAD_ATTEMPTS).overwrite(
        read_table(spark, data_dir, "load_attempts")
    )
    return recovery.resume_pending_loads(warehouse, read_feeds(spark, data_dir))


def rollback_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly facts, roll back failed loads, and return each affected record's outcome."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_feeds(spark, data_dir, MONTHLY_SOURCES)
    refresh_facts(warehouse, feeds)
    return roll_back_failed_loads(
        warehouse, feeds, read_table(spark, data_dir, "load_attempts")
    )


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts reported by loads with the actual row counts in the feeds."""
    attempts = read_table(spark, data_dir, "load_attempts")
    return loads.reconcile_counts(read_feeds(spark, data_dir), attempts)


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load failures, retries, volume and duration by source and month."""
    return loads.compute_monthly_load_metrics(
        read_table(spark, data_dir, "load_attempts")
    )


def find_missing_slices(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = "2023-01-01",
    end_date: DateLike = "2023-12-31",
) -> DataFrame:
    """Return each source's date ranges with no loaded slices in a period, for backfilling."""
    registry, attempts = read_tables(
        spark, data_dir, "source_registry", "load_attempts"
    )
    return loads.missing_slices(registry, attempts, start_date, end_date)


def trace_fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each stored fact: its client, attribute, source and load."""
    table_names = (
        "stored_monthly_attrs",
        "stored_client_keys",
        "source_registry",
        "load_attempts",
    )
    return build_fact_lineage(*read_tables(spark, data_dir, *table_names))
