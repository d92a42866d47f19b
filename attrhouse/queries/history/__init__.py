"""Maintain and query the attribute history of each source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from attrhouse.functions.dates import DateLike
from attrhouse.operators import history
from attrhouse.plans import history as jobs
from attrhouse.sources.inputs import read_table
from attrhouse.sources.warehouse import Warehouse

REPORTING_DAYS = ("2024-01-22", "2024-02-22", "2024-03-22")


def attribute_history_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table and replay all add and retire requests into it."""
    requests = read_table(spark, data_dir, "attribute_requests")
    return jobs.rebuild_from_requests(Warehouse.scratch(spark), requests).read()


def history_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly requested attributes as open rows, leaving existing rows unchanged."""
    requests = read_table(spark, data_dir, "attribute_requests")
    return jobs.add_attributes(
        _create_warehouse_with_history(spark, data_dir), requests
    ).read()


def history_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete attributes by closing their current rows."""
    requests = read_table(spark, data_dir, "attribute_requests")
    return jobs.retire_attributes(
        _create_warehouse_with_history(spark, data_dir), requests
    ).read()


def history_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and retire attributes so that the history matches each source's latest listing."""
    listings = read_table(spark, data_dir, "attribute_listings")
    return jobs.sync_attributes(
        _create_warehouse_with_history(spark, data_dir), listings
    ).read()


def history_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full history from the sources' dated listings."""
    listings = read_table(spark, data_dir, "attribute_listings")
    return jobs.rebuild_from_listings(Warehouse.scratch(spark), listings).read()


def history_as_of(
    spark: SparkSession,
    data_dir: str,
    day: DateLike = "2024-02-22",
    source_id: int | None = None,
) -> DataFrame:
    """Return the attributes active as of ``day``, optionally filtered to one source."""
    return history.get_history_as_of(_read_history(spark, data_dir), day, source_id)


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently active attributes of each source."""
    return history.get_current_attributes(_read_history(spark, data_dir))


def history_active_counts(
    spark: SparkSession, data_dir: str, days: Sequence[DateLike] = REPORTING_DAYS
) -> DataFrame:
    """Count the active attributes per source on each of the given days."""
    return history.count_active_attributes(_read_history(spark, data_dir), days)


def history_diff(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = "2024-01-22",
    end_date: DateLike = "2024-03-22",
) -> DataFrame:
    """Return the attributes added to or removed from each source between two dates."""
    return history.get_changes_between(
        _read_history(spark, data_dir), start_date, end_date
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_attributes_history")


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    jobs.import_history(warehouse, _read_history(spark, data_dir))
    return warehouse
