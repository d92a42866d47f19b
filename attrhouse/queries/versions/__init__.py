"""Queries that build, repair and read the SCD2 history of client attributes."""

from pyspark.sql import DataFrame, SparkSession

from attrhouse.analytics import daily
from attrhouse.analytics.profiles import get_profiles_as_of
from attrhouse.functions.dates import DateLike
from attrhouse.operators.eav import unpivot
from attrhouse.operators.feeds import deduplicate_feed
from attrhouse.operators.intervals import END_COL, START_COL, filter_valid_on
from attrhouse.operators.observations import (
    compare_as_of_with_current,
    filter_by_source,
)
from attrhouse.operators.scd2 import build_wide_versions
from attrhouse.plans import versions
from attrhouse.sources.bank import CLIENT_CARDS
from attrhouse.sources.inputs import read_feed, read_feeds, read_table
from attrhouse.sources.registry import Feed
from attrhouse.sources.warehouse import Warehouse

OVERDUE_DEBT = "lne_tot_debt_ovrd_rub_amt"
STOP_LIST = "cc_stoplist"


def scd2_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply observations to the daily feed's open versions, creating one version per change."""
    warehouse = Warehouse.scratch(spark)
    versions.init_value_history(warehouse, read_feed(spark, data_dir, CLIENT_CARDS))
    observations = filter_by_source(
        read_table(spark, data_dir, "attr_observations"), CLIENT_CARDS
    )
    return versions.apply_observations(warehouse, observations).read()


def scd2_rebuild_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full value history from all observations, including late-arriving ones."""
    observations = read_table(spark, data_dir, "attr_observations")
    return versions.rebuild_from_observations(
        Warehouse.scratch(spark), observations
    ).read()


def scd2_compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily history by merging each attribute's adjacent versions with equal values."""
    feed = read_feed(spark, data_dir, CLIENT_CARDS)
    return versions.compact_history(Warehouse.scratch(spark), feed).read()


def scd2_repair_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close stale open versions and trim overlaps, leaving at most one version per client per day."""
    feed = read_feed(spark, data_dir, CLIENT_CARDS)
    return versions.repair_history(Warehouse.scratch(spark), feed).read()


def values_as_of(
    spark: SparkSession, data_dir: str, as_of_date: DateLike = "2023-04-03"
) -> DataFrame:
    """Return each client's daily attribute values that were valid on ``as_of_date``."""
    feed = read_feed(spark, data_dir, CLIENT_CARDS)
    # Filtering first is safe: deduplication keeps the row with the latest end date, which covers
    # the as-of date whenever any of its duplicates does.
    valid_df = deduplicate_feed(
        Feed(feed.source, filter_valid_on(feed.rows, as_of_date))
    )
    values = unpivot(valid_df, ["id", START_COL, END_COL], feed.source.columns)
    return values.select("id", "attribute_name", "attribute_value", START_COL, END_COL)


def values_known_at(
    spark: SparkSession, data_dir: str, as_of_date: DateLike = "2024-02-22"
) -> DataFrame:
    """Compare a date's values as known at end of day with its values after late observations."""
    return compare_as_of_with_current(
        read_table(spark, data_dir, "attr_observations"), as_of_date
    )


def wide_client_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide SCD2 history with a new version whenever any daily attribute changes."""
    observations = filter_by_source(
        read_table(spark, data_dir, "attr_observations"), CLIENT_CARDS
    )
    return build_wide_versions(observations, CLIENT_CARDS.columns)


def point_in_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all attributes of each request's client as of the requested date."""
    cards, credit, debit = read_feeds(spark, data_dir)
    feeds = {START_COL: cards, "credit_report_dt": credit, "debit_report_dt": debit}
    return get_profiles_as_of(read_table(spark, data_dir, "lookup_requests"), feeds)


def daily_overdue_totals(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Compute daily totals of clients, overdue clients and overdue debt for a year."""
    return daily.compute_daily_overdue_totals(
        _read_daily_versions(spark, data_dir), OVERDUE_DEBT, year
    )


def overdue_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's contiguous periods of overdue debt."""
    return daily.overdue_spells(_read_daily_versions(spark, data_dir), OVERDUE_DEBT)


def time_weighted_monthly_debt(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Compute each client's monthly overdue debt, weighting each value by the days it was valid."""
    return daily.compute_time_weighted_monthly_stats(
        _read_daily_versions(spark, data_dir), OVERDUE_DEBT, year
    )


def stoplist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client transitions between stop list states per month."""
    return daily.count_state_transitions(
        _read_daily_versions(spark, data_dir), STOP_LIST
    )


def _read_daily_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_feed(read_feed(spark, data_dir, CLIENT_CARDS))
