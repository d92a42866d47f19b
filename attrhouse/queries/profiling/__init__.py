"""Exact and approximate attribute statistics."""

from pyspark.sql import DataFrame, SparkSession

from attrhouse.analytics import sketches, statistics
from attrhouse.operators.frames import union_all
from attrhouse.sources.bank import BANK_SOURCES, MONTHLY_SOURCES
from attrhouse.sources.inputs import read_feeds, read_table, read_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and range of each monthly attribute per month."""
    return union_all(
        map(statistics.profile, read_feeds(spark, data_dir, MONTHLY_SOURCES))
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each amount's month-over-month drift with the population stability index (PSI)."""
    return statistics.compute_psi_drift(read_feeds(spark, data_dir, MONTHLY_SOURCES))


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between amounts to identify redundant attributes."""
    return statistics.compute_correlations(read_feeds(spark, data_dir, MONTHLY_SOURCES))


def clip_amount_outliers(
    spark: SparkSession, data_dir: str, num_stddevs: float = 4
) -> DataFrame:
    """Compute each amount's sigma-clipped range to exclude unit errors and sentinel values."""
    return statistics.compute_sigma_clipped_ranges(
        read_feeds(spark, data_dir, MONTHLY_SOURCES), num_stddevs
    )


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients and values for each observed attribute."""
    return sketches.estimate_attribute_cardinality(
        read_table(spark, data_dir, "attr_observations")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each amount per month."""
    return sketches.estimate_amount_quantiles(
        read_feeds(spark, data_dir, MONTHLY_SOURCES), QUANTILES
    )


def approx_hot_ids(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys, such as shared or placeholder client ids, in the feeds and observations."""
    table_names = [*(source.name for source in BANK_SOURCES), "attr_observations"]
    return sketches.find_hot_ids(
        dict(zip(table_names, read_tables(spark, data_dir, *table_names))), min_share
    )


def approx_slice_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise client overlap between monthly slices to measure retention and coverage."""
    return sketches.estimate_slice_overlap(read_feeds(spark, data_dir, MONTHLY_SOURCES))
