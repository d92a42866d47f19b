"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from attrhouse.session import run_concurrently
from attrhouse.sources.bank import BANK_SOURCES
from attrhouse.sources.parquet import read_parquet
from attrhouse.sources.registry import Feed, Source


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files and inferring their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_feed(spark: SparkSession, data_dir: str, source: Source) -> Feed:
    """Read a source that is stored as a single table."""
    return Feed.of(source, read_table(spark, data_dir, source.name))


def read_feeds(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = BANK_SOURCES
) -> list[Feed]:
    """Read several sources concurrently, each stored as a single table."""
    return run_concurrently(
        spark, *(partial(read_feed, spark, data_dir, source) for source in sources)
    )
