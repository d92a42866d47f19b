"""Queries that build the warehouse and its individual tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from attrhouse.functions.dates import OPEN_END_DATE, DateLike, utc_now
from attrhouse.model import CLIENT_KEYS, DAILY_FACTS, LOAD_LOG, MONTHLY_FACTS
from attrhouse.operators.keys import assign_surrogate_keys, get_distinct_clients
from attrhouse.operators.skew import compute_quantile_boundaries
from attrhouse.plans import refresh
from attrhouse.plans.dimensions import refresh_attributes, refresh_sources
from attrhouse.plans.facts import replace_facts
from attrhouse.plans.incremental import load_new_deliveries
from attrhouse.plans.reading import (
    read_facts_on_day,
    build_integrity_report,
    get_published_paths,
)
from attrhouse.session import run_concurrently, new_scratch_path
from attrhouse.sources.bank import CLIENT_CARDS, CREDIT_CARDS, DEBIT_CARDS
from attrhouse.sources.inputs import read_feed, read_feeds, read_table
from attrhouse.sources.registry import MONTHLY, Source, enumerate_attributes
from attrhouse.sources.slices import write_slices
from attrhouse.sources.warehouse import Warehouse

# One closed slice and the open slice of the daily feed, plus two months of each monthly feed.
SPRING_SLICES = {
    CLIENT_CARDS.name: ("2023-04-03", OPEN_END_DATE),
    CREDIT_CARDS.name: ("2023-02-28", "2023-03-31"),
    DEBIT_CARDS.name: ("2023-02-28", "2023-03-31"),
}

# A source with no columns in common with the bank's feeds, configured only by its registry entry.
ORDERS = Source(
    source_id=4,
    name="orders",
    cadence=MONTHLY,
    attributes=enumerate_attributes(
        25, ["o_orderstatus", "o_totalprice", "o_orderpriority"]
    ),
    description="The latest order of each customer and month",
    derived={
        "id": "o_custkey",
        "arrival_seq": "o_orderkey",
        "report_dt": "last_day(convert_timezone('UTC', o_orderdate))",
        "row_update_dtime": "o_orderdate",
        "loading_id": "NULL",
        "row_hash_val": "NULL",
        "o_totalprice": "try_cast(o_totalprice AS DECIMAL(18, 2))",
    },
)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three feeds to slice directories, refresh all five tables and return row counts."""
    source_dir = new_scratch_path(spark, "deliveries")
    write_jobs = [
        partial(write_slices, feed, source_dir) for feed in read_feeds(spark, data_dir)
    ]
    registry, *_ = run_concurrently(
        spark, partial(read_table, spark, data_dir, "source_registry"), *write_jobs
    )
    warehouse = Warehouse.scratch(spark)
    return refresh.build_warehouse(spark, source_dir, warehouse.root, registry=registry)


def publish_plain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build of ``SPRING_SLICES``, then a full build, reading each as plain Parquet.

    Returns fact counts per client ``before`` and ``after`` the staged full build is published.
    """
    feeds = read_feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_build = partial(
        refresh.write_build,
        warehouse,
        registry=read_table(spark, data_dir, "source_registry"),
    )
    spring_feeds = [
        feed.where(feed.source.slice_value().isin(*SPRING_SLICES[feed.source.name]))
        for feed in feeds
    ]

    def count_published_facts(stage: str) -> DataFrame:
        paths = get_published_paths(warehouse)
        clients = spark.read.parquet(paths[CLIENT_KEYS.name])
        for count_column, spec in (
            ("monthly_rows", MONTHLY_FACTS),
            ("daily_rows", DAILY_FACTS),
        ):
            counts = spark.read.parquet(paths[spec.name]).groupBy("client_id").count()
            clients = clients.join(
                counts.toDF("client_id", count_column), "client_id", "left"
            ).fillna(0)
        output_columns = ["raw_client_id", "client_id", "monthly_rows", "daily_rows"]
        return clients.select(F.lit(stage).alias("stage"), *output_columns)

    partial_build, full_build = run_concurrently(
        spark,
        lambda: write_build(spring_feeds, complete=False),
        lambda: write_build(feeds),
    )
    warehouse.publish(partial_build)
    counts_before = count_published_facts("before")
    warehouse.publish(full_build)
    return counts_before.union(count_published_facts("after"))


def monthly_attrs_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly facts: the last delivered value for each client, attribute and month."""
    daily, *monthly = read_feeds(spark, data_dir)
    keys = assign_surrogate_keys(
        get_distinct_clients(feed.rows for feed in (daily, *monthly))
    )
    return replace_facts(Warehouse.scratch(spark), monthly, keys).read()


def daily_attrs_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily facts: one value for each client, attribute and interval, as delivered."""
    daily, *monthly = read_feeds(spark, data_dir)
    keys = assign_surrogate_keys(
        get_distinct_clients(feed.rows for feed in (daily, *monthly))
    )
    return replace_facts(Warehouse.scratch(spark), [daily], keys).read()


def dim_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source dimension.

    Validity bounds are returned as strings because pandas cannot represent year 9999.
    """
    registry = read_table(spark, data_dir, "source_registry")
    sources_df = refresh_sources(Warehouse.scratch(spark), registry, utc_now()).read()
    validity_columns = ("valid_from", "valid_to")
    return sources_df.withColumns(
        {
            name: F.convert_timezone(None, F.lit("UTC"), name).cast("string")
            for name in validity_columns
        }
    )


def dim_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribute dimension: an id, a description and a type for each registered column."""
    registry = read_table(spark, data_dir, "source_registry")
    return refresh_attributes(Warehouse.scratch(spark), registry, utc_now()).read()


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load log for a full build: one entry per slice, with the number of rows read."""
    feeds = read_feeds(spark, data_dir)
    return refresh.refresh_log(Warehouse.scratch(spark), feeds, utc_now()).read()


def register_new_source(
    spark: SparkSession, data_dir: str, source: Source = ORDERS
) -> DataFrame:
    """Onboard a new monthly source using only its registry entry and return its facts."""
    feed = read_feed(spark, data_dir, source)
    keys = assign_surrogate_keys(get_distinct_clients([feed.rows]))
    facts = replace_facts(Warehouse.scratch(spark), [feed], keys).read()
    return facts.select(*MONTHLY_FACTS.key, "attribute_value", "source_id")


def check_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and count the rows that violate each declared key constraint."""
    return build_integrity_report(_build_full_warehouse(spark, data_dir))


def warehouse_facts_on_day(
    spark: SparkSession, data_dir: str, as_of_date: DateLike = "2023-03-31"
) -> DataFrame:
    """Build the warehouse and return a date's facts with raw client ids and attribute names."""
    return read_facts_on_day(_build_full_warehouse(spark, data_dir), as_of_date)


def _build_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_tables(warehouse, read_feeds(spark, data_dir))
    return warehouse
