"""Queries that maintain and read monthly snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.analytics import monthly
from attrhouse.analytics.selection import Condition, at_least, equals, select_clients
from attrhouse.functions.dates import DateLike
from attrhouse.model import MONTHLY_FACTS
from attrhouse.operators.catalog import build_attribute_catalog
from attrhouse.operators.eav import to_wide, with_typed_values
from attrhouse.operators.frames import union_all
from attrhouse.plans.marts import publish_mart, update_latest_values
from attrhouse.plans.monthly import import_facts, replace_month, upsert_feeds
from attrhouse.sources.bank import CREDIT_CARDS, DEBIT_CARDS, MONTHLY_SOURCES
from attrhouse.sources.inputs import read_feed, read_feeds, read_table, read_tables
from attrhouse.sources.registry import Source
from attrhouse.sources.warehouse import Warehouse

_ATTRIBUTE_IDS = {**CREDIT_CARDS.attributes, **DEBIT_CARDS.attributes}

# Credit card prospects: active, high-income clients who have never had a credit card.
GOOD_INCOME = at_least(50_000, _ATTRIBUTE_IDS["client_income_amt"])
ACTIVE_CLIENT = equals(
    "1", _ATTRIBUTE_IDS["payroll_client_nflag"], _ATTRIBUTE_IDS["card_active_1m_nflag"]
)
HAD_CREDIT_CARD = equals("1", _ATTRIBUTE_IDS["cc_ever_nflag"])
INCOME_COLUMN = {"income_amt": GOOD_INCOME}


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the monthly feeds into the stored facts and return the full table."""
    feeds = read_feeds(spark, data_dir, MONTHLY_SOURCES)
    return upsert_feeds(_create_warehouse_with_facts(spark, data_dir), feeds).read()


def scd1_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the latest value of each monthly attribute for each client."""
    feeds = read_feeds(spark, data_dir, MONTHLY_SOURCES)
    return (
        update_latest_values(Warehouse.scratch(spark), feeds).read().drop("arrival_seq")
    )


def replace_month_slice(
    spark: SparkSession,
    data_dir: str,
    source: Source = CREDIT_CARDS,
    report_dt: DateLike = "2023-02-28",
) -> DataFrame:
    """Overwrite one month of a source in the stored facts and return counts for every slice."""
    feed = read_feed(spark, data_dir, source)
    facts = replace_month(
        _create_warehouse_with_facts(spark, data_dir), feed, report_dt
    ).read()
    return facts.groupBy("source_id", "report_dt").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("client_id").alias("clients"),
        F.count_if(F.isnull("attribute_value")).alias("null_values"),
    )


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stored string values to their catalog types and flag parse failures."""
    facts, registry = read_tables(
        spark, data_dir, "stored_monthly_attrs", "source_registry"
    )
    values = facts.select(*MONTHLY_FACTS.key, "attribute_value")
    return with_typed_values(values, build_attribute_catalog(registry))


def pivot_monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored facts to one wide row per client and month."""
    facts = read_table(spark, data_dir, "stored_monthly_attrs")
    return to_wide(facts, ["client_id", "report_dt"], _ATTRIBUTE_IDS)


def select_clients_by_attributes(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[Condition] = (GOOD_INCOME, ACTIVE_CLIENT),
    excluded: Sequence[Condition] = (HAD_CREDIT_CARD,),
    output_columns: Mapping[str, Condition] = INCOME_COLUMN,
) -> DataFrame:
    """Return the client-months whose stored facts match the conditions, with raw client ids."""
    facts, keys = read_tables(
        spark, data_dir, "stored_monthly_attrs", "stored_client_keys"
    )
    selected = select_clients(facts, required, excluded, output_columns).join(
        keys, "client_id", "left"
    )
    return selected.select("client_id", "report_dt", "raw_client_id", *output_columns)


def monthly_client_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mart that combines all three feeds into one typed wide row per client and month."""
    daily, credit, debit = read_feeds(spark, data_dir)
    snapshots = {"has_credit": credit, "has_debit": debit}
    return publish_mart(Warehouse.scratch(spark), snapshots, daily).read()


def monthly_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of client attributes that changed since the prior snapshot."""
    return union_all(
        map(monthly.value_changes, read_feeds(spark, data_dir, MONTHLY_SOURCES))
    )


def monthly_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing months and nulls in each client's monthly series."""
    return union_all(
        map(monthly.carry_forward, read_feeds(spark, data_dir, MONTHLY_SOURCES))
    )


def rolling_client_amounts(
    spark: SparkSession, data_dir: str, window_months: int = 3
) -> DataFrame:
    """Compute count, sum, min and max of each client's amounts over trailing calendar months."""
    feeds = read_feeds(spark, data_dir, MONTHLY_SOURCES)
    return union_all(
        monthly.compute_rolling_amount_stats(feed, window_months) for feed in feeds
    )


def top_clients_per_attribute(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the clients with the highest values for each amount attribute and month."""
    return monthly.get_top_clients(read_feeds(spark, data_dir, MONTHLY_SOURCES), top_n)


def _create_warehouse_with_facts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    facts, keys = read_tables(
        spark, data_dir, "stored_monthly_attrs", "stored_client_keys"
    )
    import_facts(warehouse, facts, keys)
    return warehouse
