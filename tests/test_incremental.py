"""Tests that incremental loads match a full refresh regardless of batching, crashes or reruns."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from attrhouse import Feed, Source, load_new_deliveries
from attrhouse.model import (
    ATTRIBUTE_HISTORY,
    CLIENT_KEYS,
    DAILY_FACTS,
    LOAD_LOG,
    MONTHLY_FACTS,
)
from attrhouse.plans.evolving import get_attribute_usage, load_evolving_feed
from attrhouse.plans.reading import read_facts_on_day
from attrhouse.plans.refresh import refresh_tables
from attrhouse.sources.registry import enumerate_attributes
from attrhouse.sources.slices import write_slices
from tests.helpers import (
    INCOME,
    RUN_TIME,
    make_income_feed,
    collect_sorted_rows,
    make_status_feed,
    crash_before_commit,
)

INCOMES = [
    (1, "m", "2023-01-31", 1, "Tver"),
    (2, "m", "2023-02-28", 2, "Tver"),
    (3, None, "2023-02-28", 0, None),
    (11, "a", "2023-01-31", 3, "Omsk"),
    (12, "m", "2023-02-28", 4, None),
    (13, "m", "2023-02-30", 0, None),
]
STATUSES = [
    (1, "m", "2023-01-01", None, "open first"),
    (2, "z", "2023-01-01", "2023-01-05", "short"),
    (11, "m", "2023-01-01", "2023-03-01", "closed later"),
    (12, "z", "2023-01-01", "2023-01-09", "longer"),
]


def make_feeds_up_to(spark, max_arrival_seq):
    feeds = make_status_feed(spark, STATUSES), make_income_feed(spark, INCOMES)
    return [feed.where(F.col("arrival_seq") <= max_arrival_seq) for feed in feeds]


def assert_fully_loaded(warehouse):
    assert collect_sorted_rows(warehouse.table(CLIENT_KEYS).read()) == [
        ("a", 3),
        ("m", 1),
        ("z", 2),
    ]
    monthly_facts = warehouse.table(MONTHLY_FACTS).read()
    assert collect_sorted_rows(
        monthly_facts, *MONTHLY_FACTS.key, "attribute_value"
    ) == [
        (1, 2, "2023-01-31", "1.00"),
        (1, 2, "2023-02-28", "4.00"),
        (1, 3, "2023-01-31", "Tver"),
        (1, 3, "2023-02-28", None),
        (3, 2, "2023-01-31", "3.00"),
        (3, 3, "2023-01-31", "Omsk"),
    ]
    daily_facts = collect_sorted_rows(
        warehouse.table(DAILY_FACTS).read(), "client_id", "attribute_value"
    )
    assert daily_facts == [(1, "open first"), (2, "longer")]
    assert collect_sorted_rows(
        warehouse.quarantine("income").read(), "arrival_seq"
    ) == [(3,), (13,)]
    load_ids, row_counts = zip(
        *collect_sorted_rows(warehouse.table(LOAD_LOG).read(), "load_id", "rows_loaded")
    )
    assert load_ids == tuple(range(1, 10)) and sum(row_counts) == len(INCOMES) + len(
        STATUSES
    )


def test_incremental_load_rewrites_only_updated_partitions_and_is_idempotent(
    spark, warehouse
):
    table = warehouse.table(MONTHLY_FACTS)
    assert load_new_deliveries(warehouse, make_feeds_up_to(spark, 9), RUN_TIME)
    january_path, february_path = table.paths()
    assert load_new_deliveries(warehouse, make_feeds_up_to(spark, 99), RUN_TIME)
    assert not load_new_deliveries(warehouse, make_feeds_up_to(spark, 99), RUN_TIME)
    assert_fully_loaded(warehouse)
    assert january_path in table.paths() and february_path not in table.paths()


@pytest.mark.parametrize(
    "spec", [CLIENT_KEYS, MONTHLY_FACTS, LOAD_LOG], ids=lambda spec: spec.name
)
def test_retry_after_crash_causes_no_data_loss_or_duplicates(spark, warehouse, spec):
    load_new_deliveries(warehouse, make_feeds_up_to(spark, 9), RUN_TIME)
    with crash_before_commit(spec.name):
        load_new_deliveries(warehouse, make_feeds_up_to(spark, 99), RUN_TIME)
    load_new_deliveries(warehouse, make_feeds_up_to(spark, 99), RUN_TIME)
    assert_fully_loaded(warehouse)


def test_incremental_load_resumes_from_last_completed_refresh(spark, warehouse):
    refresh_tables(warehouse, make_feeds_up_to(spark, 9), RUN_TIME)
    with crash_before_commit(MONTHLY_FACTS.name):
        refresh_tables(warehouse, make_feeds_up_to(spark, 99), RUN_TIME)
    load_new_deliveries(warehouse, make_feeds_up_to(spark, 99), RUN_TIME)
    assert_fully_loaded(warehouse)


def test_adding_source_column_preserves_existing_attribute_ids(spark, warehouse):
    load_new_deliveries(warehouse, make_feeds_up_to(spark, 9), RUN_TIME)
    status, income = make_feeds_up_to(spark, 99)
    extended_source = replace(
        status.source, attributes=enumerate_attributes(1, ["status", "grade"])
    )
    renumbered_source = replace(
        income.source, attributes=enumerate_attributes(3, income.source.columns)
    )
    feeds = [
        Feed(extended_source, status.rows.withColumn("grade", F.lit("A"))),
        Feed(renumbered_source, income.rows),
    ]
    load_new_deliveries(warehouse, feeds, RUN_TIME)
    facts = read_facts_on_day(warehouse, "2023-01-06")
    assert collect_sorted_rows(facts, "id", "attribute_name", "attribute_value") == [
        ("m", "status", "open first"),
        ("z", "grade", "A"),
        ("z", "status", "longer"),
    ]
    monthly_facts = warehouse.table(MONTHLY_FACTS).read()
    assert set(collect_sorted_rows(monthly_facts, "attribute_id")) == {(2,), (3,)}


def test_source_columns_can_reuse_internal_column_names(spark, warehouse):
    names = ["attribute_name", "month", "net.amt", "reason", "source"]
    source = Source(
        2,
        "awkward",
        "monthly",
        enumerate_attributes(1, names),
        derived={"id": "client_id"},
    )
    income_df = make_income_feed(spark, INCOMES).rows.withColumnRenamed(
        "id", "client_id"
    )
    source_df = income_df.withColumns(
        {name: F.col("arrival_seq") for name in [*names, "source_id"]}
    )
    feed = Feed.of(source, source_df)
    refresh_tables(warehouse, [feed.where(F.col("arrival_seq") < 10)], RUN_TIME)
    load_new_deliveries(warehouse, [feed], RUN_TIME)
    facts = collect_sorted_rows(read_facts_on_day(warehouse, "2023-02-28"))
    assert facts == [("m", 2, name, "12", "2023-02-28") for name in names]
    rejected = collect_sorted_rows(
        warehouse.quarantine("awkward").read(), "reason", "reject_reason"
    )
    assert rejected == [(3, "null_id"), (13, "bad_period")]


def test_schema_evolution_preserves_attribute_ids_and_records_history(
    spark, warehouse, tmp_path
):
    refresh_tables(warehouse, make_feeds_up_to(spark, 9), RUN_TIME)
    columns_by_date = {
        "2023-01-31": ["city"],
        "2023-02-28": ["income_amt", "NULL + 1 AS age_qty"],
        "2023-03-31": ["city", "income_amt"],
    }
    for report_dt, columns in columns_by_date.items():
        income_df = make_income_feed(spark, [(1, "m", report_dt, 1, "Tver")]).rows
        source_df = income_df.selectExpr(*INCOME.standard_columns, *columns)
        write_slices(Feed(INCOME, source_df), str(tmp_path))
    for _ in range(2):
        load_evolving_feed(warehouse, str(tmp_path), INCOME, RUN_TIME)

    assert collect_sorted_rows(
        warehouse.table(MONTHLY_FACTS).read(), "report_dt", "attribute_id"
    ) == [
        ("2023-01-31", 3),
        ("2023-02-28", 2),
        ("2023-02-28", 4),
        ("2023-03-31", 2),
        ("2023-03-31", 3),
    ]
    assert collect_sorted_rows(warehouse.table(ATTRIBUTE_HISTORY).read()) == [
        (2, "age_qty", "2023-02-28", "2023-03-30", 0, 1),
        (2, "city", "2023-01-31", "2023-02-27", 0, 1),
        (2, "city", "2023-03-31", "9999-12-31", 1, 0),
        (2, "income_amt", "2023-02-28", "9999-12-31", 1, 0),
    ]
    usage = collect_sorted_rows(
        get_attribute_usage(warehouse), "attribute_name", "fact_rows", "null_values"
    )
    assert set(usage) == {("age_qty", 1, 1), ("city", 2, 0), ("income_amt", 2, 0)}
