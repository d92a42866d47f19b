"""Tests for fact correction and failed-load recovery jobs, asserting on the stored tables."""

import pytest
from pyspark.sql import functions as F

from attrhouse.model import CLIENT_KEYS, LOAD_ATTEMPTS, LOAD_LOG, MONTHLY_FACTS
from attrhouse.operators.frames import inline_table
from attrhouse.plans import marts, monthly, recovery
from attrhouse.plans.refresh import refresh_facts, refresh_log
from attrhouse.plans.staging import validate_feeds
from attrhouse.sources.inputs import read_feeds
from attrhouse.sources.registry import registry_table
from tests.helpers import (
    INCOME,
    RUN_TIME,
    files_of,
    make_income_feed,
    collect_sorted_rows,
    settings,
    make_status_feed,
    crash_before_commit,
)

JANUARY, FEBRUARY = "2023-01-31", "2023-02-28"

# client_id, attribute_id, report_dt, attribute_value, source_id
STORED_FACT_ROWS = [
    (None, 2, FEBRUARY, "no client", 2),
    (5, 2, JANUARY, "other month", 2),
    (5, 2, FEBRUARY, "no source", None),
    (5, 2, FEBRUARY, "twice", 2),
    (5, 2, FEBRUARY, "twice", 2),
    (5, 2, "2023-02-30", "malformed", 2),
    (5, 9, FEBRUARY, "other source", 3),
]


def read_stored_facts(warehouse):
    facts = warehouse.table(MONTHLY_FACTS).read()
    return collect_sorted_rows(
        facts, *MONTHLY_FACTS.key, "attribute_value", "source_id"
    )


def read_stored_values(warehouse):
    return sorted(row[3] for row in read_stored_facts(warehouse))


def attempts(spark, *outcomes):
    """Build a DataFrame with one load attempt per ``(loading_id, load_status)``, a day apart."""
    rows = [
        (n, loading_id, 2, JANUARY, f"2023-02-{n + 1:02}", None, status, 1, None)
        for n, (loading_id, status) in enumerate(outcomes)
    ]
    return inline_table(spark, rows, LOAD_ATTEMPTS.schema)


@pytest.fixture
def adopted(spark, warehouse):
    facts = inline_table(
        spark,
        [(*row, None, None, None) for row in STORED_FACT_ROWS],
        MONTHLY_FACTS.schema,
    )
    monthly.import_facts(
        warehouse, facts, inline_table(spark, [("m", 5)], CLIENT_KEYS.schema)
    )
    return warehouse


@pytest.fixture
def delivery(spark):
    return make_income_feed(
        spark, [(1, "m", FEBRUARY, 1, "Tver"), (2, "a", FEBRUARY, 2, "Omsk")]
    )


def test_upsert_is_crash_safe_and_idempotent(adopted, delivery):
    with crash_before_commit(MONTHLY_FACTS.name):
        monthly.upsert_feeds(adopted, [delivery])
    assert read_stored_facts(adopted) == STORED_FACT_ROWS
    for _ in range(2):
        monthly.upsert_feeds(adopted, [delivery])
        unchanged_values = ["malformed", "no client", "other month", "other source"]
        assert read_stored_values(adopted) == [
            "1.00",
            "2.00",
            "Omsk",
            "Tver",
            *unchanged_values,
        ]
        assert collect_sorted_rows(adopted.table(CLIENT_KEYS).read()) == [
            ("a", 6),
            ("m", 5),
        ]


def test_upsert_rewrites_only_the_file_containing_the_client(spark, warehouse):
    rows = [
        (n, f"c{n % 40:02}", [JANUARY, FEBRUARY][n // 40], n, "Omsk") for n in range(80)
    ]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        refresh_facts(warehouse, [make_income_feed(spark, rows)])
    table = warehouse.table(MONTHLY_FACTS)
    files_before = files_of(table)
    facts_before = set(read_stored_facts(warehouse))
    monthly.upsert_feeds(
        warehouse, [make_income_feed(spark, [(99, "c17", JANUARY, 17, "Tver")])]
    )
    (replaced_file,) = files_before - files_of(table)
    client_ids = collect_sorted_rows(
        spark.read.parquet(str(replaced_file)).select("client_id").distinct()
    )
    assert len(files_before) == 16 and client_ids == [(n,) for n in range(16, 21)]
    expected_diff = {(18, 3, JANUARY, city, 2) for city in ("Omsk", "Tver")}
    assert facts_before ^ set(
        read_stored_facts(warehouse)
    ) == expected_diff and table.read().count() == len(facts_before)


def test_import_replaces_facts_and_keys_atomically(spark, adopted):
    facts = adopted.table(MONTHLY_FACTS).read()
    other_keys = inline_table(spark, [("x", 5)], CLIENT_KEYS.schema)
    with crash_before_commit(MONTHLY_FACTS.name):
        monthly.import_facts(adopted, facts, other_keys)
    assert collect_sorted_rows(adopted.table(CLIENT_KEYS).read()) == [("m", 5)]
    refresh_facts(adopted, [make_status_feed(spark, [(1, "m", JANUARY, None, "open")])])
    with pytest.raises(ValueError, match="daily facts"):
        monthly.import_facts(adopted, facts, other_keys)


def test_replace_month_preserves_other_source_and_month_partitions(adopted, delivery):
    paths_before = set(adopted.table(MONTHLY_FACTS).paths())
    for _ in range(2):
        table = monthly.replace_month(adopted, delivery, FEBRUARY)
        unchanged_values = ["malformed", "no source", "other month", "other source"]
        assert read_stored_values(adopted) == [
            "1.00",
            "2.00",
            "Omsk",
            "Tver",
            *unchanged_values,
        ]
    (rewritten_path,) = paths_before - set(table.paths())
    assert rewritten_path.endswith("month=2023-02/source=2")


def test_replace_month_with_no_matching_rows_clears_the_partition(adopted, delivery):
    monthly.replace_month(adopted, delivery, JANUARY)
    assert read_stored_facts(adopted) == [
        row for row in STORED_FACT_ROWS if row[2] != JANUARY
    ]


def test_migration_remaps_client_keys_and_quarantines_unmatched_facts(spark, adopted):
    facts = adopted.table(MONTHLY_FACTS).read()
    old_keys = adopted.table(CLIENT_KEYS).read()
    new_keys = inline_table(spark, [("m", 1)], CLIENT_KEYS.schema)
    monthly.migrate_facts(adopted, facts, old_keys, new_keys)
    assert read_stored_facts(adopted) == [(1, *row[1:]) for row in STORED_FACT_ROWS[1:]]
    assert collect_sorted_rows(
        adopted.quarantine(MONTHLY_FACTS.name).read(), "status"
    ) == [("unknown_key",)]


def test_rollback_restores_or_deletes_only_facts_from_failed_loads(spark, warehouse):
    feed = make_income_feed(
        spark,
        [
            (1, "a", JANUARY, 1, "restored"),
            (2, "b", JANUARY, 2, "untouched"),
            (11, "a", JANUARY, 3, "overwrote"),
            (12, "c", FEBRUARY, 4, "deleted"),
            (21, "d", JANUARY, 5, "retried"),
        ],
    )
    refresh_facts(warehouse, [feed])
    load_attempts = attempts(
        spark, (1, "success"), (1, "failed"), (2, "failed"), (2, "success")
    )
    for _ in range(2):
        report = monthly.roll_back_failed_loads(warehouse, [feed], load_attempts)
        assert collect_sorted_rows(report, "id", "outcome") == [
            ("a", "restored"),
            ("c", "deleted"),
        ]
        cities = ["restored", "retried", "untouched"]
        assert read_stored_values(warehouse) == ["1.00", "2.00", "5.00", *cities]


def test_publish_mart_overwrites_only_the_requested_month(spark, warehouse):
    def publish(city, month=None):
        feed = make_income_feed(
            spark, [(1, "a", JANUARY, 1, city), (2, "a", FEBRUARY, 1, city)]
        )
        return marts.publish_mart(
            warehouse, {"has_income": feed}, make_status_feed(spark, []), month
        )

    january_paths = publish("Omsk").paths({"month": ["2023-01"]})
    mart = publish("Tver", "2023-02")
    assert collect_sorted_rows(mart.read(), "report_dt", "city") == [
        (JANUARY, "Omsk"),
        (FEBRUARY, "Tver"),
    ]
    assert mart.paths({"month": ["2023-01"]}) == january_paths


def test_latest_values_apply_newer_months_and_ignore_late_arriving_older_months(
    spark, warehouse
):
    first_batch = [(1, "a", FEBRUARY, 1, "stays"), (2, "b", JANUARY, 1, "goes")]
    second_batch = [(3, "a", JANUARY, 1, "late"), (4, "b", FEBRUARY, 1, None)]
    for rows in (first_batch, second_batch, first_batch):
        table = marts.update_latest_values(warehouse, [make_income_feed(spark, rows)])
    cities = table.read().where("attribute_name = 'city'")
    assert collect_sorted_rows(cities, "id", "attribute_value") == [
        ("a", "stays"),
        ("b", None),
    ]


def test_each_finished_attempt_is_logged_once(spark, warehouse, delivery):
    log = refresh_log(warehouse, [delivery], RUN_TIME)
    registry = registry_table(spark, [INCOME])
    (refresh_entry,) = collect_sorted_rows(log.read())
    initial_outcomes = [(1, "failed"), (1, "running")]
    recovery.log_outcomes(warehouse, attempts(spark, *initial_outcomes), registry)
    new_entries = recovery.log_outcomes(
        warehouse, attempts(spark, *initial_outcomes, (1, "success")), registry
    )
    assert collect_sorted_rows(new_entries, "load_id", "load_status") == [
        (3, "success")
    ]
    entries = collect_sorted_rows(warehouse.table(LOAD_LOG).read())
    assert [entry[0] for entry in entries] == [1, 2, 3] and entries[0] == refresh_entry


def test_pending_loads_are_delivered_exactly_once(spark, warehouse):
    feed = make_income_feed(
        spark, [(seq, "a", JANUARY, 1, None) for seq in (1, 11, 12, 21, None)]
    )
    warehouse.table(LOAD_ATTEMPTS).overwrite(
        attempts(spark, (0, "success"), (1, "failed"))
    )
    with crash_before_commit(LOAD_ATTEMPTS.name):
        recovery.resume_pending_loads(warehouse, [feed])
    pending = recovery.resume_pending_loads(warehouse, [feed])
    assert collect_sorted_rows(pending) == [(2, 1, 2, 1, "failed"), (2, 2, 1, 0, None)]
    assert collect_sorted_rows(recovery.resume_pending_loads(warehouse, [feed])) == []
    delivered = recovery.get_resumed_rows_table(warehouse, INCOME).read()
    assert collect_sorted_rows(delivered) == collect_sorted_rows(
        feed.rows.where(F.col("loading_id") > 0)
    )
    assert warehouse.quarantine("income_without_load").read().count() == 1


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, warehouse, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    validate_feeds(warehouse, feeds)
    for feed in feeds:
        accepted = warehouse.table(f"accepted/{feed.source.name}").read()
        rejected = warehouse.quarantine(feed.source.name).read().drop("reject_reason")
        assert collect_sorted_rows(accepted.union(rejected)) == collect_sorted_rows(
            feed.rows
        )
