"""End-to-end tests for the full refresh, from quoted slice directories to warehouse reads."""

import datetime as dt
import json
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from attrhouse import Warehouse, build_warehouse, cli, model
from attrhouse.operators.frames import storage_schema
from attrhouse.plans.incremental import load_new_files
from attrhouse.plans.reading import (
    create_views,
    read_facts_on_day,
    build_integrity_report,
    get_published_paths,
)
from attrhouse.sources.parquet import read_parquet
from attrhouse.sources.registry import SourceError, registry_table
from attrhouse.sources.slices import write_slices
from tests.helpers import (
    INCOME,
    RUN_TIME,
    STATUS,
    assert_matches_sql,
    make_income_feed,
    get_physical_plan,
    collect_sorted_rows,
    crash_before_commit,
)

SOURCES = [STATUS, INCOME]
RUN_TIMESTAMP = RUN_TIME.replace(microsecond=0)


def write_source_file(path, rows):
    """Write a Parquet file in the source format, with integer ids and no sequence number."""
    daily_columns = ["row_actual_from", "row_actual_to", "status"]
    columns = (
        daily_columns
        if "row_actual_to" in str(path)
        else ["report_dt", "income_amt", "city"]
    )
    schema = pa.schema(
        [("id", pa.int32()), *((name, pa.string()) for name in columns)]
        + [("row_update_dtime", pa.timestamp("us")), ("loading_id", pa.int32())]
        + [("row_hash_val", pa.string())]
    )
    records = [dict(zip(schema.names, (*row, RUN_TIMESTAMP, 1, "h"))) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("sources")
    files = {
        "status/row_actual_to='2023-04-03'/z.parquet": [
            (1, "2023-01-01", "2023-04-03", "closed copy"),
            (2, "2023-01-01", "2023-04-03", "old"),
        ],
        "status/row_actual_to='9999-12-31'/a.parquet": [
            (1, "2023-01-01", "9999-12-31", "open copy"),
            (2, "2023-04-04", "9999-12-31", "new"),
        ],
        "income/report_dt='2023-02-28'/part 2.parquet": [
            (10, "2023-02-28", "2", "Tver"),
            (10, "2023-02-28", "3", None),
            (None, "2023-02-28", "4", None),
        ],
        "income/report_dt='2023-02-28'/part 1.parquet": [
            (10, "2023-02-28", "1", "Omsk")
        ]
        * 5,
        "income/report_dt='2023-03-31'/a.parquet": [(10, "2023-03-31", "5", "Tver")],
        "income/report_dt='2023-04-30'/a.parquet": [],
    }
    for relative_path, rows in files.items():
        write_source_file(root / relative_path, rows)
    return str(root)


def build(warehouse, source_dir, **options):
    options = {"sources": SOURCES, **options}
    return build_warehouse(
        warehouse.spark, source_dir, warehouse.root, RUN_TIME, **options
    )


def read_warehouse_tables(warehouse):
    specs = (*model.CORE_TABLES, model.CLIENT_KEYS)
    return {
        spec.name: collect_sorted_rows(warehouse.table(spec).read()) for spec in specs
    }


@pytest.fixture(scope="module")
def built(spark, source_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build(warehouse, source_dir)
    return warehouse


@pytest.mark.parametrize("spec", model.CORE_TABLES, ids=lambda spec: spec.name)
def test_file_columns_match_declared_schema(built, spec):
    stored_table = pq.read_table(built.table(spec).paths()[0])
    assert stored_table.column_names == storage_schema(spec.schema).names


def test_deduplication_keeps_last_row_in_file_order_for_each_month(built):
    assert collect_sorted_rows(built.table(model.MONTHLY_FACTS).read()) == [
        (2, 2, "2023-02-28", "3", 2, RUN_TIMESTAMP, 1, "h"),
        (2, 2, "2023-03-31", "5", 2, RUN_TIMESTAMP, 1, "h"),
        (2, 3, "2023-02-28", None, 2, RUN_TIMESTAMP, 1, "h"),
        (2, 3, "2023-03-31", "Tver", 2, RUN_TIMESTAMP, 1, "h"),
    ]


def test_open_slice_takes_precedence_over_closed_slice(built):
    assert collect_sorted_rows(built.table(model.DAILY_FACTS).read()) == [
        (1, 1, "open copy", "2023-01-01", "9999-12-31", 1, RUN_TIMESTAMP, 1, "h"),
        (3, 1, "new", "2023-04-04", "9999-12-31", 1, RUN_TIMESTAMP, 1, "h"),
        (3, 1, "old", "2023-01-01", "2023-04-03", 1, RUN_TIMESTAMP, 1, "h"),
    ]


def test_load_log_counts_wide_input_rows_and_includes_empty_slices(built):
    log_df = built.table(model.LOAD_LOG).read()
    assert collect_sorted_rows(
        log_df, "load_id", "source_id", "source_report_dt", "rows_loaded"
    ) == [
        (1, 1, "2023-04-03", 2),
        (2, 1, "9999-12-31", 2),
        (3, 2, "2023-02-28", 8),
        (4, 2, "2023-03-31", 1),
        (5, 2, "2023-04-30", 0),
    ]
    assert set(collect_sorted_rows(log_df, "load_start_dtime", "load_end_dtime")) == {
        (RUN_TIMESTAMP, RUN_TIMESTAMP)
    }


def test_dimensions_contain_source_metadata_and_run_timestamp(built):
    validity_range = (dt.datetime(2023, 1, 1), dt.datetime(9999, 12, 31))
    assert collect_sorted_rows(built.table(model.DIM_SOURCES).read()) == [
        (1, "status", None, "daily", RUN_TIMESTAMP, RUN_TIMESTAMP, *validity_range),
        (2, "income", None, "monthly", RUN_TIMESTAMP, RUN_TIMESTAMP, *validity_range),
    ]
    assert collect_sorted_rows(built.table(model.DIM_ATTRIBUTES).read()) == [
        (
            1,
            "status",
            "Attribute status",
            "STRING",
            1,
            "daily",
            RUN_TIMESTAMP,
            RUN_TIMESTAMP,
        ),
        (
            2,
            "income_amt",
            "Attribute income_amt",
            "DECIMAL",
            2,
            "monthly",
            RUN_TIMESTAMP,
            RUN_TIMESTAMP,
        ),
        (
            3,
            "city",
            "Attribute city",
            "STRING",
            2,
            "monthly",
            RUN_TIMESTAMP,
            RUN_TIMESTAMP,
        ),
    ]


def test_null_key_rows_are_quarantined_intact(built):
    rejected_df = built.quarantine("income").read()
    assert collect_sorted_rows(rejected_df, "income_amt", "reject_reason") == [
        ("4", "null_id")
    ]


def test_reading_facts_resolves_names_and_prunes_partitions(built):
    facts_df = read_facts_on_day(built, "2023-02-28")
    assert collect_sorted_rows(facts_df) == [
        ("1", 1, "status", "open copy", "2023-01-01"),
        ("10", 2, "city", None, "2023-02-28"),
        ("10", 2, "income_amt", "3", "2023-02-28"),
        ("2", 1, "status", "old", "2023-01-01"),
    ]
    assert not [
        path
        for path in facts_df.inputFiles()
        if "=2023-03" in path or "=2023-04" in path
    ]


def test_refresh_after_previous_and_failed_runs_matches_clean_build(
    warehouse, source_dir, built
):
    summary_df = build(warehouse, source_dir, slices={"income": ["2023-03-31"]})
    assert dict(collect_sorted_rows(summary_df)) == dict(
        zip(read_warehouse_tables(built), [2, 3, 1, 2, 0])
    )
    with crash_before_commit(model.MONTHLY_FACTS.name):
        build(warehouse, source_dir)
    build(warehouse, source_dir)
    assert read_warehouse_tables(warehouse) == read_warehouse_tables(built)


def test_fact_table_is_emptied_when_its_sources_are_removed(warehouse, source_dir):
    build(warehouse, source_dir)
    build(warehouse, source_dir, sources=[INCOME])
    assert warehouse.table(model.DAILY_FACTS).read().count() == 0
    attributes_df = warehouse.table(model.DIM_ATTRIBUTES).read()
    assert (
        dict(collect_sorted_rows(attributes_df, "attribute_name", "attribute_id"))
        == INCOME.attributes
    )


def test_facts_use_registry_ids_and_unregistered_columns_are_appended(
    warehouse, source_dir
):
    registry_df = registry_table(warehouse.spark, [INCOME.narrowed(["city"])])
    build(warehouse, source_dir, sources=SOURCES[::-1], registry=registry_df)
    attributes_df = warehouse.table(model.DIM_ATTRIBUTES).read()
    expected_attributes = [(1, "city"), (2, "status"), (3, "income_amt")]
    assert (
        collect_sorted_rows(attributes_df, "attribute_id", "attribute_name")
        == expected_attributes
    )
    facts_df = read_facts_on_day(warehouse, "2023-03-31").where("id = '10'")
    values = collect_sorted_rows(facts_df, "attribute_name", "attribute_value")
    assert values == [("city", "Tver"), ("income_amt", "5")]


def test_refresh_failure_at_any_table_preserves_previous_state(warehouse, source_dir):
    build(warehouse, source_dir, slices={"income": ["2023-03-31"]})
    before = read_warehouse_tables(warehouse), collect_sorted_rows(
        read_facts_on_day(warehouse, "2023-03-31")
    )
    for table_name in before[0]:
        with crash_before_commit(table_name):
            build(warehouse, source_dir)
        assert (
            read_warehouse_tables(warehouse),
            collect_sorted_rows(read_facts_on_day(warehouse, "2023-03-31")),
        ) == before
    assert len(warehouse.obsolete_builds()) == len(before[0])


def test_published_paths_expose_latest_build_to_external_readers(
    spark, warehouse, source_dir
):
    for slices in (None, {"income": ["2023-03-31"]}):
        build(warehouse, source_dir, slices=slices)
        for spec in (*model.CORE_TABLES, model.CLIENT_KEYS):
            path = get_published_paths(warehouse)[spec.name]
            stored_df = warehouse.table(spec).read()
            assert collect_sorted_rows(
                read_parquet(spark, path), *stored_df.columns
            ) == collect_sorted_rows(stored_df)
            expected_sql = (
                f"SELECT {', '.join(stored_df.columns)} FROM '{path}/**/*.parquet'"
            )
            assert_matches_sql(stored_df, source_dir, expected_sql)


def test_month_filter_on_view_prunes_partitions(spark, built):
    create_views(built)
    march_df = spark.sql(
        f"SELECT * FROM {model.MONTHLY_FACTS.name} WHERE month = '2023-03'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*2023-03", get_physical_plan(march_df))
    assert collect_sorted_rows(march_df, "attribute_value") == [("5",), ("Tver",)]


def test_empty_slice_directory_fails_before_any_write(warehouse, tmp_path):
    (tmp_path / "income" / "report_dt='2023-02-28'").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        build(warehouse, str(tmp_path), sources=[INCOME])
    assert not warehouse.exists()


def test_integrity_report_detects_injected_violations(warehouse, source_dir):
    build(warehouse, source_dir)
    assert collect_sorted_rows(build_integrity_report(warehouse)) == []
    fact_table = warehouse.table(model.DAILY_FACTS.unchecked())
    client_df = fact_table.read().where("client_id = 1")
    fact_table.append(
        client_df.union(
            client_df.replace(1, None, "client_id").replace(1, 77, "attribute_id")
        )
    )
    assert collect_sorted_rows(
        build_integrity_report(warehouse), "column_name", "problem", "row_count"
    ) == [
        (None, "duplicate_key", 2),
        ("attribute_id", "orphan", 1),
        ("client_id", "null", 1),
    ]


def test_cli_builds_from_json_registry(warehouse, source_dir, tmp_path, capsys):
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps(registry_table(warehouse.spark, SOURCES).toArrow().to_pylist())
    )
    args = [source_dir, warehouse.root, "--sources", str(config_path)]
    cli.main(["build", *args, "--slice", "status", "9999-12-31"])
    assert "client_daily_attrs_scd2  |2" in capsys.readouterr().out
    cli.main(["compact", warehouse.root])
    cli.main(["paths", warehouse.root])
    assert json.loads(capsys.readouterr().out) == get_published_paths(warehouse)
    cli.main(["load", *args])
    cli.main(["load", *args])
    assert capsys.readouterr().out.endswith("Nothing new has been delivered.\n")


def test_new_files_without_sequence_numbers_are_loaded_exactly_once(
    warehouse, source_dir, tmp_path
):
    root = shutil.copytree(source_dir, tmp_path / "deliveries")
    build(warehouse, str(root), sources=[INCOME])

    def load():
        return load_new_files(warehouse, str(root), [INCOME], RUN_TIME)

    write_source_file(
        root / "income/report_dt='2023-02-28'/part 0.parquet",
        [(10, "2023-02-28", "7", "Ufa")],
    )
    write_source_file(
        root / "income/report_dt='2023-01-31'/a.parquet",
        [(1, "2023-01-31", "8", "Omsk")],
    )
    # Deliberately corrupt a file to verify that slices without new files are not read.
    corrupt_file = root / "income/report_dt='2023-03-31'/a.parquet"
    corrupt_file.write_bytes(bytes(corrupt_file.stat().st_size))
    with crash_before_commit(model.LOAD_LOG.name):
        load()
    assert load() and not load()
    facts_df = warehouse.table(model.MONTHLY_FACTS).read().where("attribute_id = 2")
    assert collect_sorted_rows(
        facts_df, "client_id", "report_dt", "attribute_value"
    ) == [
        (1, "2023-02-28", "7"),
        (1, "2023-03-31", "5"),
        (2, "2023-01-31", "8"),
    ]
    assert warehouse.table(model.LOAD_LOG).read().selectExpr(
        "sum(rows_loaded)"
    ).first() == (11,)

    write_slices(
        make_income_feed(warehouse.spark, [(1, "10", "2023-05-31", 9, None)]), str(root)
    )
    with pytest.raises(SourceError, match="was loaded without arrival_seq"):
        load()


def test_overwritten_file_blocks_incremental_loads_until_full_refresh(
    warehouse, tmp_path
):
    root = tmp_path / "deliveries"
    path = root / "income/report_dt='2023-01-31'/a.parquet"
    first_row = (1, "2023-01-31", "8", "Omsk")
    write_source_file(path, [first_row])
    assert load_new_files(warehouse, str(root), [INCOME], RUN_TIME)

    write_source_file(path, [first_row, (2, "2023-01-31", "9", "Ufa")])
    with pytest.raises(
        SourceError, match=r"a\.parquet has changed since it was loaded"
    ):
        load_new_files(warehouse, str(root), [INCOME], RUN_TIME)
    assert warehouse.table(model.MONTHLY_FACTS).read().count() == 2

    build(warehouse, str(root), sources=[INCOME])
    assert not load_new_files(warehouse, str(root), [INCOME], RUN_TIME)
    assert warehouse.table(model.MONTHLY_FACTS).read().count() == 4


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    cli.main(
        ["query", "check_not_null", sample_dir, "--output", str(tmp_path / "result")]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 12
