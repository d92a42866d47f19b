"""Tests for stored table writes: atomic commits, compaction and file retention."""

import datetime as dt
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from attrhouse import Warehouse
from attrhouse.functions.dates import timestamp_literal
from attrhouse.model import TableSpec
from attrhouse.operators.frames import inline_table
from attrhouse.plans.rewrites import compact_table
from attrhouse.session import run_concurrently, get_shared_dir
from attrhouse.sources import tables
from attrhouse.sources.files import Folder
from attrhouse.sources.tables import StoredTable
from tests.helpers import files_of, collect_sorted_rows, settings, crash_before_commit

NOTES_SPEC = TableSpec(
    "notes",
    "shelf STRING, n INT NOT NULL",
    partitioning={"part": lambda: F.col("shelf")},
)


def notes(spark, *rows):
    return inline_table(spark, rows, NOTES_SPEC.schema)


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table(NOTES_SPEC).overwrite(
        notes(spark, ("a", 1), ("b", 2), (None, 3))
    )


def test_declared_table_is_empty_before_first_write(warehouse):
    assert not warehouse.table(NOTES_SPEC).exists()
    assert collect_sorted_rows(warehouse.table(NOTES_SPEC).read()) == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("undeclared").read()


def test_overwrite_can_read_from_target_table(table):
    original_df = table.read()
    table.overwrite(original_df.withColumn("n", F.col("n") * 10))
    assert collect_sorted_rows(table.read(), "n") == [(10,), (20,), (30,)]
    assert collect_sorted_rows(original_df, "n") == [(1,), (2,), (3,)]


def test_partition_overwrite_can_empty_a_partition_without_rewriting_others(
    spark, table
):
    untouched_paths = table.paths({"part": ["b"]})
    table.overwrite(notes(spark, ("c", 4)), {"part": ["a", "c"]})
    assert collect_sorted_rows(table.read()) == [(None, 3), ("b", 2), ("c", 4)]
    assert table.paths({"part": ["b"]}) == untouched_paths
    assert table.labels("part") == ["b", "c", "none"]


def test_append_with_same_batch_id_replaces_previous_batch(spark, table):
    table.append(notes(spark, ("a", 4), ("z", 5)), batch="7")
    table.append(notes(spark, ("a", 4)), batch="7")
    table.append(notes(spark, ("a", 4)))
    assert collect_sorted_rows(table.read({"part": ["a", "z"]})) == [
        ("a", 1),
        ("a", 4),
        ("a", 4),
    ]


def test_compaction_leaves_one_folder_per_partition_and_preserves_columns(
    spark, warehouse, table
):
    evolved_table = warehouse.table(
        replace(NOTES_SPEC, schema=f"{NOTES_SPEC.schema}, mark INT")
    )
    evolved_table.append(notes(spark, ("a", 4)).withColumn("mark", F.lit(7)))
    compact_table(table, partitions={"part": ["a"]})
    assert len(table.paths()) == 3
    assert collect_sorted_rows(evolved_table.read(), "n", "mark") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 7),
    ]


def test_compaction_uses_target_size_and_is_crash_safe_and_idempotent(spark, table):
    for n in range(5):
        table.append(notes(spark, ("a", n)))
    original_rows = collect_sorted_rows(table.read())
    untouched_files = files_of(table, {"part": ["b", "none"]})
    with crash_before_commit("notes"):
        compact_table(table)
    max_file_size = max(path.stat().st_size for path in files_of(table))
    assert len(files_of(compact_table(table, 2 * max_file_size)) - untouched_files) == 3
    compacted_files = files_of(compact_table(table))
    assert len(compacted_files) == 3 and untouched_files < compacted_files
    assert (
        files_of(compact_table(table)) == compacted_files
        and collect_sorted_rows(table.read()) == original_rows
    )


def test_compaction_deletes_only_files_written_by_current_process(spark, table):
    (preexisting_file,) = files_of(table, {"part": ["a"]})
    with mock.patch.object(tables, "_OWN_WRITES", set()):
        (appended_file,) = files_of(
            table.append(notes(spark, ("a", 4))), {"part": ["a"]}
        ) - {preexisting_file}
        compact_table(table, remove_own=True)
    assert preexisting_file.exists() and not appended_file.exists()
    assert str(preexisting_file.parent) in table.obsolete_paths()


def test_single_file_can_be_replaced_within_a_partition(spark, table):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        table.overwrite(notes(spark, ("a", 1), ("a", 2)))
    (replaced_file,) = table.files_of(table.read(located=True).where("n = 1"))
    table.replace_files([replaced_file], notes(spark, ("b", 3)))
    assert collect_sorted_rows(table.read_labelled()) == [("a", 2, "a"), ("b", 3, "b")]
    assert replaced_file in table.obsolete_paths()
    with pytest.raises(FileNotFoundError, match="single folder"):
        table.path()


def test_latest_manifest_lookup_avoids_listing_and_tolerates_bad_hint(spark, table):
    expected = (
        table.append(notes(spark, ("a", 4))).append(notes(spark, ("a", 5))).paths()
    )
    with mock.patch.object(Folder, "find", side_effect=AssertionError):
        assert table.paths() == expected
    for hint in ("1", "", "77"):
        Folder(spark, table.root).write_text("_manifest.latest", hint, overwrite=True)
        assert table.paths() == expected


def test_interrupted_and_failed_writes_leave_table_unchanged(spark, table):
    original_rows = collect_sorted_rows(table.read())
    with crash_before_commit("notes"):
        table.overwrite(notes(spark, ("a", 9)), properties={"mark": 1})
    with pytest.raises(PySparkException, match="n must not be null"):
        table.overwrite(notes(spark, ("a", None)))
    assert (collect_sorted_rows(table.read()), table.properties()) == (
        original_rows,
        {},
    )
    assert table.obsolete_paths()


def test_obsolete_paths_still_exist_and_exclude_active_paths(spark, table):
    table.overwrite(notes(spark, ("a", 9))).append(notes(spark, ("a", 10)))
    obsolete_paths = table.obsolete_paths()
    assert len(obsolete_paths) == 3 and all(
        Path(path).exists() for path in obsolete_paths
    )
    assert not any(folder.startswith(tuple(obsolete_paths)) for folder in table.paths())


def test_only_overwritten_partition_becomes_obsolete(spark, table):
    (replaced_path,) = table.paths({"part": ["a"]})
    table.overwrite(notes(spark, ("a", 9)), {"part": ["a"]})
    assert [path for path in table.obsolete_paths() if "/data-" in path] == [
        replaced_path
    ]


def test_write_conflict_fails_the_later_commit(spark, table):
    original_write_files = StoredTable._write_files

    def write_after_concurrent_commit(*args):
        patcher.stop()
        table.overwrite(notes(spark, ("quick", 1)))
        return original_write_files(*args)

    patcher = mock.patch.object(
        StoredTable, "_write_files", write_after_concurrent_commit
    )
    patcher.start()
    with pytest.raises(FileExistsError):
        table.overwrite(notes(spark, ("slow", 1)))
    assert collect_sorted_rows(table.read()) == [("quick", 1)]


def test_glob_characters_in_a_path_are_literal(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "a [b]*")).table(NOTES_SPEC)
    assert collect_sorted_rows(table.overwrite(notes(spark, ("a", 1))).read()) == [
        ("a", 1)
    ]


def test_timestamps_are_stored_as_naive_utc(spark, warehouse, foreign_time_zone):
    end_timestamp = dt.datetime(9999, 12, 31)
    table = warehouse.table("times").overwrite(
        spark.range(1).select(timestamp_literal(end_timestamp).alias("t"))
    )
    assert collect_sorted_rows(table.read()) == [(end_timestamp,)]
    assert pq.read_table(table.paths()[0]).to_pylist() == [{"t": end_timestamp}]


def make_unconfigured_session(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_shared_dir_config_is_optional_only_in_local_mode():
    assert Path(get_shared_dir(make_unconfigured_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_unconfigured_session("yarn"))


def test_concurrent_steps_have_isolated_local_properties(spark):
    sc = spark.sparkContext

    def step():
        inherited_value = sc.getLocalProperty("team")
        sc.setLocalProperty("team", "changed")
        return inherited_value

    sc.setLocalProperty("team", "risk")
    assert run_concurrently(spark, *[step] * 12) == ["risk"] * 12
