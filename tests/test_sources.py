"""Tests for source definitions and the source directory layout."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from attrhouse import Feed, Source, SourceError
from attrhouse.sources.files import Folder
from attrhouse.sources.registry import sources_from_json
from attrhouse.sources.slices import find_slices, read_slices, write_slices
from tests.helpers import INCOME, make_income_feed, collect_sorted_rows


def entry(source_id, name, columns, update_frequency="monthly"):
    return {
        "source_id": source_id,
        "source_name": name,
        "update_frequency": update_frequency,
        "business_columns": columns,
    }


def read_income_slices(spark, source_dir, slice_values=None):
    return read_slices(
        spark, INCOME, find_slices(spark, str(source_dir), INCOME, slice_values)
    )


def test_registry_assigns_attribute_ids_in_catalog_order():
    entries = [
        entry(9, "late", ["x", "z", "x"]),
        entry(4, "early", ["x", "y"], "daily"),
    ]
    sources = sources_from_json(json.dumps(entries))
    assert [source.attributes for source in sources] == [
        {"x": 1, "y": 2},
        {"x": 3, "z": 4},
    ]


@pytest.mark.parametrize(
    ("entries", "message"),
    [
        ([entry(1, "a", ["x"], "weekly")], "unknown cadence"),
        ([entry(1, "a", ["id"])], "standard columns"),
        ([entry(1, "a", ["x"]), entry(1, "b", ["y"])], "share an id"),
        ([{"source_id": 1}], "lacks the field"),
    ],
)
def test_invalid_registry_entries_are_rejected(entries, message):
    with pytest.raises(SourceError, match=message):
        sources_from_json(json.dumps(entries))


def test_feed_rejects_missing_required_columns(spark):
    df = make_income_feed(spark, []).rows
    with pytest.raises(SourceError, match=r"\['report_dt', 'city'\]"):
        Feed.of(INCOME, df.drop("city", "report_dt"))
    with pytest.raises(SourceError, match="cannot derive"):
        Feed.of(replace(INCOME, derived={"id": "customer_number"}), df)


def test_standard_columns_are_cast_to_declared_types(spark):
    raw_df = spark.sql(
        """SELECT 1 AS arrival_seq, 42 AS id, '2023-02-01' AS row_update_dtime, '5' AS loading_id,
        7 AS row_hash_val, DATE '2023-01-31' AS report_dt"""
    )
    source = Source(1, "typed", "monthly", {})
    assert dict(Feed.of(source, raw_df).rows.dtypes) == source.standard_columns


def test_arbitrary_period_values_round_trip_through_slice_directories(spark, tmp_path):
    # The malformed periods are synthetic test data.
    periods = [
        "2023-01-31",
        None,
        "",
        "NULL",
        "../x",
        "a'b",
        "100%",
        "[*]",
        "март ",
        "long" * 99,
    ]
    feed = make_income_feed(
        spark, [(n, "a", period, n, None) for n, period in enumerate(periods)]
    )
    write_slices(feed, str(tmp_path))
    assert (tmp_path / "income" / "report_dt='2023-01-31'").is_dir()
    assert len(find_slices(spark, str(tmp_path), INCOME)) == len(periods)
    assert collect_sorted_rows(
        read_income_slices(spark, tmp_path).rows
    ) == collect_sorted_rows(feed.rows)


def test_slices_can_be_selected_by_arbitrary_period_values(spark, tmp_path):
    # The malformed periods are synthetic test data.
    periods = [
        "двадцатьвосьмоефевраля",
        "я" * 38,
        "я" * 39,
        "март" * 200,
        "a*b~c +",
        "",
    ]
    feed = make_income_feed(
        spark, [(n, "a", period, n, None) for n, period in enumerate(periods)]
    )
    write_slices(feed, str(tmp_path), [*periods, "пусто" * 50])
    assert len(find_slices(spark, str(tmp_path), INCOME)) == len(periods) + 1
    for selected_periods in (periods[::2], [*periods[1::2], "пусто" * 50]):
        actual = collect_sorted_rows(
            read_income_slices(spark, tmp_path, selected_periods).rows, "report_dt"
        )
        assert actual == [
            (period,) for period in sorted(selected_periods) if period in periods
        ]


def write_two_slices(spark, source_dir, transform_february):
    """Write a standard January slice and a February slice with transformed columns."""
    write_slices(
        make_income_feed(spark, [(1, "a", "2023-01-31", 1, "Tver")]), str(source_dir)
    )
    february_df = make_income_feed(spark, [(2, "a", "2023-02-28", 2, None)]).rows
    write_slices(Feed(INCOME, transform_february(february_df)), str(source_dir))
    return find_slices(spark, str(source_dir), INCOME)


@pytest.mark.parametrize(
    "column", ["income_amt", "city", "arrival_seq", "row_update_dtime"]
)
def test_missing_column_error_identifies_later_slice(spark, tmp_path, column):
    slice_dirs = write_two_slices(
        spark, tmp_path, lambda df: df.withColumnRenamed(column, "renamed")
    )
    with pytest.raises(SourceError, match=f"{column}.*2023-02-28"):
        read_slices(spark, INCOME, slice_dirs, allow_file_order=True)


def test_schema_validation_reports_file_with_missing_column_but_accepts_edge_values(
    spark, tmp_path
):
    df = make_income_feed(spark, [(1, "a", "2023-01-31", None, "\U0010ffff")]).rows
    slice_dir = str(tmp_path / "income" / "report_dt='2023-01-31'")
    df.write.parquet(slice_dir)
    assert read_income_slices(spark, tmp_path).rows.count() == 1
    df.drop("income_amt").write.mode("append").parquet(slice_dir)
    with pytest.raises(SourceError, match="income_amt.*part-"):
        read_income_slices(spark, tmp_path)


def test_schema_evolution_allows_added_columns_and_type_changes(spark, tmp_path):
    column_changes = {"note": F.lit("new"), "income_amt": F.lit(0.0049), "id": F.lit(7)}
    slice_dirs = write_two_slices(
        spark, tmp_path, lambda df: df.withColumns(column_changes)
    )
    actual = collect_sorted_rows(
        read_slices(spark, INCOME, slice_dirs).rows, "id", "income_amt", "note"
    )
    assert actual == [("7", "0.0049", "new"), ("a", "1.00", None)]


def test_periods_come_from_file_contents_and_non_parquet_files_are_ignored(
    spark, tmp_path
):
    slice_dir = tmp_path / "income" / "report_dt='2023-02-28'"
    make_income_feed(spark, [(1, "a", "2023-01-31", 1, None)]).rows.write.parquet(
        str(slice_dir)
    )
    (slice_dir / "README.txt").write_text("not data")
    assert collect_sorted_rows(
        read_income_slices(spark, tmp_path).rows, "report_dt"
    ) == [("2023-01-31",)]


def test_slice_without_parquet_files_fails_only_when_read(spark, tmp_path):
    write_slices(
        make_income_feed(spark, [(1, "a", "2023-01-31", 1, None)]), str(tmp_path)
    )
    (tmp_path / "income" / "report_dt='2023-02-28'").mkdir()
    assert read_income_slices(spark, tmp_path, ["2023-01-31"]).rows.count() == 1
    for slice_values in (None, ["2023-02-28"]):
        with pytest.raises(
            FileNotFoundError, match="without Parquet files.*2023-02-28"
        ):
            read_income_slices(spark, tmp_path, slice_values)
    with pytest.raises(FileNotFoundError, match="lacks the slices"):
        read_income_slices(spark, tmp_path, ["2023-03-31"])


def test_folder_find_handles_special_characters(spark, tmp_path):
    names = sorted(["plain", "a, b", "two\nlines", "'quoted' 100%", "[срез]"])
    for name in names:
        (tmp_path / "feed" / name).mkdir(parents=True)
    folder = Folder(spark, str(tmp_path))
    assert folder.find("feed/*") == [f"feed/{name}" for name in names]
    assert folder.find("feed") == ["feed"]
    assert folder.find("other") == folder.find("other*") == []


def test_existing_slice_is_never_overwritten(spark, tmp_path):
    feed = make_income_feed(spark, [(1, "a", "2023-01-31", 1, None)])
    write_slices(feed, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_slices(feed, str(tmp_path))
