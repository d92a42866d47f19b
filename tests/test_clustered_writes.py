"""Tests that partitioned fact table writes use concurrent file writers instead of a sort."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from attrhouse.model import DAILY_FACTS, MONTHLY_FACTS
from attrhouse.queries import discover_queries
from attrhouse.sources.parquet import (
    MAX_FILE_WRITERS,
    MAX_FILE_WRITERS_SETTING,
    write_clustered,
)
from tests.helpers import collect_sorted_rows

QUERIES = discover_queries()


def check_fact_writes_skip_sort(
    query, spark, data_dir, tables=(DAILY_FACTS, MONTHLY_FACTS)
):
    """Run the query and return, for each fact table write, whether Spark can skip the sort."""
    can_skip_sort = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        if any(table.name in path for table in tables):
            can_skip_sort.append(
                int(writer._spark.conf.get(MAX_FILE_WRITERS_SETTING)) > 0
            )
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        query(spark, data_dir)
    return can_skip_sort


@pytest.mark.parametrize("partitions", [3, MAX_FILE_WRITERS + 5])
def test_writes_all_rows_using_caller_session_config(
    spark, tmp_path, foreign_time_zone, partitions
):
    path = str(tmp_path / "rows")
    original_conf = spark.conf.getAll
    columns = ["id", "current_timezone() AS zone", f"id % {partitions} AS part"]
    write_clustered(
        spark.range(500, numPartitions=1).selectExpr(*columns), path, ["part"]
    )
    expected = [
        (row_id, "Asia/Kathmandu", row_id % partitions) for row_id in range(500)
    ]
    assert collect_sorted_rows(spark.read.parquet(path)) == expected
    assert spark.conf.getAll == original_conf
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'clustered*'").isEmpty()


def test_daily_fact_write_skips_sort_after_fan_out(spark, odd_dir):
    assert check_fact_writes_skip_sort(QUERIES["daily_attrs_scd2"], spark, odd_dir) == [
        True
    ]


def test_rollback_writes_retained_facts_without_sorting(spark, odd_dir):
    query = QUERIES["rollback_failed_loads"]
    assert (
        check_fact_writes_skip_sort(query, spark, odd_dir, [MONTHLY_FACTS])
        == [True] * 2
    )
