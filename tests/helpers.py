"""Helpers for building test inputs and comparing results."""

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from attrhouse import Feed, Source
from attrhouse.operators import skew
from attrhouse.operators.frames import inline_table
from attrhouse.sources.tables import Partitions, StoredTable

RUN_TIME = dt.datetime(2024, 5, 1, 12, 30, 45, 678_000)

# The UTC offset of this zone is not a whole number of hours.
NON_UTC_TIME_ZONE = {"spark.sql.session.timeZone": "Asia/Kathmandu"}

INCOME = Source(2, "income", "monthly", {"income_amt": 2, "city": 3})
STATUS = Source(1, "status", "daily", {"status": 1})


def make_income_feed(spark: SparkSession, rows: Iterable[Sequence]) -> Feed:
    """Build a monthly feed from ``(arrival_seq, id, report_dt, income_amt, city)``."""
    schema = "arrival_seq BIGINT, id STRING, report_dt STRING, income_amt DECIMAL(18,2)"
    return _with_audit_columns(
        INCOME, inline_table(spark, rows, f"{schema}, city STRING")
    )


def make_status_feed(spark: SparkSession, rows: Iterable[Sequence]) -> Feed:
    """Build a daily feed from ``(arrival_seq, id, row_actual_from, row_actual_to, status)``."""
    schema = (
        "arrival_seq BIGINT, id STRING, row_actual_from STRING, row_actual_to STRING"
    )
    return _with_audit_columns(
        STATUS, inline_table(spark, rows, f"{schema}, status STRING")
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, converting dates to strings."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        [str(v) if type(v) is dt.date else v for v in row]
        for row in _to_tuples(selected_df.toArrow())
    ]
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def files_of(table: StoredTable, partitions: Partitions = None) -> set[Path]:
    """Return a table's data files, optionally limited to the given partitions."""
    return {Path(table.file_at(uri)) for uri in table.read(partitions).inputFiles()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ignored_columns: Sequence[str] = ()
):
    """Assert that a result, minus ``ignored_columns``, matches a DuckDB query's schema and rows."""
    actual = result_df.drop(*ignored_columns).toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = Counter(_to_rounded_tuples(actual))
    expected_rows = Counter(_to_rounded_tuples(expected))
    assert not actual_rows - expected_rows, "rows that should not be there"
    assert not expected_rows - actual_rows, "rows that are missing"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def paths_of_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: no auto-broadcast, no AQE coalescing, and salted hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), mock.patch.object(skew, "SAMPLE_FRACTION", 1.0):
        yield


def crash_before_commit(table_name: str):
    """Simulate a job failure after a table's files are written but before they are committed."""
    return _crash_after("_write_files", table_name)


def crash_after_commit(table_name: str):
    """Simulate a job failure immediately after a table commit."""
    return _crash_after("_write", table_name)


@contextmanager
def _crash_after(method: str, table_name: str) -> Iterator[None]:
    original_method = getattr(StoredTable, method)

    def call_then_fail(table: StoredTable, *args):
        result = original_method(table, *args)
        if table.spec.name == table_name:
            raise RuntimeError("the job was killed")
        return result

    with mock.patch.object(StoredTable, method, call_then_fail):
        with pytest.raises(Exception, match="the job was killed"):
            yield


def _with_audit_columns(source: Source, df: DataFrame) -> Feed:
    """Build a feed with audit columns: ``arrival_seq`` 0-9 is load 0, 10-19 is load 1, and so on."""
    audit_exprs = [
        "NULL AS row_update_dtime",
        "arrival_seq DIV 10 AS loading_id",
        "'h' AS row_hash_val",
    ]
    return Feed.of(source, df.selectExpr("*", *audit_exprs))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> Iterator[tuple]:
    """Return rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return zip(*(column.to_pylist() for column in columns))


def _to_rounded_tuples(table: pa.Table) -> Iterator[tuple]:
    """Yield rows with floats rounded so that summation order does not affect comparisons."""
    for row in _to_tuples(table):
        yield tuple(
            float(f"{round(v, 9):.9g}") if isinstance(v, float) else v for v in row
        )
