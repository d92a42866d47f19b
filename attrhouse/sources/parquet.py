"""Read and write plain Parquet files.

Timestamps are stored as timezone-naive microseconds in UTC and exposed in DataFrames as
``TimestampType``. Neither conversion depends on the session time zone.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from attrhouse.functions.columns import quoted
from attrhouse.sources.files import literal_path

DATA_FILES = "*.parquet"

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = 64

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# One sentinel per type, chosen to fall outside the min/max range of almost every file.
_SENTINEL_DEFAULTS = {
    "tinyint": "-128Y",
    "smallint": "-32768S",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "float": "-3E38F",
    "double": "-1E308D",
    "string": "'\U0010ffff'",
    "date": "DATE '+99999-01-01'",
    "timestamp": "TIMESTAMP '+99999-01-01 00:00:00Z'",
}


def with_utc_timestamps(schema: StructType) -> StructType:
    """Return a read schema that interprets ``TIMESTAMP_NTZ`` as UTC, with no per-row cost."""
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if field.dataType == TimestampNTZType()
                else field
            )
            for field in schema
        ]
    )


def read_parquet(spark: SparkSession, *paths: str, **options: str | bool) -> DataFrame:
    """Read Parquet files or directories with an inferred schema and UTC timestamps."""
    reader = spark.read.options(**options)
    df = reader.parquet(*paths)
    schema = with_utc_timestamps(df.schema)
    return df if schema == df.schema else reader.schema(schema).parquet(*paths)


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``uri`` and ``length`` of each Parquet file without opening it."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", DATA_FILES)
    files_df = reader.load(list(map(literal_path, paths)))
    return files_df.select("path", F.col("_metadata.file_path").alias("uri"), "length")


def file_hash(uri: str) -> Column:
    """Hash a file URI column into a compact 8-byte identifier. Collisions are possible."""
    return F.xxhash64(uri)


def find_file_missing_columns(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    columns: Sequence[str],
) -> tuple[str, list[str]] | None:
    """Find a non-empty file that lacks any of ``columns``; return its path and missing columns.

    ``schema`` is the merged schema of all files. Missing columns get a sentinel default, and the
    scan filters on those values. Parquet statistics exclude the sentinels, so executors read only
    the footers. Timestamps are the exception and are scanned separately to avoid reading other
    columns with them.
    """
    if missing := [name for name in columns if name not in schema.names]:
        return paths[0], missing
    probes = [_with_sentinel_default(schema[name]) for name in columns]
    reader = spark.read.schema(StructType([field for field, _ in probes]))
    df = reader.option("pathGlobFilter", DATA_FILES).parquet(*map(literal_path, paths))

    def find_candidates(timestamps: bool) -> DataFrame:
        predicates = (
            pred
            for field, pred in probes
            if (field.dataType == TimestampType()) == timestamps
        )
        matched_df = df.where(reduce(or_, predicates, F.lit(False))).where(
            "_metadata.row_index = 0"
        )
        return matched_df.select("_metadata.file_path")

    for (uri,) in sorted(
        find_candidates(timestamps=False)
        .union(find_candidates(timestamps=True))
        .collect()
    ):
        file_columns = spark.read.parquet(literal_path(unquote(uri))).columns
        if missing := [name for name in columns if name not in file_columns]:
            return unquote(uri), missing
    return None


def to_timestamp_ntz(name: str) -> Column:
    """Convert a timestamp column to its storage type, ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({quoted(name)}), {_EPOCH})")


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows to a new Parquet directory. Fails if the path already exists."""
    # Spark defaults to INT96 timestamps, which are deprecated, slow to write and lack statistics.
    ntz_cols = {
        name: to_timestamp_ntz(name)
        for name, data_type in rows.dtypes
        if data_type == "timestamp"
    }
    rows.withColumns(ntz_cols).write.partitionBy(*partition_by).parquet(path)


def write_clustered(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write pre-clustered rows (few output partitions per task) to Parquet, preserving order.

    By default Spark sorts each task's rows by partition, which takes many times their Parquet size.
    Concurrent writers instead keep one file open per partition and only fall back to sorting beyond
    ``MAX_FILE_WRITERS`` partitions. This is a session config, so the write uses its own session.
    """
    if not partition_by:
        return write_parquet(rows, path)
    spark = rows.sparkSession
    view_name = f"clustered_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    write_conf = {MAX_FILE_WRITERS_SETTING: str(MAX_FILE_WRITERS), **spark.conf.getAll}
    for name, value in write_conf.items() - write_session.conf.getAll.items():
        write_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        view_df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return write_parquet(view_df, path, partition_by)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _with_sentinel_default(field: StructField) -> tuple[StructField, Column]:
    """Return the field with a sentinel default for files that lack it, and a matching predicate."""
    data_type = field.dataType
    column = F.col(quoted(field.name))
    default = _SENTINEL_DEFAULTS.get(data_type.simpleString())
    if isinstance(data_type, DecimalType):
        default = f"-{'9' * (data_type.precision - data_type.scale)}.{'9' * data_type.scale}BD"
    if default is None:
        return field, column.isNull()
    sentinel_field = StructField(
        field.name, data_type, metadata={"EXISTS_DEFAULT": default}
    )
    return sentinel_field, column == F.expr(default)
