"""Read and write the delivery layout: one directory of Parquet files per feed slice.

Each slice is stored in ``<source>/<column>='<value>'/``. The quotes are part of the name, so
Spark's partition discovery would misparse the value. Period columns are always read from the files.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from urllib.parse import quote_plus, unquote_plus

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrhouse.functions.columns import quoted
from attrhouse.functions.values import as_text
from attrhouse.operators.frames import get_max_id, union_all
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.operators.skew import salted_join
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.files import Folder, literal_path
from attrhouse.sources.parquet import (
    DATA_FILES,
    list_data_files,
    file_hash,
    find_file_missing_columns,
    with_utc_timestamps,
    write_parquet,
)
from attrhouse.sources.registry import Feed, Source, SourceError

_NULL_LABEL = "NULL"
# Once encoded, a longer value could exceed the 255-byte file name limit.
_MAX_LABEL_VALUE_BYTES = 76
_ROWS_PER_FILE_BITS = 36


@dataclass(frozen=True)
class SliceFolder:
    """A delivered slice directory. ``value`` is None for a null slice or an unresolved hash."""

    path: str
    value: str | None

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[1]


def slice_label(value: str | None) -> str:
    """Encode a slice value for use in a directory name, even if the period is malformed.

    Returns the quoted URL-encoded value, ``NULL``, or a SHA-256 digest if the value is too long.
    """
    if value is None:
        return _NULL_LABEL
    if len(value.encode()) > _MAX_LABEL_VALUE_BYTES:
        return sha256(value.encode()).hexdigest()
    return f"'{quote_plus(value)}'"


def find_slices(
    spark: SparkSession,
    source_dir: str,
    source: Source,
    values: Sequence[str] | None = None,
) -> list[SliceFolder]:
    """List a source's slice directories, or only those for ``values``, which must all exist."""
    root = Folder(spark, f"{source_dir}/{source.name}")
    if not root.exists():
        raise FileNotFoundError(f"Source {source.name} has no folder in {source_dir}")
    values_by_label = {slice_label(value): value for value in values or ()}

    def decode_label(label: str) -> str | None:
        match = re.fullmatch("'(.*)'", label, re.DOTALL)
        return unquote_plus(match[1]) if match else values_by_label.get(label)

    folders = [
        SliceFolder(f"{root.path}/{name}", decode_label(name.split("=", 1)[1]))
        for name in root.find(f"{source.slice_column}=*")
    ]
    if values is None:
        return folders
    if missing := set(values) - {folder.value for folder in folders}:
        raise FileNotFoundError(
            f"Source {source.name} lacks the slices {sorted(missing)}"
        )
    return [folder for folder in folders if folder.value in values]


def slice_schema(spark: SparkSession, folder: SliceFolder) -> StructType:
    """Return the merged schema of a slice's files."""
    if not Folder(spark, folder.path).find(DATA_FILES):
        raise FileNotFoundError(f"Slice folders without Parquet files: {[folder.path]}")
    return _group_slices_by_schema(spark, [folder])[0][0]


def read_slices(
    spark: SparkSession,
    source: Source,
    folders: Sequence[SliceFolder],
    *,
    allow_file_order: bool = False,
    saved_files: DataFrame | None = None,
) -> Feed:
    """Read slices with a merged schema, casting columns with conflicting types to string.

    Fails if a directory has no Parquet files, or if a non-empty file lacks a required column.

    With ``allow_file_order``, a missing ``arrival_seq`` is derived from file path and row order.
    Files in ``saved_files`` keep their offsets, and new files are numbered after them.
    """
    if not folders:
        columns = {**dict.fromkeys(source.columns, "string"), **source.standard_columns}
        null_cols = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in columns.items()
        ]
        return Feed(source, spark.range(0).select(*null_cols))
    files_df, schema_groups = run_concurrently(
        spark,
        lambda: _files(spark, folders),
        lambda: _group_slices_by_schema(spark, folders),
    )
    required = source.delivered_columns(
        name for schema, _ in schema_groups for name in schema.names
    )
    use_file_order = allow_file_order and "arrival_seq" not in [
        *required,
        *source.derived,
    ]
    if saved_files is not None and not use_file_order:
        raise SourceError(
            f"Source {source.name} was loaded without arrival_seq; build it anew"
        )
    new_files_df = (
        _assign_file_offsets(source, files_df, saved_files) if use_file_order else None
    )
    offsets_df = (
        new_files_df if saved_files is None else union_all([saved_files, new_files_df])
    )
    lookup_df = (
        _build_file_offset_lookup(files_df, offsets_df) if use_file_order else None
    )

    def read_group(schema: StructType, paths: list[str]) -> DataFrame:
        reader = spark.read.schema(schema).option("pathGlobFilter", DATA_FILES)
        invalid_file, df = run_concurrently(
            spark,
            lambda: find_file_missing_columns(spark, paths, schema, required),
            lambda: reader.parquet(*map(literal_path, paths)),
        )
        if invalid_file:
            path, missing = invalid_file
            raise SourceError(
                f"Source {source.name} lacks required columns: {missing} in {path}"
            )
        return Feed.of(
            source, _add_arrival_seq(df, lookup_df) if use_file_order else df
        ).rows

    return Feed(
        source,
        _union_scans([read_group(*group) for group in schema_groups]),
        new_files_df,
    )


def find_slices_with_new_files(
    spark: SparkSession, folders: Sequence[SliceFolder], saved_files: DataFrame
) -> list[SliceFolder]:
    """Return the slices that contain files not in ``saved_files``, without opening any file.

    Fails if a previously loaded file has changed size, since its new rows would never be loaded.
    """
    saved_df = saved_files.selectExpr("file", "first_seq", "length AS saved_length")
    files_df = _files(spark, folders).join(saved_df, "file", "left")
    if (
        changed_path := files_df.where("length != saved_length")
        .agg(F.min("path"))
        .first()[0]
    ):
        raise SourceError(
            f"{changed_path} has changed since it was loaded; build its source anew"
        )
    dirs_with_new_files = _get_parent_dirs(files_df.where("first_seq IS NULL"))
    return [folder for folder in folders if folder.name in dirs_with_new_files]


def write_slices(
    feed: Feed, source_dir: str, values: Sequence[str] | None = None
) -> None:
    """Write a feed in its source's delivery layout. Fails if a slice already exists.

    With ``values``, exactly those slices are written; an empty slice gets a zero-row file.
    """
    source = feed.source
    df = (
        feed.rows
        if values is None
        else feed.rows.where(source.slice_value().isin(*values))
    )
    rebalanced_df = df.withColumn("_slice", source.slice_value()).hint(
        "rebalance", "_slice"
    )
    written_labels = write_slice_files(source, rebalanced_df.drop("_slice"), source_dir)
    for label in set(map(slice_label, values or ())) - written_labels:
        write_parquet(
            df.limit(0), f"{source_dir}/{source.name}/{source.slice_column}={label}"
        )


def write_slice_files(
    source: Source, rows: DataFrame, source_dir: str, order: str | None = None
) -> set[str]:
    """Write one file per DataFrame partition and slice, and return the slice labels.

    If ``order`` is given, rows within each file are sorted by that column, which is not written.
    """
    root = Folder(rows.sparkSession, f"{source_dir}/{source.name}")
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    labelled_df = rows.withColumn("_slice", _staged_label(source.slice_value()))
    if order:
        labelled_df = labelled_df.sortWithinPartitions("_slice", order).drop(order)
    write_parquet(labelled_df, f"{root.path}/{staging_dir}", ["_slice"])

    # Spark escapes quotes in partition directory names, so rename the directories after writing.
    def rename_staged_dir(name: str) -> str:
        label = name.split("=", 1)[1]
        if label.startswith("x"):
            label = slice_label(bytes.fromhex(label[1:]).decode())
        root.rename(name, f"{source.slice_column}={label}")
        return label

    renames = (
        partial(rename_staged_dir, name)
        for name in root.find(f"{staging_dir}/_slice=*")
    )
    return set(run_concurrently(rows.sparkSession, *renames))


def _staged_label(value: Column) -> Column:
    """Encode like ``slice_label``, but use ``x``-prefixed hex instead of a quoted value."""
    return (
        F.when(value.isNull(), _NULL_LABEL)
        .when(F.octet_length(value) > _MAX_LABEL_VALUE_BYTES, F.sha2(value, 256))
        .otherwise(F.concat(F.lit("x"), F.hex(value)))
    )


def _files(spark: SparkSession, folders: Sequence[SliceFolder]) -> DataFrame:
    """List each file's ``path``, ``uri``, ``file`` key and ``length``. Fails on an empty folder."""
    files_df = list_data_files(spark, [folder.path for folder in folders])
    non_empty_dirs = _get_parent_dirs(files_df)
    if empty_dirs := [
        folder.path for folder in folders if folder.name not in non_empty_dirs
    ]:
        raise FileNotFoundError(f"Slice folders without Parquet files: {empty_dirs}")
    return files_df.select("path", "uri", _file_key("uri").alias("file"), "length")


def _get_parent_dirs(files_df: DataFrame) -> set[str]:
    parents_df = files_df.select(F.element_at(F.split("path", "/"), -2)).distinct()
    return {name for (name,) in parents_df.collect()}


def _file_key(uri: str) -> Column:
    return F.substring_index(uri, "/", -2)


def _group_slices_by_schema(
    spark: SparkSession, folders: Sequence[SliceFolder]
) -> list[tuple[StructType, list[str]]]:
    """Group consecutive slices with compatible types into (merged schema, paths) pairs."""
    paths = [folder.path for folder in folders]
    reader = spark.read.options(pathGlobFilter=DATA_FILES, mergeSchema=True)
    try:
        return [
            (
                with_utc_timestamps(reader.parquet(*map(literal_path, paths)).schema),
                paths,
            )
        ]
    except (AnalysisException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        if len(folders) == 1:
            raise SourceError(
                f"The files in {paths[0]} disagree on a column's type"
            ) from error
    mid = len(folders) // 2
    return _group_slices_by_schema(spark, folders[:mid]) + _group_slices_by_schema(
        spark, folders[mid:]
    )


def _union_scans(dfs: Sequence[DataFrame]) -> DataFrame:
    dtypes = {name: data_type for df in dfs for name, data_type in df.dtypes}
    conflicts = {
        name for df in dfs for name, data_type in df.dtypes if dtypes[name] != data_type
    }
    aligned_dfs = (
        df.withColumns(
            {name: as_text(quoted(name)) for name in df.columns if name in conflicts}
        )
        for df in dfs
    )
    return union_all(aligned_dfs, fill_missing=True)


def _assign_file_offsets(
    source: Source, files_df: DataFrame, saved_files: DataFrame | None
) -> DataFrame:
    """Return the new files with ``first_seq`` offsets that increase by slice and file name."""
    last_file_index = 0
    if saved_files is not None:
        files_df = files_df.join(saved_files, "file", "left_anti")
        last_file_index = get_max_id(saved_files, "first_seq") >> _ROWS_PER_FILE_BITS
    numbered_df = add_row_numbers(files_df, ["path"], "place", after=last_file_index)
    first_seq = F.shiftleft("place", _ROWS_PER_FILE_BITS).alias("first_seq")
    return numbered_df.select(source.tag(), "file", first_seq, "length")


def _build_file_offset_lookup(files_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Build a ``first_seq`` lookup keyed by file URI hash, which is a cheap join key."""
    lookup_df = files_df.join(offsets_df, "file").select(
        file_hash("uri"), "uri", "first_seq"
    )
    return materialize(
        lookup_df.toDF("_file", "_listed_uri", "_first").hint("rebalance")
    )


def _add_arrival_seq(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``arrival_seq`` as the file's ``first_seq`` plus the row's index within the file."""
    uri = "_metadata.file_path"
    file_cols = {
        "_file": file_hash(uri),
        "_uri": F.col(uri),
        "_row": F.col("_metadata.row_index"),
    }
    return (
        salted_join(rows.withColumns(file_cols), lookup_df, ["_file"])
        .where("_listed_uri IS NULL OR _listed_uri = _uri")
        .withColumn("arrival_seq", F.expr("_first + _row"))
        .drop(*lookup_df.columns, *file_cols)
    )
