"""Parquet tables with atomic, manifest-based commits.

Overwriting a Parquet directory in place loses data if the job fails or also reads from it. Instead,
each write goes to a new directory and then commits a small manifest listing the table's paths:
whole partition directories, or the remaining files of partially rewritten ones. Readers see either
the old snapshot or the new one::

    <table>/data-<token>/month=2023-02/source=2/part-....parquet
    <table>/_manifest-0000000003.json

A table supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from attrhouse.model import TableSpec
from attrhouse.operators.frames import (
    conform_to_schema,
    empty_table,
    storage_schema,
    union_all,
)
from attrhouse.sources.files import Folder, literal_path
from attrhouse.sources.manifests import ManifestLog
from attrhouse.sources.parquet import (
    DATA_FILES,
    list_data_files,
    file_hash,
    write_clustered,
    write_parquet,
    to_timestamp_ntz,
)

logger = logging.getLogger(__name__)

# A partition filter, such as ``{"month": ["2023-02"]}``. None selects all partitions.
Partitions = Mapping[str, Collection[str]] | None

# The URI of the data file that contains the row.
FILE_COL = "_file"

# The ``file_hash`` of ``FILE_COL``, for use in shuffles. Paths compress so well that Spark would
# assign a task far more of them than fit in memory.
FILE_HASH_COL = "_file_hash"

# Prefix of the columns added by ``StoredTable.prepare``.
_PREPARED_PREFIX = "_prepared_"

# Directories created by this process. It never deletes files from any others.
_OWN_WRITES: set[str] = set()


@dataclass
class _Manifest:
    version: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    whole: str | None = None


class StoredTable:
    """A manifest-backed Parquet table stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.root = root
        self.spec = spec
        self._root = Folder(spark, root)
        self._log = ManifestLog(self._root, "manifest")

    def exists(self) -> bool:
        """Return whether any write to the table has been committed."""
        return self._manifest().version > 0

    def properties(self) -> dict[str, Any]:
        """Return the table properties that writers committed with their data."""
        return self._manifest().properties

    def path(self) -> str:
        """Return the single data directory of a fully written table, for any Parquet reader.

        Such readers see the partition values as extra columns. Fails after a partial update;
        ``paths`` always works.
        """
        if (data_dir := self._manifest().whole) is None:
            raise FileNotFoundError(
                f"Table {self.spec.name} does not lie in a single folder"
            )
        return f"{self._root.path}/{data_dir}"

    def paths(self, partitions: Partitions = None) -> list[str]:
        """Return the Parquet directories and individual files of the selected partitions."""
        selected = [
            name
            for name in self._manifest().folders
            if _matches_partitions(name, partitions)
        ]
        return [f"{self._root.path}/{name}" for name in selected]

    def labels(self, name: str) -> list[str]:
        """Return the distinct values of a partition column."""
        return sorted({parse_partition_values(path)[name] for path in self.paths()})

    def obsolete_paths(self) -> list[str]:
        """List superseded and uncommitted paths, for a retention job to delete between runs."""
        live_paths = set(self._manifest().folders)
        parents = {
            name[:end]
            for name in live_paths
            for end, char in enumerate(name)
            if char == "/"
        }

        def find_unreferenced(pattern: str) -> Iterable[str]:
            for name in self._root.find(pattern):
                if name in parents:
                    yield from find_unreferenced(f"{literal_path(name)}/[!_.]*")
                elif name not in live_paths:
                    yield name

        obsolete = [*find_unreferenced("data-*"), *self._log.files()[:-1]]
        return [f"{self._root.path}/{name}" for name in obsolete]

    def read(
        self, partitions: Partitions = None, *, located: bool = False
    ) -> DataFrame:
        """Read the current snapshot, including ``FILE_COL`` if ``located`` is set.

        Later writes do not change the DataFrame. A table with a declared schema is empty before its
        first write.
        """
        return self.read_paths(self.paths(partitions), located=located)

    def read_paths(self, paths: Collection[str], *, located: bool = False) -> DataFrame:
        """Read specific directories or files of the table. See ``read``."""
        schema = self._schema()
        if not paths:
            return empty_table(
                self.spark, _add_string_fields(schema, [FILE_COL] if located else [])
            )
        df = self.spark.read.schema(schema).parquet(*map(literal_path, paths))
        return df.withColumn(FILE_COL, F.col("_metadata.file_path")) if located else df

    def read_labelled(self) -> DataFrame:
        """Read the table with its partition columns, so that filters on them prune partitions."""
        schema = _add_string_fields(self._schema(), self.spec.partitioning)

        def get_base_path(path: str) -> str:
            return path.rsplit(
                "/", len(self.spec.partitioning) + path.endswith(".parquet")
            )[0]

        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*map(literal_path, paths))
            for base, paths in groupby(sorted(self.paths()), get_base_path)
        ]
        return union_all(dfs or [empty_table(self.spark, schema)])

    def partitions_of(self, rows: DataFrame) -> dict[str, list[str]]:
        """Return a partition filter covering ``rows``. Only partition values are collected."""
        labels = self._label_columns()
        values = rows.select(*labels.values()).distinct().collect()
        return {
            name: sorted({row[index] for row in values})
            for index, name in enumerate(labels)
        }

    def files_of(self, located: DataFrame) -> list[str]:
        """Return the distinct file paths in ``FILE_COL``. Only the paths are collected."""
        return sorted(
            self.file_at(uri)
            for (uri,) in located.select(FILE_COL).distinct().collect()
        )

    def files_by_hash(
        self, rows: DataFrame, partitions: Partitions = None
    ) -> list[str]:
        """Return the file paths in ``partitions`` that match a ``FILE_HASH_COL`` in ``rows``."""
        if not (paths := self.paths(partitions)):
            return []
        files_df = list_data_files(self.spark, paths).select(
            F.col("uri").alias(FILE_COL)
        )
        hashes_df = rows.select(FILE_HASH_COL).distinct()
        return self.files_of(
            files_df.join(
                hashes_df, file_hash(FILE_COL) == F.col(FILE_HASH_COL), "left_semi"
            )
        )

    def file_at(self, uri: str) -> str:
        """Convert a file URI reported by Spark to its path under the table root."""
        return f"{self._root.path}/{_to_relative_path(unquote(uri))}"

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files, and sort by the first key column.

        Large partitions are split across tasks. Only the columns used for partitioning are needed.
        """
        labels = {f"_{name}": label for name, label in self._label_columns().items()}
        return self._gathered(rows, labels).drop(*labels)

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Precompute partition values and storage-format timestamps as extra columns.

        Keep these columns (see ``get_prepared_columns``) when exploding clustered rows, so that the
        write does not parse and convert the same values for every output row.
        """
        timestamps = [
            col.name for col in self._schema() if col.dataType == TimestampType()
        ]
        exprs = self._label_columns() | {
            name: to_timestamp_ntz(name) for name in timestamps
        }
        return rows.withColumns(
            {_PREPARED_PREFIX + name: expr for name, expr in exprs.items()}
        )

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Partitions = None,
        *,
        clustered: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> "StoredTable":
        """Atomically overwrite the selected partitions, including those with no new rows.

        Rows belonging to other partitions are appended. Set ``clustered`` to skip the ``cluster``
        step when each task already holds rows for only a few partitions.
        """
        return self._write(
            rows, "", _exclude_partitions(partitions), clustered, properties
        )

    def append(
        self,
        rows: DataFrame,
        *,
        batch: str | None = None,
        clustered: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> "StoredTable":
        """Atomically append rows. Retrying a named ``batch`` replaces the earlier attempt."""
        batch = batch or uuid.uuid4().hex
        exclude_batch = _exclude_partitions({"batch": [batch]})
        return self._write(
            rows, f"/batch={batch}", exclude_batch, clustered, properties
        )

    def replace_files(
        self, files: Iterable[str], clustered_df: DataFrame
    ) -> "StoredTable":
        """Atomically replace the given files with new rows, leaving all other files in place."""
        removed_files = set(map(_to_relative_path, files))
        affected_dirs = {name.rsplit("/", 1)[0] for name in removed_files}

        def get_retained_paths(name: str) -> list[str]:
            pattern = f"{literal_path(name)}/{DATA_FILES}"
            paths = self._root.find(pattern) if name in affected_dirs else [name]
            return [path for path in paths if path not in removed_files]

        return self._write(clustered_df, "", get_retained_paths, True, None)

    def remove_own_files(self, files: Iterable[str]) -> None:
        """Delete the given files if this process wrote them and they are no longer referenced."""
        live_paths = set(self._manifest().folders)
        for name in map(_to_relative_path, files):
            is_own_write = f"{self._root.path}/{name.split('/')[0]}" in _OWN_WRITES
            if is_own_write and not live_paths & {name, name.rsplit("/", 1)[0]}:
                self._root.remove_file(name)

    def _write(
        self,
        rows: DataFrame,
        subdir: str,
        get_retained_paths: Callable[[str], list[str]],
        clustered: bool,
        properties: Mapping[str, Any] | None,
    ) -> "StoredTable":
        old_manifest = self._manifest()
        prepared_cols = get_prepared_columns(rows)
        if self.spec.schema:
            rows = conform_to_schema(
                rows,
                self.spec.schema,
                enforce_limits=self.spec.checked,
                keep=prepared_cols,
            )
        schema = StructType(
            [col for col in rows.schema if col.name not in prepared_cols]
        )
        data_dir = f"data-{uuid.uuid4().hex}"
        _OWN_WRITES.add(f"{self._root.path}/{data_dir}")
        output_dir = data_dir + subdir
        new_paths = self._write_files(rows, output_dir, clustered)
        retained_paths = [
            path for name in old_manifest.folders for path in get_retained_paths(name)
        ]
        if not retained_paths and not new_paths and not subdir:
            # External readers need at least one file to infer the schema of an empty table.
            new_paths = [
                output_dir + "".join(f"/{name}=none" for name in self.spec.partitioning)
            ]
            write_parquet(
                empty_table(self.spark, schema), f"{self._root.path}/{new_paths[0]}"
            )
        new_manifest = _Manifest(
            version=old_manifest.version + 1,
            schema=schema.jsonValue(),
            folders=retained_paths + new_paths,
            properties={**old_manifest.properties, **(properties or {})},
            whole=output_dir if new_paths and not retained_paths else None,
        )
        self._log.commit(new_manifest.version, asdict(new_manifest))
        logger.info("%s is at version %d", self._root.path, new_manifest.version)
        return self

    def _write_files(
        self, rows: DataFrame, output_dir: str, clustered: bool
    ) -> list[str]:
        labels = self._label_columns()
        if conflicts := sorted(labels.keys() & rows.columns):
            raise ValueError(
                f"Table {self.spec.name} uses the names {conflicts} for its partitions"
            )
        output_df = (
            rows.withColumns(labels) if clustered else self._gathered(rows, labels)
        )
        if prepared_cols := get_prepared_columns(rows):
            exprs = {
                name.removeprefix(_PREPARED_PREFIX): F.col(name)
                for name in prepared_cols
            }
            output_df = output_df.withColumns(exprs).drop(*prepared_cols)
        write = write_clustered if clustered else write_parquet
        write(output_df, f"{self._root.path}/{output_dir}", list(labels))
        return self._root.find(output_dir + "".join(f"/{name}=*" for name in labels))

    def _gathered(self, rows: DataFrame, labels: dict[str, Column]) -> DataFrame:
        if not labels:
            return rows
        sort_cols = [
            *labels,
            *(name for name in self.spec.key[:1] if name in rows.columns),
        ]
        return (
            rows.withColumns(labels)
            .hint("rebalance", *labels)
            .sortWithinPartitions(*sort_cols)
        )

    def _label_columns(self) -> dict[str, Column]:
        return {
            name: F.coalesce(expression().cast("string"), F.lit("none"))
            for name, expression in self.spec.partitioning.items()
        }

    def _schema(self) -> StructType:
        if self.spec.schema:
            return storage_schema(self.spec.schema)
        if schema_json := self._manifest().schema:
            return StructType.fromJson(schema_json)
        raise FileNotFoundError(f"No table has been written to {self._root.path}")

    def _manifest(self) -> _Manifest:
        return _Manifest(**self._log.latest()[1])


def get_prepared_columns(rows: DataFrame) -> list[str]:
    """Return the names of the columns added by ``StoredTable.prepare``."""
    return [name for name in rows.columns if name.startswith(_PREPARED_PREFIX)]


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the partition values from the path of a table directory or file."""
    return dict(
        segment.split("=", 1)
        for segment in _to_relative_path(path).split("/")
        if "=" in segment
    )


def _to_relative_path(path: str) -> str:
    return path[path.rfind("/data-") + 1 :]


def _matches_partitions(name: str, partitions: Partitions) -> bool:
    values = parse_partition_values(name)
    return all(
        values.get(column) in allowed for column, allowed in (partitions or {}).items()
    )


def _exclude_partitions(partitions: Partitions) -> Callable[[str], list[str]]:
    return lambda name: [] if _matches_partitions(name, partitions) else [name]


def _add_string_fields(schema: StructType, names: Iterable[str]) -> StructType:
    return StructType([*schema, *(StructField(name, StringType()) for name in names)])
