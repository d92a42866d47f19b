"""Copy-on-write table updates and compaction that rewrite only the affected files."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import quoted
from attrhouse.operators.frames import union_all
from attrhouse.operators.skew import fits_broadcast, salted_join
from attrhouse.session import materialize
from attrhouse.sources.files import literal_path
from attrhouse.sources.parquet import list_data_files, read_parquet
from attrhouse.sources.tables import (
    FILE_COL,
    Partitions,
    StoredTable,
    parse_partition_values,
)

TARGET_FILE_BYTES = 128 * 2**20


def replace_rows(
    table: StoredTable, existing: DataFrame, replacement: DataFrame
) -> StoredTable:
    """Atomically replace the ``existing`` rows with ``replacement`` in a table with a unique key.

    ``existing`` must include ``FILE_COL``. Rows present in both inputs are treated as unchanged,
    so repeating the operation writes nothing.
    """
    columns = list(map(quoted, existing.drop(FILE_COL).columns))
    combined = existing.unionByName(
        replacement.select(*columns), allowMissingColumns=True
    )
    row_counts = combined.groupBy(*columns).agg(
        F.max(FILE_COL).alias(FILE_COL), F.count("*").alias("_sides")
    )
    changes = materialize(row_counts.where("_sides = 1").drop("_sides"))
    deletes = changes.where(F.isnotnull(FILE_COL))
    inserts = changes.where(F.isnull(FILE_COL)).drop(FILE_COL)
    files = table.files_of(deletes)
    if not files and inserts.isEmpty():
        return table
    delete_keys = deletes.select(*table.spec.key)
    unchanged_rows = table.read_paths(files).join(
        delete_keys, delete_keys.columns, "left_anti"
    )
    if fits_broadcast(delete_keys):
        return table.replace_files(
            files, union_all([unchanged_rows, table.cluster(inserts)])
        )
    return table.replace_files(
        files, table.cluster(union_all([unchanged_rows, inserts]))
    )


def compact_table(
    table: StoredTable,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions: Partitions = None,
    *,
    remove_own: bool = False,
) -> StoredTable:
    """Compact each partition's small files to about ``target_bytes`` each, preserving all rows.

    A partition smaller than the target becomes a single file. Files that cannot be grouped with
    another are skipped. Files are replaced atomically, so an interrupted run has no effect.

    With ``remove_own``, replaced files written by this process are then deleted. All others are
    listed in ``obsolete_paths`` for a retention job to clean up.
    """
    paths = table.paths(partitions)
    groups = _plan_compaction_groups(table, paths, target_bytes) if paths else []
    if not groups:
        return table
    group_by_uri = {
        uri: group_id for group_id, group in enumerate(groups) for uri in group
    }
    files = list(map(table.file_at, group_by_uri))
    plan = pa.table(
        {
            FILE_COL: list(group_by_uri),
            "_group": pa.array(group_by_uri.values(), pa.int32()),
        }
    )
    rows = read_parquet(table.spark, *map(literal_path, files), mergeSchema=True)
    rows_with_path = rows.withColumn(FILE_COL, F.col("_metadata.file_path"))
    rows_with_group = salted_join(
        rows_with_path, table.spark.createDataFrame(plan), [FILE_COL]
    ).drop(FILE_COL)
    compacted = rows_with_group.repartitionById(len(groups), "_group").drop("_group")
    # Omit the declared schema to preserve extra columns that only some writers produce.
    schemaless_table = StoredTable(
        table.spark, table.root, replace(table.spec, schema=None)
    )
    schemaless_table.replace_files(files, compacted)
    if remove_own:
        table.remove_own_files(files)
    return table


def count_files_per_group(table: StoredTable, columns: Sequence[str]) -> DataFrame:
    """Return the number of ``files`` containing rows of each ``group``, a struct of ``columns``."""
    groups = table.read(located=True).groupBy(F.struct(*columns).alias("group"))
    return groups.agg(F.count_distinct(FILE_COL).alias("files"))


def _plan_compaction_groups(
    table: StoredTable, paths: list[str], target_bytes: int
) -> list[list[str]]:
    """Bin-pack each partition's small files, smallest first, and return the URI groups to merge."""
    groups = defaultdict(lambda: [[]])
    current_bytes = defaultdict(int)
    small_files = list_data_files(table.spark, paths).where(
        F.col("length") < target_bytes
    )
    for file_size, uri in sorted(small_files.select("length", "uri").collect()):
        partition = tuple(map(parse_partition_values(uri).get, table.spec.partitioning))
        if current_bytes[partition] + file_size > target_bytes:
            groups[partition].append([])
            current_bytes[partition] = 0
        groups[partition][-1].append(uri)
        current_bytes[partition] += file_size
    return [
        group
        for partition_groups in groups.values()
        for group in partition_groups
        if len(group) > 1
    ]
