"""Checks for key constraints that Parquet cannot enforce. Violations are reported, never raised."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.model import ForeignKey
from attrhouse.operators.frames import union_all

Tables = Mapping[str, DataFrame]
ColumnsByTable = Mapping[str, Sequence[str]]


def find_duplicate_keys(tables: Tables, keys: ColumnsByTable) -> DataFrame:
    """Return each table's duplicate key values as strings in ``key_1``, ``key_2`` and so on.

    Nulls compare as equal. Shorter keys are padded with nulls.
    """

    def find_duplicates(name: str, key: Sequence[str]) -> DataFrame:
        counts_df = tables[name].groupBy(*key).agg(F.count("*").alias("row_count"))
        key_cols = [
            F.col(column).cast("string").alias(alias)
            for column, alias in zip(key, key_aliases)
        ]
        return counts_df.where("row_count > 1").select(
            F.lit(name).alias("table_name"), *key_cols, "row_count"
        )

    key_aliases = [f"key_{i + 1}" for i in range(max(map(len, keys.values())))]
    duplicates_df = union_all(
        (find_duplicates(name, key) for name, key in keys.items()), fill_missing=True
    )
    return duplicates_df.select("table_name", *key_aliases, "row_count")


def count_nulls(tables: Tables, columns: ColumnsByTable) -> DataFrame:
    """Return ``row_count`` and ``null_count`` for each given column, scanning each table once."""

    def count_table_nulls(name: str) -> DataFrame:
        counts = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column)).alias("null_count"),
            )
            for column in columns[name]
        ]
        summary_df = tables[name].agg(F.array(*counts).alias("counts"))
        return summary_df.select(F.lit(name).alias("table_name"), F.inline("counts"))

    return union_all(count_table_nulls(name) for name in columns)


def find_orphan_keys(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return non-null foreign key values missing from the parent table, with their row counts.

    Values are aggregated before the join, and all foreign keys share one aggregation and one join.
    """
    parents = list(
        dict.fromkeys((key.parent, key.parent_column) for key in foreign_keys)
    )

    def select_key_values(
        table: str, column: str, parent: tuple[str, str]
    ) -> DataFrame:
        tagged_df = tables[table].selectExpr(
            f"{parents.index(parent)} AS parent",
            f"CAST({column} AS BIGINT) AS orphan_value",
        )
        return tagged_df.where("orphan_value IS NOT NULL")

    child_keys_df = union_all(
        select_key_values(
            key.table, key.column, (key.parent, key.parent_column)
        ).withColumns(
            {"child_table": F.lit(key.table), "child_column": F.lit(key.column)}
        )
        for key in foreign_keys
    )
    parent_keys_df = union_all(
        select_key_values(*parent, parent) for parent in parents
    ).distinct()
    return (
        child_keys_df.groupBy(*child_keys_df.columns)
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys_df, ["parent", "orphan_value"], "left_anti")
        .select("child_table", "child_column", "orphan_value", "row_count")
    )
