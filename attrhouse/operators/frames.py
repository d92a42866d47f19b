"""Helpers for creating, combining and applying schemas to DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from attrhouse.functions.columns import ColumnOrName, quoted


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` sets missing columns to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row that is greatest by ``order_by``. Nulls rank lowest.

    Spark applies the limit within each map task first, so even a heavily skewed key shuffles only
    one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(column) for column in order_by))
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.where("_rank = 1").drop("_rank")


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if there are no rows."""
    return df.agg(F.max(column)).first()[0] or 0


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a typed DataFrame of config values, inlined in the plan to avoid Python workers."""
    struct_type = storage_schema(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(records_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) {quoted(field.name)}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def conform_to_schema(
    df: DataFrame, schema: str, *, enforce_limits: bool = True, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the columns of a DDL schema, followed by the extra columns in ``keep``.

    With ``enforce_limits``, a null in a ``NOT NULL`` column or a string exceeding its ``VARCHAR``
    length fails the job when the DataFrame is evaluated.
    """
    input_types = {field.name: field.dataType for field in df.schema}

    def conform_column(
        declared_field: StructField, storage_field: StructField
    ) -> ColumnOrName:
        needs_check = enforce_limits and declared_field != storage_field
        if (
            not needs_check
            and input_types.get(storage_field.name) == storage_field.dataType
        ):
            return quoted(storage_field.name)
        value = F.col(quoted(storage_field.name)).cast(storage_field.dataType)
        return (
            _enforce_constraints(value, declared_field) if needs_check else value
        ).alias(storage_field.name)

    return df.select(
        *map(conform_column, _parse_schema(schema), storage_schema(schema)), *keep
    )


def get_required_columns(schema: str) -> list[str]:
    """Return the names of the ``NOT NULL`` columns in a DDL schema."""
    return [field.name for field in _parse_schema(schema) if not field.nullable]


@cache
def storage_schema(schema: str) -> StructType:
    """Convert a DDL schema to its Parquet form: all columns nullable, ``VARCHAR`` as ``STRING``."""
    return StructType(
        [
            StructField(
                field.name,
                (
                    StringType()
                    if isinstance(field.dataType, VarcharType)
                    else field.dataType
                ),
            )
            for field in _parse_schema(schema)
        ]
    )


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _enforce_constraints(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, VarcharType):
        max_length = field.dataType.length
        length_error = F.raise_error(
            F.lit(f"{field.name} is longer than {max_length} characters")
        )
        value = F.when(F.length(value) > max_length, length_error).otherwise(value)
    if not field.nullable:
        value = F.coalesce(
            value, F.raise_error(F.lit(f"{field.name} must not be null"))
        )
    return value
