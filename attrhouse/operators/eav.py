"""Conversions between wide rows (one column per attribute) and EAV facts (one row per attribute)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName, quoted
from attrhouse.functions.dates import parse_date
from attrhouse.functions.values import as_text, parse_amount, parse_int
from attrhouse.operators.skew import prune_lookup, salted_join
from attrhouse.sources.registry import Source

# Output column and parser for each non-string catalog type.
_PARSERS = {
    "INT": ("value_int", parse_int),
    "DECIMAL": ("value_decimal", parse_amount),
    "DATE": ("value_date", parse_date),
}


def cast_values_to_string(columns: Sequence[str]) -> list[Column]:
    """Cast business columns to the string representation stored in fact tables."""
    return [as_text(quoted(name)) for name in columns]


def explode_attributes(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    names: Sequence[str],
    values: Column,
    alias: str,
) -> DataFrame:
    """Explode the ``values`` array into one row per element, labelled with its ``attribute_name``.

    Nulls are kept. Unlike ``DataFrame.unpivot``, this preserves the input partitioning and
    compiles to the same small loop regardless of the number of columns.
    """
    exploded_df = df.select("*", F.posexplode(values).alias("_place", "_value"))
    name = F.get(F.lit(list(names)), "_place").cast("string")
    return exploded_df.select(
        *id_cols, name.alias("attribute_name"), F.col("_value").alias(alias)
    )


def unpivot(
    df: DataFrame, id_cols: Sequence[ColumnOrName], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot columns of any type into ``attribute_name`` and a string ``attribute_value``."""
    return explode_attributes(
        df,
        id_cols,
        value_cols,
        F.array(*cast_values_to_string(value_cols)),
        "attribute_value",
    )


def to_facts(
    df: DataFrame, source: Source, id_cols: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Unpivot a source's wide rows into facts with attribute id, period, source and audit columns.

    Attribute ids are derived from column position, which avoids a lookup join on the exploded rows.
    """
    attribute_id = F.get(F.lit(list(source.attributes.values())), "_place").cast("int")
    fact_cols = [
        *id_cols,
        attribute_id.alias("attribute_id"),
        *source.period_columns,
        source.tag(),
        "row_update_dtime",
        F.col("loading_id").alias("row_loading_id"),
        "row_hash_val",
    ]
    return unpivot(df, fact_cols, source.columns)


def to_wide(
    facts_df: DataFrame, keys: Sequence[str], attributes: Mapping[str, int]
) -> DataFrame:
    """Pivot facts into one row per key, with a string column for each of the ``attributes``.

    Duplicate facts for a key and attribute resolve to the latest update, then the greatest value.
    """
    attribute_id = F.col("attribute_id")
    candidate = F.struct("row_update_dtime", "attribute_value")
    pivot_cols = [
        F.max(F.when(attribute_id == target_id, candidate))["attribute_value"].alias(
            name
        )
        for name, target_id in attributes.items()
    ]
    valid_df = facts_df.dropna(subset=list(keys)).where(
        attribute_id.isin(*attributes.values())
    )
    return valid_df.groupBy(*keys).agg(*pivot_cols)


def with_typed_values(facts_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Parse each fact's string value into the column for its catalog type, and add a ``status``.

    The status is ``unknown_attribute``, ``missing`` for a null value, ``invalid`` or ``ok``.
    """
    data_type = F.col("data_type")
    trimmed_value = F.trim("attribute_value")
    typed_cols = {
        column: F.when(data_type == type_name, parse(trimmed_value))
        for type_name, (column, parse) in _PARSERS.items()
    }
    typed_cols["value_string"] = F.when(data_type == "STRING", F.col("attribute_value"))
    status = (
        F.when(F.isnull("data_type"), "unknown_attribute")
        .when(F.isnull("attribute_value"), "missing")
        .when(
            F.expr(" AND ".join(f"{column} IS NULL" for column in typed_cols)),
            "invalid",
        )
        .otherwise("ok")
    )
    types_df = prune_lookup(
        catalog_df.select("attribute_id", "data_type"), facts_df, ["attribute_id"]
    )
    return (
        salted_join(facts_df, types_df, ["attribute_id"])
        .select(*facts_df.columns, "data_type")
        .withColumns(typed_cols)
        .withColumn("status", status)
    )
