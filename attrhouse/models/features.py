"""Helpers for building feature vectors from attributes."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from attrhouse.functions.columns import quoted


def get_numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that have a numeric type."""
    return [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]


def magnitude_features(columns: Sequence[str]) -> list[str]:
    """Return SQL for each numeric column's signed log, zero indicator and null indicator.

    The indicators let a linear model distinguish zero and missing values from small ones.
    """
    return [
        feature
        for name in map(quoted, columns)
        for feature in (
            f"coalesce(signum({name}) * log1p(abs(DOUBLE({name}))), 0)",
            f"DOUBLE({name} <=> 0)",
            f"DOUBLE({name} IS NULL)",
        )
    ]


def to_feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble MLlib's ``features`` vector from SQL expressions that return non-null doubles."""
    return array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )
