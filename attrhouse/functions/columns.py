"""Helpers for referencing and comparing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)
