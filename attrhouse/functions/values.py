"""Serialize attribute values to strings and parse them back."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_PLAIN_AMOUNT_PATTERN = r"\A[0-9]{1,16}(?:\.[0-9]{1,2})?\z"


def as_text(value: ColumnOrName) -> Column:
    """Cast a value to the string stored in the fact tables, preserving nulls.

    The cast is lossless: floating-point numbers round-trip exactly, using scientific notation if
    they are very large or small.
    """
    return as_column(value).cast("string")


def parse_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, rounded to ``AMOUNT_TYPE``. Return null if invalid."""
    text = as_column(text)
    # A decimal cast would expand ``1e-999999999`` digit by digit, and it rejects ``0e50``.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    amount = F.when(is_near_zero, "0").otherwise(text).try_cast(AMOUNT_TYPE)
    return F.when(text.rlike(_NUMBER_PATTERN), amount)


def parse_plain_amount(text: ColumnOrName) -> Column:
    """Parse an unsigned amount with at most two decimal places, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def signed_log(value: ColumnOrName) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which limits the influence of large outliers."""
    number = as_column(value).cast("double")
    return F.signum(number) * F.log1p(F.abs(number))
