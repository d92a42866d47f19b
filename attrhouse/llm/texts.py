"""Text normalization and row-wrapping helpers shared by the operators."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName, as_column, quoted
from attrhouse.operators.skew import salted_join

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_OTHER_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column), F.lit("")))


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and replace each character other than a letter, mark or digit with a space.

    Splitting a normalized text on whitespace yields its *terms*.
    """
    lowercased = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATOR, " ")
    return [text.translate(_SEPARATORS_TO_SPACES) for text in utf8_values(lowercased)]


def wrap_and_join_lookup(
    rows: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Wrap each row in a ``row`` struct and left-join on the first column of ``lookup_df``.

    The struct prevents name collisions between the caller's columns and the operator's.
    """
    key_name = lookup_df.columns[0]
    return salted_join(
        rows.select(F.struct("*").alias("row"), join_key.alias(key_name)),
        lookup_df,
        [key_name],
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``results``, replacing columns with the same name."""
    names = rows.schema["row"].dataType.names
    columns = [
        results.pop(name.lower(), F.col(f"row.{quoted(name)}")).alias(name)
        for name in names
    ]
    return rows.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )
