"""Catalog metadata derived from attribute names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName, as_column

MAX_NAME_LENGTH = 255

# Naming convention: case-sensitive suffixes for each logical type. ``_nfalg`` is intentional and
# matches a typo in an upstream source.
SUFFIXES_BY_TYPE = {
    "DATE": ("_dt", "_from", "_to"),
    "DECIMAL": ("_amt",),
    "INT": ("_nflag", "_nfalg", "_qty"),
}
DEFAULT_TYPE = "STRING"


def attribute_type(name: ColumnOrName) -> Column:
    """Infer an attribute's logical type from its name suffix."""
    name = as_column(name)
    matches = [
        F.when(name.rlike(rf"(?:{'|'.join(suffixes)})\z"), data_type)
        for data_type, suffixes in SUFFIXES_BY_TYPE.items()
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_TYPE))


def attribute_description(name: ColumnOrName) -> Column:
    """Return the default description for an attribute."""
    return F.concat(F.lit("Attribute "), name)


def name_fits(name: ColumnOrName) -> Column:
    """Return whether a name is within the attribute history's length limit, or null if null."""
    return F.length(name) <= MAX_NAME_LENGTH
