"""Integer surrogate keys that replace raw client ids in the fact tables.

A key map has the columns ``raw_client_id`` and ``client_id``. Raw ids are compared exactly.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.operators.frames import get_max_id, union_all
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.operators.skew import HotKeys, fits_broadcast, salted_join


def get_distinct_clients(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct non-null ``id`` values across all DataFrames as ``raw_client_id``."""
    ids_df = union_all(df.selectExpr("id AS raw_client_id") for df in dfs)
    return ids_df.where("raw_client_id IS NOT NULL").distinct()


def assign_surrogate_keys(clients_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive keys to distinct raw ids in lexicographic order (``10`` before ``2``)."""
    return add_row_numbers(clients_df, ["raw_client_id"], "client_id", after=after)


def assign_new_keys(key_map_df: DataFrame, clients_df: DataFrame) -> DataFrame:
    """Assign keys to unmapped clients, starting after the highest key. Gaps are not reused."""
    existing_df = key_map_df
    if not fits_broadcast(key_map_df) and fits_broadcast(clients_df):
        # Prefilter the key map with a broadcast semi-join; an anti-join alone would shuffle it.
        existing_df = key_map_df.join(
            F.broadcast(clients_df), "raw_client_id", "left_semi"
        )
    new_clients_df = clients_df.join(existing_df, "raw_client_id", "left_anti")
    return assign_surrogate_keys(
        new_clients_df, after=get_max_id(key_map_df, "client_id")
    )


def join_client_keys(
    df: DataFrame,
    key_map_df: DataFrame,
    *,
    hot: HotKeys | None = None,
    strict: bool = False
) -> DataFrame:
    """Set ``client_id`` to the surrogate key of each row's raw ``id``.

    Args:
        df: A DataFrame with an ``id`` column.
        key_map_df: The key map, which may be large.
        hot: The skewed ids to salt when joining raw rows. Deduplicated rows have none.
        strict: Fail on an id without a key, instead of leaving its key null.
    """
    lookup_df = key_map_df.selectExpr("raw_client_id AS id", "client_id")
    df = df.drop("client_id")
    if hot is None:
        joined_df = df.join(lookup_df, "id", "left")
    else:
        joined_df = salted_join(df, lookup_df, ["id"], hot=hot)
    if not strict:
        return joined_df
    message = F.format_string("No client key for id %s", "id")
    return joined_df.where(F.isnull(F.assert_true(F.isnotnull("client_id"), message)))


def remap_client_keys(
    facts_df: DataFrame, old_key_map_df: DataFrame, new_key_map_df: DataFrame
) -> DataFrame:
    """Remap facts from one key map to another, keeping the original key as ``old_client_id``.

    ``status`` is ``mapped``, ``unknown_key`` if the key is missing from the old map, or
    ``former_client`` if the client is missing from the new map.
    """
    mapping_df = (
        old_key_map_df.withColumnRenamed("client_id", "old_client_id")
        .join(new_key_map_df, "raw_client_id", "left")
        .select(
            "old_client_id",
            "client_id",
            F.when(F.isnull("client_id"), "former_client")
            .otherwise("mapped")
            .alias("status"),
        )
    )
    old_facts_df = facts_df.withColumnRenamed("client_id", "old_client_id")
    return salted_join(old_facts_df, mapping_df, ["old_client_id"]).fillna(
        {"status": "unknown_key"}
    )
