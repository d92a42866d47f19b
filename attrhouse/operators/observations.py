"""Surrogate key resolution and point-in-time queries for raw observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import is_distinct_from
from attrhouse.functions.dates import DateLike, date_literal, utc_date
from attrhouse.operators.catalog import ATTRIBUTE_KEY, attach_attribute_ids
from attrhouse.operators.keys import join_client_keys
from attrhouse.operators.skew import HotKeys
from attrhouse.sources.registry import Source

# Identifies the client and attribute that an observation refers to.
OBSERVATION_KEY = ["id", *ATTRIBUTE_KEY]


def filter_by_source(observations: DataFrame, source: Source) -> DataFrame:
    """Return the observations for the attributes defined by ``source``."""
    is_defined = F.col("attribute_name").isin(source.columns)
    return observations.where((F.col("source_id") == source.source_id) & is_defined)


def resolve_keys(
    observations: DataFrame,
    client_keys: DataFrame,
    catalog: DataFrame,
    *,
    strict: bool = False
) -> DataFrame:
    """Look up ``client_id`` and ``attribute_id`` for each distinct observation.

    ``status`` is ``ok``, ``unknown_client``, ``unknown_attribute`` or ``unknown_both``. If
    ``strict``, an unresolved observation fails the job instead.
    """
    deduplicated = observations.select("observation_id", *OBSERVATION_KEY).distinct()
    with_client_ids = join_client_keys(
        deduplicated, client_keys, hot=HotKeys(observations, ["id"]), strict=strict
    )
    resolved = attach_attribute_ids(
        with_client_ids,
        catalog,
        hot=HotKeys(observations, ATTRIBUTE_KEY),
        strict=strict,
    )
    unknown_client = F.isnull("client_id")
    unknown_attribute = F.isnull("attribute_id")
    status = (
        F.when(unknown_client & unknown_attribute, "unknown_both")
        .when(unknown_client, "unknown_client")
        .when(unknown_attribute, "unknown_attribute")
        .otherwise("ok")
    )
    return resolved.select(
        "observation_id", "client_id", "attribute_id", status.alias("status")
    )


def compare_as_of_with_current(
    observations: DataFrame, as_of_date: DateLike
) -> DataFrame:
    """Compare each value on ``as_of_date`` as known at the end of that day and as known now.

    ``revised`` flags values that were changed or first supplied by late-arriving observations.
    """
    cutoff_date = date_literal(as_of_date)
    observation = F.struct("observed_dt", "observation_id", "attribute_value")
    received_by_cutoff = utc_date("received_dtime") <= cutoff_date
    latest = (
        observations.dropna(subset=OBSERVATION_KEY)
        .where(F.col("observed_dt") <= cutoff_date)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(F.when(received_by_cutoff, observation)).alias("past"),
            F.max(observation).alias("present"),
        )
    )
    value_then = F.col("past.attribute_value")
    value_now = F.col("present.attribute_value")
    return latest.select(
        *OBSERVATION_KEY,
        F.isnotnull("past").alias("known_then"),
        value_then.alias("value_then"),
        value_now.alias("value_now"),
        (F.isnull("past") | is_distinct_from(value_then, value_now)).alias("revised"),
    )
