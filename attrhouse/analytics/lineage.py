"""Data lineage for stored facts."""

from pyspark.sql import DataFrame

from attrhouse.model import MONTHLY_FACTS
from attrhouse.operators.catalog import build_attribute_catalog
from attrhouse.operators.loads import get_latest_attempts
from attrhouse.operators.skew import HotKeys, prune_lookup, salted_join
from attrhouse.session import materialize, run_concurrently


def build_fact_lineage(
    facts: DataFrame,
    client_keys: DataFrame,
    registry: DataFrame,
    load_attempts: DataFrame,
) -> DataFrame:
    """Enrich monthly facts with the raw client id, source and attribute names, and load metadata.

    Null or unmatched foreign keys yield null lookup columns. No fact is dropped or duplicated.
    """
    catalog, loads = run_concurrently(
        facts.sparkSession,
        lambda: build_attribute_catalog(registry),
        lambda: materialize(get_latest_attempts(load_attempts)),
    )
    dimensions = [
        registry.select("source_id", "source_name"),
        catalog.select("attribute_id", "attribute_name"),
        loads.withColumnRenamed("loading_id", "row_loading_id"),
    ]
    # Facts reference few sources, attributes and loads, so usually only the key map needs a shuffle.
    lookups = [
        client_keys.select("client_id", "raw_client_id"),
        *(prune_lookup(lookup, facts, lookup.columns[:1]) for lookup in dimensions),
    ]
    output_cols = [*MONTHLY_FACTS.key, "attribute_value", "source_id", "row_loading_id"]
    enriched = facts.select(*output_cols)
    for lookup in lookups:
        join_key = lookup.columns[:1]
        enriched = salted_join(enriched, lookup, join_key, hot=HotKeys(facts, join_key))
        output_cols += lookup.columns[1:]
    return enriched.select(*output_cols).fillna({"attempts": 0})
