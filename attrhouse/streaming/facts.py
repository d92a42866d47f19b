"""Streaming upserts of feed rows into fact tables.

The tables store raw client ids so that loads do not wait for surrogate keys. They also store each
fact's ``arrival_seq`` so that a late-arriving row cannot overwrite a newer one.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrhouse.model import DAILY_FACTS, MONTHLY_FACTS, TableSpec
from attrhouse.operators.frames import union_all
from attrhouse.plans.facts import merge_facts, quarantine_rejected_rows
from attrhouse.session import run_concurrently
from attrhouse.sources.registry import DAILY, MONTHLY, Feed, SourceError
from attrhouse.sources.warehouse import Warehouse
from attrhouse.streaming.runner import start_job

# Namespaces the streaming tables and quarantines so that batch loads can run concurrently.
LIVE_PREFIX = "live_"


def _to_live_spec(spec: TableSpec) -> TableSpec:
    schema = (
        spec.schema.replace("client_id BIGINT", "id STRING")
        + ", arrival_seq BIGINT NOT NULL"
    )
    return replace(
        spec, name=LIVE_PREFIX + spec.name, schema=schema, key=("id", *spec.key[1:])
    )


LIVE_FACTS = {MONTHLY: _to_live_spec(MONTHLY_FACTS), DAILY: _to_live_spec(DAILY_FACTS)}


def maintain_facts(
    warehouse: Warehouse, streams: Sequence[Feed], trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert streaming feeds of one cadence into their live fact table and quarantine rejects."""
    sources = [stream.source for stream in streams]
    if len({source.cadence for source in sources}) != 1:
        raise SourceError(
            "One job keeps one fact table, so its feeds must share a cadence"
        )
    table = warehouse.table(LIVE_FACTS[sources[0].cadence])

    # Union the feeds into one stream, one struct column per feed, so the table has a single writer.
    struct_cols = [f"source_{source.source_id}" for source in sources]
    nested_dfs = (
        stream.rows.select(F.struct("*").alias(column))
        for stream, column in zip(streams, struct_cols)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds = [
            Feed(source, batch_df.where(F.isnotnull(column)).select(f"{column}.*"))
            for source, column in zip(sources, struct_cols)
        ]
        run_concurrently(
            warehouse.spark,
            lambda: merge_facts(table, feeds, keys=None, tie_break=["arrival_seq"]),
            lambda: quarantine_rejected_rows(
                warehouse, feeds, str(batch_id), LIVE_PREFIX
            ),
        )

    stream_df = union_all(nested_dfs, fill_missing=True)
    return start_job(
        warehouse, table.spec.name, stream_df, process_batch, trigger_interval
    )
