"""Streaming assignment of client surrogate keys from any stream with raw ids."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from attrhouse.model import CLIENT_KEYS
from attrhouse.operators.keys import get_distinct_clients
from attrhouse.plans.dimensions import extend_client_keys
from attrhouse.sources.warehouse import Warehouse
from attrhouse.streaming.runner import start_job


def maintain_client_keys(
    warehouse: Warehouse, stream_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Assign the next available surrogate key to each new ``id`` in a stream."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        extend_client_keys(warehouse, get_distinct_clients([batch_df]))

    return start_job(
        warehouse, CLIENT_KEYS.name, stream_df, process_batch, trigger_interval
    )
