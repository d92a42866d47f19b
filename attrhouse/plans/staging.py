"""Staging jobs that validate and sample feeds before a load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.operators.feeds import get_valid_rows, sample_clients
from attrhouse.operators.frames import union_all
from attrhouse.plans.facts import quarantine_rejected_rows
from attrhouse.session import run_concurrently
from attrhouse.sources.registry import Feed
from attrhouse.sources.warehouse import Warehouse


def validate_feeds(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Write each feed's valid rows to ``accepted/<source>`` and quarantine the rest.

    Returns the source, arrival sequence, id and rejection reason of every rejected row.
    """

    def write_valid_rows(feed: Feed) -> None:
        warehouse.table(f"accepted/{feed.source.name}").overwrite(get_valid_rows(feed))

    run_concurrently(
        warehouse.spark,
        *(partial(write_valid_rows, feed) for feed in feeds),
        lambda: quarantine_rejected_rows(warehouse, feeds),
    )
    return union_all(
        warehouse.quarantine(feed.source.name)
        .read()
        .select(
            feed.source.tag(),
            "arrival_seq",
            "id",
            F.col("reject_reason").alias("reason"),
        )
        for feed in feeds
    )


def sample_feeds(
    warehouse: Warehouse, feeds: Sequence[Feed], fraction: float
) -> list[Feed]:
    """Write all rows for a deterministic sample of clients to ``sample/<source>``.

    Returns the stored samples, ready for a trial build.
    """

    def write_sample(feed: Feed) -> Feed:
        table = warehouse.table(f"sample/{feed.source.name}")
        return Feed(
            feed.source, table.overwrite(sample_clients(feed, fraction).rows).read()
        )

    return run_concurrently(
        warehouse.spark, *(partial(write_sample, feed) for feed in feeds)
    )
