"""Jobs that use load attempt records to log outcomes and resume pending loads."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.dates import utc_now
from attrhouse.model import LOAD_ATTEMPTS, LOAD_LOG
from attrhouse.operators import loads
from attrhouse.operators.frames import conform_to_schema
from attrhouse.operators.skew import salted_join
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.registry import Feed, Source
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse

# The load log extended with attempt_id, which is null for entries written by builds.
_LOG_WITH_ATTEMPTS = replace(LOAD_LOG, schema=f"{LOAD_LOG.schema}, attempt_id BIGINT")

# Property of the attempts table that counts completed resume runs.
_FINISHED_RESUMES = "finished_resumes"


def log_outcomes(
    warehouse: Warehouse, attempts: DataFrame, registry: DataFrame
) -> DataFrame:
    """Log each finished attempt once, with its actual timestamps, status, row count and error.

    Returns the appended entries.
    """
    log_table = warehouse.table(_LOG_WITH_ATTEMPTS)
    entries = loads.build_outcome_entries(log_table.read(), attempts, registry)
    log_table.append(entries)
    return conform_to_schema(entries, LOAD_LOG.schema)


def get_resumed_rows_table(warehouse: Warehouse, source: Source) -> StoredTable:
    """Return the target table for a source's resumed loads."""
    return warehouse.table(f"resumed/{source.name}")


def resume_pending_loads(
    warehouse: Warehouse, feeds: Sequence[Feed], run_time: dt.datetime | None = None
) -> DataFrame:
    """Write the rows of loads with no successful attempt in the warehouse's attempts table.

    Rows without a ``loading_id`` belong to no load and are quarantined. Loads are marked complete
    in the final step; if the job is interrupted before then, the next run replaces its output.

    Returns the loads that were pending.
    """
    attempts_table = warehouse.table(LOAD_ATTEMPTS)
    run_number = attempts_table.properties().get(_FINISHED_RESUMES, 0) + 1
    pending = materialize(loads.find_pending_loads(feeds, attempts_table.read()))

    def append_pending_rows(feed: Feed) -> None:
        pending_ids = pending.where(F.col("source_id") == feed.source.source_id).select(
            "loading_id"
        )
        rows = salted_join(feed.rows, pending_ids, ["loading_id"], "left_semi").select(
            *feed.rows.columns
        )
        get_resumed_rows_table(warehouse, feed.source).append(
            rows, batch=f"resume-{run_number}"
        )

    def quarantine_unassigned_rows(feed: Feed) -> None:
        unassigned_rows = feed.rows.where("loading_id IS NULL")
        warehouse.set_aside(f"{feed.source.name}_without_load", unassigned_rows)

    resumed_attempts, *_ = run_concurrently(
        warehouse.spark,
        lambda: loads.build_resumed_attempts(
            pending, attempts_table.read(), run_time or utc_now()
        ),
        *(
            partial(step, feed)
            for step in (append_pending_rows, quarantine_unassigned_rows)
            for feed in feeds
        ),
    )
    attempts_table.append(resumed_attempts, properties={_FINISHED_RESUMES: run_number})
    return pending
