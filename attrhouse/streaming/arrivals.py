"""Hourly arrival counts for monitoring a stream of observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrhouse.functions.dates import month_label, utc_date, utc_hour
from attrhouse.model import TableSpec
from attrhouse.session import run_concurrently
from attrhouse.sources.warehouse import Warehouse
from attrhouse.streaming.runner import start_job

_BY_ARRIVAL_MONTH = {"month": lambda: month_label(utc_date("hour_start"))}

ARRIVAL_COUNTS = TableSpec(
    "arrival_counts",
    "hour_start TIMESTAMP NOT NULL, source_id BIGINT, observations BIGINT, incomplete BIGINT, "
    "late BIGINT",
    key=("hour_start", "source_id"),
    partitioning=_BY_ARRIVAL_MONTH,
)
_COUNTED_OBSERVATIONS = TableSpec(
    "counted_observations",
    "observation_id BIGINT NOT NULL, hour_start TIMESTAMP NOT NULL, source_id BIGINT, "
    "is_incomplete BOOLEAN, is_late BOOLEAN",
    key=("observation_id",),
    partitioning=_BY_ARRIVAL_MONTH,
)


def maintain_arrival_counts(
    warehouse: Warehouse,
    observations_df: DataFrame,
    trigger_interval: str | None = None,
    grace_days: int = 2,
) -> StreamingQuery:
    """Maintain counts of total, incomplete and late observations per source and arrival hour.

    Observations are deduplicated into a state table. The hours that each micro-batch spans are
    recomputed from that table, so redeliveries are never double-counted.
    """
    state_table = warehouse.table(_COUNTED_OBSERVATIONS)
    counts_table = warehouse.table(ARRIVAL_COUNTS)
    delay_days = F.datediff(utc_date("received_dtime"), "observed_dt")
    is_incomplete = (
        F.isnull("id") | F.isnull("attribute_name") | F.isnull("observed_dt")
    )
    arrivals_df = observations_df.select(
        "observation_id",
        utc_hour("received_dtime").alias("hour_start"),
        "source_id",
        is_incomplete.alias("is_incomplete"),
        (delay_days > grace_days).alias("is_late"),
    )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        epoch_seconds = F.unix_seconds("hour_start")
        partitions, bounds = run_concurrently(
            warehouse.spark,
            lambda: state_table.partitions_of(batch_df),
            lambda: batch_df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first(),
        )
        if bounds[0] is None:
            return
        # Duplicates share an arrival time, so only these hours of the state table need checking.
        in_range = F.col("hour_start").between(
            *(F.timestamp_seconds(F.lit(bound)) for bound in bounds)
        )
        existing_df = state_table.read(partitions).where(in_range)
        new_df = batch_df.distinct().join(existing_df, "observation_id", "left_anti")
        recomputed_df = (
            existing_df.unionByName(new_df)
            .groupBy(*ARRIVAL_COUNTS.key)
            .agg(
                F.count("*").alias("observations"),
                F.count_if("is_incomplete").alias("incomplete"),
                F.count_if("is_late").alias("late"),
            )
        )
        updated_df = (
            counts_table.read(partitions).where(~in_range).unionByName(recomputed_df)
        )
        run_concurrently(
            warehouse.spark,
            lambda: counts_table.overwrite(updated_df, partitions),
            lambda: state_table.append(new_df),
        )

    return start_job(
        warehouse, ARRIVAL_COUNTS.name, arrivals_df, load_batch, trigger_interval
    )
