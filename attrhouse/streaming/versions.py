"""Streaming maintenance of SCD Type 2 history from observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrhouse.functions.dates import as_date, month_label
from attrhouse.model import TableSpec
from attrhouse.operators.intervals import END_COL, START_COL
from attrhouse.operators.observations import OBSERVATION_KEY
from attrhouse.operators.scd2 import (
    OBSERVED_DATE_COL,
    VALUE,
    get_daily_values,
    rebuild_since,
)
from attrhouse.plans.rewrites import replace_rows
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.tables import Partitions, StoredTable
from attrhouse.sources.warehouse import Warehouse
from attrhouse.streaming.runner import start_job

_OBSERVED_VALUE_SCHEMA = """id STRING NOT NULL, source_id BIGINT NOT NULL,
    attribute_name STRING NOT NULL, attribute_value STRING"""

LIVE_VERSIONS = TableSpec(
    "live_value_history",
    f"{_OBSERVED_VALUE_SCHEMA}, row_actual_from STRING NOT NULL, row_actual_to STRING NOT NULL",
    key=(*OBSERVATION_KEY, START_COL),
    partitioning={"month": lambda: month_label(END_COL)},
)
OBSERVED_DAYS = TableSpec(
    "observed_days",
    f"{_OBSERVED_VALUE_SCHEMA}, observed_dt DATE NOT NULL, observation_id BIGINT NOT NULL",
    partitioning={"month": lambda: month_label(OBSERVED_DATE_COL)},
)


def maintain_versions(
    warehouse: Warehouse, observations: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the SCD2 history of observed values, correcting it for late-arriving observations.

    A late observation can split, merge or shift versions in ways that cannot be derived from the
    history alone, so observations are stored too. Each key in a micro-batch is rebuilt from its
    earliest date in that batch. Only files containing a changed version are rewritten.
    """
    history = warehouse.table(LIVE_VERSIONS)
    observed_days = warehouse.table(OBSERVED_DAYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_dates = materialize(
            batch_df.groupBy(*OBSERVATION_KEY).agg(
                F.min(OBSERVED_DATE_COL).alias("since")
            )
        )
        previous_day = F.date_sub("since", 1)
        (start_month,) = start_dates.agg(F.min(month_label(previous_day))).first()
        if start_month is None:
            return
        stored_observations = observed_days.read(
            _get_partitions_since(observed_days, start_month)
        ).join(start_dates, OBSERVATION_KEY)
        combined_df = (
            stored_observations.where(F.col(OBSERVED_DATE_COL) >= F.col("since"))
            .drop("since")
            .unionByName(batch_df)
        )
        stored_versions = history.read(
            _get_partitions_since(history, start_month), located=True
        ).join(start_dates, OBSERVATION_KEY)
        affected_df = stored_versions.where(as_date(END_COL) >= previous_day)
        rebuilt_df = rebuild_since(
            affected_df, get_daily_values(combined_df, OBSERVATION_KEY), OBSERVATION_KEY
        )
        run_concurrently(
            warehouse.spark,
            lambda: replace_rows(history, affected_df.drop("since"), rebuilt_df),
            lambda: observed_days.append(
                get_daily_values(batch_df, OBSERVATION_KEY), batch=str(batch_id)
            ),
        )

    valid_df = observations.dropna(subset=[*OBSERVATION_KEY, OBSERVED_DATE_COL])
    stream_df = valid_df.select(
        *OBSERVATION_KEY, VALUE, OBSERVED_DATE_COL, "observation_id"
    )
    return start_job(
        warehouse, LIVE_VERSIONS.name, stream_df, process_batch, trigger_interval
    )


def _get_partitions_since(table: StoredTable, start_month: str) -> Partitions:
    return {"month": [month for month in table.labels("month") if month >= start_month]}
