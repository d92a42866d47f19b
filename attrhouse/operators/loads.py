"""Build load log entries and derive load status and metrics from the loaders' attempt records.

A load is identified by its ``loading_id`` and may have multiple attempts. Rows with the same
``attempt_id`` are duplicates and are counted once.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName
from attrhouse.functions.dates import (
    DateLike,
    date_literal,
    month_label,
    parse_date,
    timestamp_literal,
    utc_date,
)
from attrhouse.model import LOAD_LOG
from attrhouse.operators.feeds import get_valid_rows
from attrhouse.operators.frames import conform_to_schema, get_max_id, union_all
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.operators.skew import HotKeys, salted_join
from attrhouse.sources.registry import DAILY, MONTHLY, Feed, Source

SUCCESS = "success"
FAILED = "failed"

_ATTEMPT_ORDER = ["load_start_dtime", "attempt_id"]


def build_log_entries(
    slice_counts: DataFrame,
    sources: Sequence[Source],
    run_time: dt.datetime,
    after: int = 0,
) -> DataFrame:
    """Build one success entry per ``count_rows_per_slice`` row, numbered by source and slice."""
    target_cases = [
        F.when(F.col("source_id") == source.source_id, source.target.name)
        for source in sources
    ]
    order_by = ["source_id", F.asc_nulls_last("slice_value")]
    entries = add_row_numbers(
        slice_counts, order_by, "load_id", after=after
    ).withColumns(
        {
            "source_report_dt": F.col("slice_value"),
            "target_table": F.coalesce(*target_cases),
            "rows_loaded": F.col("row_count"),
            **_build_success_columns(run_time),
        }
    )
    return conform_to_schema(entries, LOAD_LOG.schema)


def build_outcome_entries(
    load_log: DataFrame, attempts: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build log entries for finished attempts whose ``attempt_id`` is not yet in the load log."""
    finished = attempts.where(F.col("load_status").isin(SUCCESS, FAILED))
    logged_ids = load_log.where("attempt_id IS NOT NULL").select("attempt_id")
    unlogged = finished.distinct().join(logged_ids, "attempt_id", "left_anti")
    entries = add_row_numbers(
        unlogged, _ATTEMPT_ORDER, "load_id", after=get_max_id(load_log, "load_id")
    )
    target_tables = registry.select("source_id", "target_table")
    return salted_join(
        entries, target_tables, ["source_id"], hot=HotKeys(finished, ["source_id"])
    )


def get_load_states(attempts: DataFrame) -> DataFrame:
    """Return each load's number of ``attempts``, ``last_status`` and whether it ever succeeded."""
    distinct_attempts = attempts.select(
        "loading_id", "load_status", *_ATTEMPT_ORDER
    ).distinct()
    return distinct_attempts.groupBy("loading_id").agg(
        F.count("*").alias("attempts"),
        _latest_attempt_value("load_status").alias("last_status"),
        (F.count_if(F.col("load_status") == SUCCESS) > 0).alias("is_done"),
    )


def count_rows_per_load(feeds: Sequence[Feed]) -> DataFrame:
    """Return the row count (``feed_rows``) per ``source_id`` and non-null ``loading_id``."""
    load_keys = union_all(
        feed.rows.select(feed.source.tag(), "loading_id") for feed in feeds
    )
    by_load = load_keys.where("loading_id IS NOT NULL").groupBy(
        "source_id", "loading_id"
    )
    return by_load.agg(F.count("*").alias("feed_rows"))


def find_pending_loads(feeds: Sequence[Feed], attempts: DataFrame) -> DataFrame:
    """Return loads with feed rows but no successful attempt, including loads never attempted."""
    return (
        count_rows_per_load(feeds)
        .join(get_load_states(attempts), "loading_id", "left")
        .where("is_done IS NOT TRUE")
        .selectExpr(
            "source_id",
            "loading_id",
            "feed_rows AS pending_rows",
            "coalesce(attempts, 0) AS attempts",
            "last_status",
        )
    )


def build_resumed_attempts(
    pending_loads: DataFrame, attempts: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Build a successful attempt record for each pending load to mark it as complete."""
    max_attempt_id = get_max_id(attempts, "attempt_id")
    new_attempts = add_row_numbers(
        pending_loads, ["source_id", "loading_id"], "attempt_id", after=max_attempt_id
    )
    return new_attempts.withColumns(
        {
            "source_report_dt": F.lit(None),
            "rows_loaded": F.col("pending_rows"),
            **_build_success_columns(run_time),
        }
    )


def find_rollback_records(feed: Feed, attempts: DataFrame) -> DataFrame:
    """Find monthly feed records whose latest version came from a load whose last attempt failed.

    The rollback ``outcome`` is ``restored`` if a non-failed load has an earlier version
    (``restored_seq``) to fall back to, and ``deleted`` otherwise.
    """
    failed_loads = get_load_states(attempts).where(F.col("last_status") == FAILED)
    valid_rows = get_valid_rows(feed).select(
        "id", "report_dt", "arrival_seq", "loading_id"
    )
    rows_with_status = salted_join(
        valid_rows, failed_loads.select("loading_id", "last_status"), ["loading_id"]
    )
    non_failed_seq = F.when(F.isnull("last_status"), F.col("arrival_seq"))
    outcome = F.when(F.isnull("restored_seq"), "deleted").otherwise("restored")
    return (
        rows_with_status.groupBy("id", "report_dt")
        .agg(
            F.max("arrival_seq").alias("withdrawn_seq"),
            F.max(non_failed_seq).alias("restored_seq"),
        )
        .where("withdrawn_seq IS DISTINCT FROM restored_seq")
        .select(feed.source.tag(), "*", outcome.alias("outcome"))
    )


def reconcile_counts(feeds: Sequence[Feed], attempts: DataFrame) -> DataFrame:
    """Compare each load's feed row count with the count reported by its latest successful attempt.

    ``status`` is ``unlogged`` (no successful attempt), ``no_rows``, ``match`` or ``mismatch``.
    """
    source_filter = F.col("source_id").isin([feed.source.source_id for feed in feeds])
    reported_counts = (
        attempts.where(source_filter & (F.col("load_status") == SUCCESS))
        .groupBy("source_id", "loading_id")
        .agg(
            _latest_attempt_value("rows_loaded").alias("reported_rows"),
            F.lit(True).alias("logged"),
        )
    )
    status = (
        F.when(F.isnull("logged"), "unlogged")
        .when(F.isnull("feed_rows"), "no_rows")
        .when(F.col("feed_rows") == F.col("reported_rows"), "match")
        .otherwise("mismatch")
    )
    joined = count_rows_per_load(feeds).join(
        reported_counts, ["source_id", "loading_id"], "full"
    )
    return joined.withColumn("status", status).fillna({"feed_rows": 0}).drop("logged")


def compute_monthly_load_metrics(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, loads, outcomes, rows loaded and duration by source and start month."""
    status = F.col("load_status")
    duration_micros = F.unix_micros("load_end_dtime") - F.unix_micros(
        "load_start_dtime"
    )
    distinct_attempts = attempts.select(
        "attempt_id",
        "loading_id",
        "source_id",
        "load_status",
        "rows_loaded",
        month_label(utc_date("load_start_dtime")).alias("load_month"),
        F.when(duration_micros >= 0, duration_micros / 1e6).alias("seconds"),
    ).distinct()
    rows_loaded = F.sum(F.when(status == SUCCESS, F.col("rows_loaded")))
    return distinct_attempts.groupBy("source_id", "load_month").agg(
        F.count("*").alias("attempts"),
        F.count_distinct("loading_id").alias("loads"),
        F.count_if(status == SUCCESS).alias("successes"),
        F.count_if(status == FAILED).alias("failures"),
        F.coalesce(rows_loaded, F.lit(0)).alias("rows_loaded"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return each load's attempt count and the ID, status and timestamps of its latest attempt."""
    attempt_columns = [
        "attempt_id",
        "load_status",
        "load_start_dtime",
        "load_end_dtime",
    ]
    by_load = (
        attempts.select("loading_id", *attempt_columns).distinct().groupBy("loading_id")
    )
    latest = _latest_attempt_value(F.struct(*attempt_columns)).alias("latest")
    summary = by_load.agg(F.count("*").alias("attempts"), latest)
    return summary.select("loading_id", "attempts", "latest.*")


def missing_slices(
    registry: DataFrame, attempts: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Return each source's contiguous ranges of slices expected in the period but never loaded.

    Daily sources are expected to deliver a slice for every day, and monthly sources for every
    month end. The ranges are derived from the gaps between successfully loaded slices, which
    avoids generating a full calendar for each source.
    """
    start_date = date_literal(first_day)
    end_exclusive = F.date_add(date_literal(last_day), 1)
    is_daily = F.col("update_frequency") == DAILY

    def date_to_offset(report_date: Column) -> Column:
        months = F.months_between(
            F.trunc(report_date, "month"), F.trunc(start_date, "month")
        ).cast("int")
        return (
            F.when(is_daily, F.datediff(report_date, start_date))
            .otherwise(months)
            .alias("place")
        )

    def offset_to_date(offset: Column) -> Column:
        month_end = F.last_day(F.add_months(start_date, offset))
        return F.when(is_daily, F.date_add(start_date, offset)).otherwise(month_end)

    source_columns = ["source_id", "source_name", "update_frequency"]
    report_date = F.col("day")
    sources = registry.where(F.col("update_frequency").isin(DAILY, MONTHLY)).select(
        *source_columns
    )
    attempted_slices = (
        attempts.withColumn("day", parse_date("source_report_dt"))
        .where((report_date >= start_date) & (report_date < end_exclusive))
        .groupBy("source_id", "day")
        .agg(
            F.count_distinct("attempt_id").alias("tries"),
            (F.count_if(F.col("load_status") == SUCCESS) > 0).alias("loaded"),
        )
        .join(sources, "source_id")
        .where(is_daily | (report_date == F.last_day(report_date)))
        .select(*source_columns, date_to_offset(report_date), "tries", "loaded")
    )
    # Add a sentinel slice just after the period, marked as loaded, to close the trailing gap.
    slices = attempted_slices.union(
        sources.select(
            *source_columns, date_to_offset(end_exclusive), F.lit(0), F.lit(True)
        )
    )
    preceding_window = Window.partitionBy("source_id").orderBy("place")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(
        F.max(F.when(F.col("loaded"), F.col("place") + 1)).over(preceding_window),
        F.lit(0),
    )
    gaps = (
        slices.withColumn("start", gap_start)
        .groupBy(*source_columns, "start")
        .agg(
            F.max("place").alias("end"), F.expr("sum(if(loaded, 0, tries)) AS attempts")
        )
    )
    return gaps.where("start < end").select(
        *source_columns,
        offset_to_date(F.col("start")).alias("first_missing"),
        offset_to_date(F.col("end") - 1).alias("last_missing"),
        (F.col("end") - F.col("start")).cast("bigint").alias("missing_slices"),
        "attempts",
    )


def _latest_attempt_value(column: ColumnOrName) -> Column:
    return F.max_by(column, F.struct(*_ATTEMPT_ORDER))


def _build_success_columns(run_time: dt.datetime) -> dict[str, Column]:
    run_timestamp = timestamp_literal(run_time)
    return {
        "load_start_dtime": run_timestamp,
        "load_end_dtime": run_timestamp,
        "load_status": F.lit(SUCCESS),
        "error_message": F.lit(None),
    }
