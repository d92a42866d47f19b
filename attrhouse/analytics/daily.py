"""Reports on deduplicated daily feed versions, computed without exploding intervals into days."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions.columns import is_distinct_from
from attrhouse.functions.dates import date_literal
from attrhouse.functions.values import AMOUNT_SUM_TYPE
from attrhouse.operators.frames import union_all
from attrhouse.operators.intervals import (
    END_COL,
    START_COL,
    merge_intervals,
    get_effective_intervals,
)


def compute_daily_overdue_totals(
    versions: DataFrame, debt_col: str, year: int
) -> DataFrame:
    """Return the client count, overdue client count and overdue amount for each day of a year.

    A client is counted while it has an effective version, and is overdue if its debt is positive.
    Each interval emits a positive delta on its first day and a negative one the day after its last,
    so the running sum only processes one row per day.
    """
    intervals = _get_intervals_in_year(versions, debt_col, year)
    deltas = intervals.selectExpr(
        "greatest(amount, 0) AS debt",
        "stack(2, first_dt, 1, date_add(last_dt, 1), -1) AS (day, sign)",
    ).selectExpr(
        "day AS as_of_dt",
        "sign AS clients",
        "IF(debt > 0, sign, 0) AS overdue_clients",
        "IF(sign > 0, debt, -debt) AS overdue_amt",
    )
    all_days = F.sequence(*map(date_literal, _get_year_bounds(year)))
    calendar = versions.sparkSession.range(1).select(
        F.explode(all_days).alias("as_of_dt")
    )
    metric_types = {
        "clients": "bigint",
        "overdue_clients": "bigint",
        "overdue_amt": AMOUNT_SUM_TYPE,
    }
    daily_deltas = (
        union_all(
            [deltas.where(F.year("as_of_dt") == year), calendar], fill_missing=True
        )
        .groupBy("as_of_dt")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_types))
    )
    ytd_window = Window.partitionBy(F.year("as_of_dt")).orderBy("as_of_dt")
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(ytd_window).cast(dtype)
            for name, dtype in metric_types.items()
        }
    )


def overdue_spells(versions: DataFrame, debt_col: str) -> DataFrame:
    """Return each client's contiguous periods of positive debt, with version count and peak debt."""
    overdue = versions.where(F.col(debt_col) > 0)
    periods = merge_intervals(overdue, ["id"], F.max(debt_col).alias("peak_amt"))
    return periods.withColumnsRenamed({START_COL: "spell_from", END_COL: "spell_to"})


def compute_time_weighted_monthly_stats(
    versions: DataFrame, amount_col: str, year: int
) -> DataFrame:
    """Return an amount's non-null day count, time-weighted mean and max per client and month."""
    month_starts = "sequence(trunc(first_dt, 'month'), last_dt, INTERVAL 1 MONTH)"
    monthly_intervals = (
        _get_intervals_in_year(versions, amount_col, year)
        .where("amount IS NOT NULL")
        .withColumn("month", F.explode(F.expr(month_starts)))
        .withColumn("month_end", F.last_day("month"))
    )
    days = (
        F.datediff(F.least("last_dt", "month_end"), F.greatest("first_dt", "month")) + 1
    )
    monthly_stats = monthly_intervals.groupBy(
        "id", F.col("month_end").alias("report_dt")
    ).agg(
        F.sum(days).cast("int").alias("covered_days"),
        (F.sum(F.col("amount") * days).cast("double") / F.sum(days)).alias("mean_amt"),
        F.max("amount").alias("max_amt"),
    )
    return monthly_stats.withColumn("report_dt", F.col("report_dt").cast("string"))


def count_state_transitions(versions: DataFrame, state_col: str) -> DataFrame:
    """Count transitions and distinct clients per month for each pair of ``state_col`` values."""
    window = Window.partitionBy("id").orderBy(START_COL)
    lagged = versions.select(
        "id",
        F.substring(START_COL, 1, 7).alias("change_month"),
        F.lag(state_col).over(window).alias("from_state"),
        F.col(state_col).alias("to_state"),
        F.lag(START_COL).over(window).alias("previous_start"),
    )
    transitions = lagged.where(
        F.isnotnull("previous_start") & is_distinct_from("from_state", "to_state")
    )
    return transitions.groupBy("change_month", "from_state", "to_state").agg(
        F.count("*").alias("moves"), F.count_distinct("id").alias("clients")
    )


def _get_year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def _get_intervals_in_year(
    versions: DataFrame, amount_col: str, year: int
) -> DataFrame:
    """Return a year's effective intervals as ``id``, ``first_dt``, ``last_dt`` and ``amount``."""
    amounts = versions.select(
        "id", START_COL, END_COL, F.col(amount_col).alias("amount")
    )
    intervals = get_effective_intervals(amounts, ["id"], *_get_year_bounds(year))
    return intervals.select("id", "first_dt", "last_dt", "version.amount")
