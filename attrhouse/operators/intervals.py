"""Query, validate, repair and merge versioned rows with validity intervals.

A version table stores ``row_actual_from`` and ``row_actual_to`` as strings. Both bounds are
inclusive, and a null end means open-ended. Each key has at most one version per start date, so
window partitions are bounded by the number of days. Intervals are stored as received from the
source: they may overlap, leave gaps or be reversed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from attrhouse.functions.columns import is_distinct_from, quoted
from attrhouse.functions.dates import (
    OPEN_END_DATE,
    DateLike,
    as_date,
    date_literal,
    end_date_from_next_start,
    to_iso_date,
    coalesce_open_end,
)
from attrhouse.operators.asof import CHANGE_DATE_COLUMN
from attrhouse.operators.sizing import repartition_by_input_size

START_COL = "row_actual_from"
END_COL = "row_actual_to"


def filter_valid_on(versions_df: DataFrame, as_of_date: DateLike) -> DataFrame:
    """Return the versions valid on a date, replacing null ends with the open-end sentinel."""
    iso_date = to_iso_date(as_of_date)
    contains_date = (F.col(START_COL) <= iso_date) & (
        F.isnull(END_COL) | (F.col(END_COL) >= iso_date)
    )
    return versions_df.where(contains_date).withColumn(
        END_COL, coalesce_open_end(END_COL)
    )


def reversed_versions(versions_df: DataFrame) -> DataFrame:
    """Return the versions that end before they start."""
    return versions_df.where(F.col(END_COL) < F.col(START_COL))


def find_interval_issues(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the versions that are ``reversed``, ``overlap`` earlier ones or follow a ``gap``.

    ``previous_end`` is the latest end date among the key's earlier, non-reversed versions.
    """
    start = F.col(START_COL)
    end = F.col(END_COL)
    previous_end = F.col("previous_end")
    has_valid_bounds = start <= end
    covered_until = F.max(F.when(has_valid_bounds, end)).over(
        _preceding_rows_window(keys)
    )
    problem = (
        F.when(~has_valid_bounds, "reversed")
        .when(start <= previous_end, "overlap")
        .when(F.datediff(start, previous_end) > 1, "gap")
    )
    coverage_df = _cast_bounds_to_date(versions_df).withColumn(
        "previous_end", F.when(has_valid_bounds, covered_until)
    )
    issues_df = coverage_df.select(
        *keys, START_COL, END_COL, problem.alias("problem"), previous_end.cast("string")
    )
    return cast_bounds_to_string(issues_df.where("problem IS NOT NULL"))


def trim_overlaps(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Truncate versions that overlap the next, flagging them ``shortened``; drop reversed ones."""
    max_end = F.col("_limit")
    return cast_bounds_to_string(
        _drop_reversed_intervals(versions_df)
        .withColumn(
            "_limit",
            end_date_from_next_start(F.lead(START_COL).over(_window_by_start(keys))),
        )
        .withColumns(
            {"shortened": max_end < F.col(END_COL), END_COL: F.least(END_COL, max_end)}
        )
        .drop("_limit")
    )


def merge_adjacent_equal_versions(
    versions_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge adjacent versions that have the same value, counting them in the ``versions`` column."""
    window = _window_by_start(keys)
    adjacent_start = F.date_add(F.lag(END_COL).over(window), 1)
    is_island_start = is_distinct_from(START_COL, adjacent_start) | is_distinct_from(
        value_col, F.lag(value_col).over(window)
    )
    return _merge_islands(
        _drop_reversed_intervals(versions_df), keys, is_island_start, [value_col]
    )


def merge_intervals(
    versions_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Merge overlapping or adjacent versions into contiguous intervals and aggregate each one."""
    covered_until = F.max(END_COL).over(_preceding_rows_window(keys))
    is_island_start = F.coalesce(F.datediff(START_COL, covered_until) > 1, F.lit(True))
    return _merge_islands(
        _drop_reversed_intervals(versions_df), keys, is_island_start, [], *agg_exprs
    )


def build_version_changes(
    versions_df: DataFrame, keys: Sequence[str], state_col: str
) -> DataFrame:
    """Build a change table of the effective version: the latest-starting one valid on each date.

    ``state_col`` holds a struct of the version's non-key columns, or null when no version is valid.
    A long version interrupted by a shorter one becomes effective again when the shorter one ends.
    """
    version = F.struct(
        *(quoted(column) for column in versions_df.columns if column not in keys)
    )
    with_next_df = repartition_by_input_size(
        _drop_reversed_intervals(versions_df), keys
    ).select(
        *keys,
        version.alias("version"),
        F.lead(START_COL).over(_window_by_start(keys)).alias("next_start"),
        F.lead(END_COL).over(_window_by_start(keys)).alias("next_end"),
    )

    # The state can change only on a version's start date or the day after its end date.
    start = F.col(f"version.{START_COL}")
    end = F.col(f"version.{END_COL}")
    next_start = F.col("next_start")
    change_date = F.col(CHANGE_DATE_COLUMN)
    day_after_end = F.date_add(end, 1)
    needs_end_event = (end < date_literal(OPEN_END_DATE)) & is_distinct_from(
        next_start, day_after_end
    )
    change_dates = F.when(needs_end_event, F.array(start, day_after_end)).otherwise(
        F.array(start)
    )
    events_df = with_next_df.withColumn(CHANGE_DATE_COLUMN, F.explode(change_dates))

    # Only a version that ends after its successor can resume. Collect just its bounds.
    running_window = Window.partitionBy(*keys).orderBy(CHANGE_DATE_COLUMN)
    resumable_bounds = F.when(
        (change_date == start) & (F.col("next_end") < end), F.struct(start, end)
    )
    running_state_df = events_df.withColumns(
        {
            "latest": F.last(
                F.when(change_date == start, F.col("version")), ignorenulls=True
            ).over(running_window),
            "interrupted": F.collect_list(resumable_bounds).over(running_window),
            "next_day": F.lead(CHANGE_DATE_COLUMN).over(running_window),
        }
    )
    resumed = F.try_element_at(
        F.filter("interrupted", lambda bounds: bounds[END_COL] >= change_date),
        F.lit(-1),
    )
    latest = F.col("latest")
    effective_start = (
        F.when(latest[END_COL] >= change_date, latest[START_COL])
        .otherwise(resumed[START_COL])
        .alias("since")
    )
    changes_df = running_state_df.where(
        is_distinct_from(change_date, "next_day")
    ).select(*keys, CHANGE_DATE_COLUMN, "latest", effective_start)

    # A version is always effective on its start date, so that row supplies its values on resuming.
    effective_version = F.first("latest").over(
        Window.partitionBy(*keys, "since").orderBy(CHANGE_DATE_COLUMN)
    )
    return changes_df.select(
        *keys,
        CHANGE_DATE_COLUMN,
        F.when(F.isnotnull("since"), effective_version).alias(state_col),
    )


def get_effective_intervals(
    versions_df: DataFrame,
    keys: Sequence[str],
    start_date: DateLike,
    end_date: DateLike,
) -> DataFrame:
    """Return the non-overlapping intervals of a date range in which each ``version`` is effective.

    The interval bounds are the date columns ``first_dt`` and ``last_dt``.
    """
    next_change = F.lead(CHANGE_DATE_COLUMN).over(
        Window.partitionBy(*keys).orderBy(CHANGE_DATE_COLUMN)
    )
    intervals_df = build_version_changes(versions_df, keys, "version").select(
        *keys,
        "version",
        F.greatest(CHANGE_DATE_COLUMN, date_literal(start_date)).alias("first_dt"),
        F.least(end_date_from_next_start(next_change), date_literal(end_date)).alias(
            "last_dt"
        ),
    )
    return intervals_df.where("version IS NOT NULL AND first_dt <= last_dt")


def cast_bounds_to_string(versions_df: DataFrame) -> DataFrame:
    """Cast both interval bounds from dates to strings, their storage type."""
    return versions_df.withColumns(
        {name: F.col(name).cast("string") for name in (START_COL, END_COL)}
    )


def _cast_bounds_to_date(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumns(
        {START_COL: as_date(START_COL), END_COL: as_date(coalesce_open_end(END_COL))}
    )


def _drop_reversed_intervals(versions_df: DataFrame) -> DataFrame:
    return _cast_bounds_to_date(
        versions_df.where(F.col(START_COL) <= coalesce_open_end(END_COL))
    )


def _window_by_start(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(START_COL)


def _preceding_rows_window(keys: Sequence[str]) -> WindowSpec:
    return _window_by_start(keys).rowsBetween(Window.unboundedPreceding, -1)


def _merge_islands(
    versions_df: DataFrame,
    keys: Sequence[str],
    is_island_start: Column,
    group_cols: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate versions into one row per island, starting a new one at each ``is_island_start``."""
    island_start = F.max(F.when(F.col("_breaks"), F.col(START_COL))).over(
        _window_by_start(keys)
    )
    islands_df = versions_df.withColumn("_breaks", is_island_start).withColumn(
        START_COL, island_start
    )
    merged_df = islands_df.groupBy(*keys, *group_cols, START_COL).agg(
        F.max(END_COL).alias(END_COL), F.count("*").alias("versions"), *agg_exprs
    )
    return cast_bounds_to_string(merged_df)
