"""SCD Type 2 history of each source's attributes.

A row is valid from ``start_date`` to ``end_date``, both inclusive. Attributes are only
soft-deleted: retiring one closes its row the day before the effective date. ``is_current`` and
``is_deleted`` reflect the current state, so point-in-time queries use only the dates.

The history is updated from *requests*, which add or retire a single attribute, or from *listings*,
which are full snapshots of a source's attributes on a given date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrhouse.functions.attributes import name_fits
from attrhouse.functions.columns import is_distinct_from
from attrhouse.functions.dates import (
    OPEN_END_DATE,
    DateLike,
    date_literal,
    end_date_from_next_start,
    to_iso_date,
)
from attrhouse.operators.asof import CHANGE_DATE_COLUMN, as_of_join
from attrhouse.operators.catalog import ATTRIBUTE_KEY
from attrhouse.operators.frames import inline_table, keep_last, union_all
from attrhouse.operators.skew import HotKeys, salted_join, salted_sort
from attrhouse.session import materialize

ADD = "add"
RETIRE = "retire"

HISTORY_COLUMNS = [*ATTRIBUTE_KEY, "start_date", "end_date", "is_current", "is_deleted"]
REQUEST_SCHEMA = """change_id BIGINT, source_id BIGINT, attribute_name STRING, change_kind STRING,
    effective_dt DATE"""
_REQUEST_FIELDS = [*ATTRIBUTE_KEY, "change_kind", "effective_dt"]


def build_change_requests(
    spark: SparkSession,
    change_kind: str,
    source_id: int,
    names: Sequence[str],
    effective_date: DateLike,
) -> DataFrame:
    """Build requests to ``add`` or ``retire`` a source's attributes as of ``effective_date``."""
    rows = [
        (index, source_id, name, change_kind, to_iso_date(effective_date))
        for index, name in enumerate(names)
    ]
    return inline_table(spark, rows, REQUEST_SCHEMA)


def get_rejected_requests(requests_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their ``reject_reason``."""
    validated_df = requests_df.withColumn("reject_reason", _request_reject_reason())
    return validated_df.where("reject_reason IS NOT NULL")


def build_insert_rows(history_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Build one open row for each attribute that has an add request and no current row."""
    additions_df = (
        requests_df.where(
            F.isnull(_request_reject_reason()) & (F.col("change_kind") == ADD)
        )
        .groupBy(*ATTRIBUTE_KEY)
        .agg(F.min("effective_dt").alias("effective_dt"))
    )
    return _build_open_rows(history_df, additions_df, "effective_dt")


def retire(history_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the history with each current row closed by the first retire request after its start."""
    retirements_df = (
        requests_df.where(F.col("change_kind") == RETIRE)
        .select(*ATTRIBUTE_KEY, F.col("effective_dt").alias(CHANGE_DATE_COLUMN))
        .distinct()
        .withColumn("retired_dt", F.col(CHANGE_DATE_COLUMN))
    )
    day_after_start = F.date_add("start_date", 1)
    current_df = history_df.where("is_current <=> 1")
    hot_keys = HotKeys(current_df, ATTRIBUTE_KEY)
    matched_df = as_of_join(
        current_df,
        day_after_start,
        ATTRIBUTE_KEY,
        retirements_df,
        hot=hot_keys,
        forward=True,
    )
    return _close_rows(matched_df, F.col("retired_dt")).unionByName(
        history_df.where("NOT is_current <=> 1")
    )


def replay_requests(requests_df: DataFrame) -> DataFrame:
    """Rebuild the history by replaying all requests in effective date and ``change_id`` order.

    Adding a current attribute is a no-op, as is retiring one that is not current or was added on
    the same day.

    Each day's requests reduce to the last add and the first retire. If all adds precede the
    retires, the day toggles the state: a current attribute is retired, while a non-current one is
    added and cannot be retired that day. Any other day sets the state regardless of its previous
    value. The end-of-day state is therefore the last state set, inverted once per toggle since.
    """
    change_kind = F.col("change_kind")
    change_id = F.col("change_id")
    daily_df = (
        requests_df.where(F.isnull(_request_reject_reason()))
        .groupBy(*ATTRIBUTE_KEY, "effective_dt")
        .agg(
            F.max(F.when(change_kind == ADD, change_id)).alias("last_add"),
            F.min(F.when(change_kind == RETIRE, change_id)).alias("first_retire"),
        )
    )
    date_window = Window.partitionBy(*ATTRIBUTE_KEY).orderBy("effective_dt")
    is_toggle = F.expr("coalesce(last_add < first_retire, false)")
    toggle_count = F.col("flip_count")
    offset = F.when(~is_toggle, F.isnotnull("last_add").cast("int") - toggle_count)
    last_offset = F.coalesce(
        F.last(offset, ignorenulls=True).over(date_window), F.lit(0)
    )
    transitions_df = (
        daily_df.withColumn("flip_count", F.count_if(is_toggle).over(date_window))
        .withColumn("current_after", (last_offset + toggle_count) % 2 == 1)
        .withColumn(
            "current_before", F.lag("current_after", default=False).over(date_window)
        )
        .where("IF(current_before, first_retire IS NOT NULL, current_after)")
    )
    intervals_df = transitions_df.withColumn(
        "retired_dt", F.lead("effective_dt").over(date_window)
    )
    return _build_history_rows(
        intervals_df.where("current_after"), "effective_dt", F.col("retired_dt")
    )


def clean_listings(listings_df: DataFrame) -> DataFrame:
    """Drop listings with null fields and remove null, duplicate and overlong attribute names."""
    complete_df = listings_df.dropna(
        subset=["source_id", "listed_dt", "attribute_names"]
    )
    valid_names = F.array_distinct(F.filter("attribute_names", name_fits))
    return complete_df.withColumn("attribute_names", valid_names)


def sync_history(history_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Sync the history to each source's latest listing, adding new names and retiring missing ones.

    Sources without a listing are left unchanged.
    """
    order_by = ["listed_dt", "listing_id"]
    latest_df = materialize(
        keep_last(clean_listings(listings_df), ["source_id"], order_by)
    )
    listed_df = latest_df.select(
        "source_id", "listed_dt", F.explode("attribute_names").alias("attribute_name")
    )
    current_df = history_df.where("is_current <=> 1")
    dated_df = salted_join(
        current_df, latest_df.select("source_id", "listed_dt"), ["source_id"]
    )
    listed_flags_df = listed_df.select(*ATTRIBUTE_KEY, F.lit(True).alias("is_listed"))
    flagged_df = salted_join(
        dated_df, listed_flags_df, ATTRIBUTE_KEY, hot=HotKeys(current_df, ATTRIBUTE_KEY)
    )
    should_retire = F.expr(
        "is_listed IS NULL AND attribute_name IS NOT NULL AND start_date < listed_dt"
    )
    return union_all(
        [
            _close_rows(flagged_df, F.when(should_retire, F.col("listed_dt"))),
            history_df.where("NOT is_current <=> 1"),
            _build_open_rows(history_df, listed_df, "listed_dt"),
        ]
    )


def build_history_from_listings(listings_df: DataFrame) -> DataFrame:
    """Build the full history, with one row per run of consecutive listings of an attribute."""
    valid_df = clean_listings(listings_df)
    listing_key = ["source_id", "listed_dt"]
    # Window over the dates only, so the potentially large name arrays stay partitioned by date.
    next_listing_date = F.lead("listed_dt").over(
        Window.partitionBy("source_id").orderBy("listed_dt")
    )
    listing_dates_df = (
        valid_df.select(*listing_key)
        .distinct()
        .withColumn("next_dt", next_listing_date)
    )
    exploded_df = (
        keep_last(valid_df, listing_key, ["listing_id"])
        .join(listing_dates_df, listing_key)
        .select(
            *listing_key,
            "next_dt",
            F.explode("attribute_names").alias("attribute_name"),
        )
    )
    date_window = Window.partitionBy(*ATTRIBUTE_KEY).orderBy("listed_dt")
    islands_df = (
        exploded_df.withColumn(
            "returns", is_distinct_from(F.lag("next_dt").over(date_window), "listed_dt")
        )
        .withColumn(
            "first_dt",
            F.max(F.when(F.col("returns"), F.col("listed_dt"))).over(date_window),
        )
        .groupBy(*ATTRIBUTE_KEY, "first_dt")
        .agg(F.max_by("next_dt", "listed_dt").alias("retired_dt"))
    )
    return _build_history_rows(islands_df, "first_dt", F.col("retired_dt"))


def get_history_as_of(
    history_df: DataFrame, as_of_date: DateLike, source_id: int | None = None
) -> DataFrame:
    """Return the rows active on a date, optionally for one source, sorted by source and name."""
    active_df = history_df.where(_is_active_on(as_of_date))
    if source_id is not None:
        active_df = active_df.where(F.col("source_id") == source_id)
    return salted_sort(active_df, ATTRIBUTE_KEY)


def get_current_attributes(history_df: DataFrame) -> DataFrame:
    """Return the source and name of each current attribute, sorted by name."""
    current_df = history_df.where("is_current = 1 AND is_deleted = 0")
    return salted_sort(
        current_df.select(*ATTRIBUTE_KEY), ["attribute_name", "source_id"]
    )


def count_active_attributes(
    history_df: DataFrame, dates: Sequence[DateLike]
) -> DataFrame:
    """Count the distinct active attributes per source on each date, including zero counts."""
    iso_dates = sorted({to_iso_date(date) for date in dates})
    activity_df = _build_activity_flags(
        history_df.where("source_id IS NOT NULL"), iso_dates
    )
    has_name = F.isnotnull("attribute_name")
    counts = [
        F.struct(
            date_literal(iso_date).alias("as_of_dt"),
            F.count_if(has_name & F.col(iso_date)).alias("active_count"),
        )
        for iso_date in iso_dates
    ]
    source_counts_df = activity_df.groupBy("source_id").agg(
        F.array(*counts).alias("counts")
    )
    return source_counts_df.select("source_id", F.inline("counts"))


def get_changes_between(
    history_df: DataFrame, from_date: DateLike, to_date: DateLike
) -> DataFrame:
    """Return the attributes active on only one of two dates, labeled ``added`` or ``retired``."""
    before_col = to_iso_date(from_date)
    after_col = to_iso_date(to_date)
    change_kind = F.when(F.col(after_col), "added").otherwise("retired")
    activity_df = _build_activity_flags(
        history_df.dropna(subset=ATTRIBUTE_KEY), sorted({before_col, after_col})
    )
    return activity_df.where(is_distinct_from(before_col, after_col)).select(
        *ATTRIBUTE_KEY, change_kind.alias("change_kind")
    )


def count_inconsistencies(history_df: DataFrame) -> DataFrame:
    """Count the rows that violate the history's invariants, per attribute and ``problem``.

    A row containing a null is reported only as ``missing_field``. Other rows may be ``reversed``,
    have a ``flag_mismatch`` with their end date, or ``overlap`` another row of the same attribute.
    """
    is_complete = ~_any_null(HISTORY_COLUMNS)
    is_reversed = F.expr("end_date < start_date")
    flags_match = F.when(
        F.col("end_date") == date_literal(OPEN_END_DATE),
        F.expr("is_current = 1 AND is_deleted = 0"),
    ).otherwise(F.expr("is_current = 0 AND is_deleted IN (0, 1)"))
    problems = F.array(
        F.when(~is_complete, "missing_field"),
        F.when(is_complete & is_reversed, "reversed"),
        F.when(is_complete & ~flags_match, "flag_mismatch"),
    )
    row_issues_df = history_df.select(
        *ATTRIBUTE_KEY,
        F.explode(F.array_compact(problems)).alias("problem"),
        F.lit(1).alias("rows"),
    )
    issues_df = union_all(
        [row_issues_df, _count_overlaps(history_df.where(is_complete & ~is_reversed))]
    )
    return issues_df.groupBy(*ATTRIBUTE_KEY, "problem").agg(
        F.sum("rows").alias("row_count")
    )


def count_observations_outside_validity(
    history_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Count the observations dated outside each attribute's validity intervals."""
    daily_counts_df = (
        observations_df.dropna(subset=[*ATTRIBUTE_KEY, "observed_dt"])
        .groupBy(*ATTRIBUTE_KEY, F.col("observed_dt").alias("day"))
        .agg(F.count_distinct("observation_id").alias("observations"))
    )
    intervals_df = (
        history_df.dropna(subset=ATTRIBUTE_KEY)
        .groupBy(*ATTRIBUTE_KEY, F.col("start_date").alias("day"))
        .agg(
            F.max(F.when(F.isnotnull("start_date"), F.col("end_date"))).alias(
                "last_day"
            )
        )
    )
    covered_until = F.max("last_day").over(
        Window.partitionBy(*ATTRIBUTE_KEY).orderBy("day")
    )
    is_outside = F.expr(
        "observations IS NOT NULL AND (covered_until IS NULL OR covered_until < day)"
    )
    return (
        union_all([daily_counts_df, intervals_df], fill_missing=True)
        .withColumn("covered_until", covered_until)
        .groupBy(*ATTRIBUTE_KEY)
        .agg(
            F.bool_or(F.isnull("observations")).alias("in_history"),
            F.sum(F.when(is_outside, F.col("observations"))).alias("outside_count"),
            F.min(F.when(is_outside, F.col("day"))).alias("first_dt"),
            F.max(F.when(is_outside, F.col("day"))).alias("last_dt"),
        )
        .where("outside_count > 0")
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _request_reject_reason() -> Column:
    return (
        F.when(_any_null(_REQUEST_FIELDS), "null_field")
        .when(~F.col("change_kind").isin(ADD, RETIRE), "unknown_kind")
        .when(~name_fits("attribute_name"), "long_name")
    )


def _is_active_on(as_of_date: DateLike) -> Column:
    return date_literal(as_of_date).between(F.col("start_date"), F.col("end_date"))


def _build_activity_flags(history_df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Return one row per attribute, with a boolean active flag column named after each date."""
    flags = [(F.count_if(_is_active_on(date)) > 0).alias(date) for date in dates]
    return history_df.groupBy(*ATTRIBUTE_KEY).agg(*flags)


def _build_history_rows(
    attributes_df: DataFrame, start_col: str, retired_dt: Column
) -> DataFrame:
    """Build rows valid from ``start_col`` until retirement, left open if ``retired_dt`` is null."""
    return attributes_df.select(
        *ATTRIBUTE_KEY,
        F.col(start_col).alias("start_date"),
        end_date_from_next_start(retired_dt).alias("end_date"),
        F.isnull(retired_dt).cast("int").alias("is_current"),
        F.isnotnull(retired_dt).cast("int").alias("is_deleted"),
    )


def _build_open_rows(
    history_df: DataFrame, candidates_df: DataFrame, start_col: str
) -> DataFrame:
    """Build open rows for the attributes in ``candidates_df`` that have no current row."""
    current_df = history_df.where("is_current = 1").select(*ATTRIBUTE_KEY).distinct()
    missing_df = candidates_df.join(current_df, ATTRIBUTE_KEY, "left_anti")
    return _build_history_rows(missing_df, start_col, F.lit(None).cast("date"))


def _close_rows(history_df: DataFrame, retired_dt: Column) -> DataFrame:
    """Soft-delete the history rows where ``retired_dt`` is set, leaving the others unchanged."""
    is_unchanged = F.isnull(retired_dt)
    updates = {
        "end_date": end_date_from_next_start(retired_dt),
        "is_current": 0,
        "is_deleted": 1,
    }
    updated_cols = {
        name: F.when(is_unchanged, F.col(name)).otherwise(value)
        for name, value in updates.items()
    }
    return history_df.withColumns(updated_cols).select(*HISTORY_COLUMNS)


def _count_overlaps(history_df: DataFrame) -> DataFrame:
    """Count overlapping rows using a window over start dates, avoiding pairwise comparison."""
    intervals_df = history_df.groupBy(*ATTRIBUTE_KEY, "start_date").agg(
        F.count("*").alias("rows"), F.max("end_date").alias("end_date")
    )
    start_window = Window.partitionBy(*ATTRIBUTE_KEY).orderBy("start_date")
    preceding_window = start_window.rowsBetween(Window.unboundedPreceding, -1)
    neighbor_bounds = {
        "covered_until": F.max("end_date").over(preceding_window),
        "next_start": F.lead("start_date").over(start_window),
    }
    return (
        intervals_df.withColumns(neighbor_bounds)
        .where("rows > 1 OR covered_until >= start_date OR next_start <= end_date")
        .select(*ATTRIBUTE_KEY, F.lit("overlap").alias("problem"), "rows")
    )
