"""Slowly changing dimension (SCD) Type 2 history derived from observations.

An observation records the value of a client attribute on ``observed_dt``, whether or not it
changed. Within a day, the highest ``observation_id`` takes precedence. Null is a valid value.
Observations are first deduplicated by key and day, so window size is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from attrhouse.functions.columns import is_distinct_from, quoted
from attrhouse.functions.dates import as_date, end_date_from_next_start
from attrhouse.operators.frames import keep_last, union_all
from attrhouse.operators.intervals import END_COL, START_COL, cast_bounds_to_string

OBSERVED_DATE_COL = "observed_dt"
VALUE = "attribute_value"


def get_daily_values(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest observation per key and day, dropping rows with a null key or date."""
    dedup_keys = [*keys, OBSERVED_DATE_COL]
    valid_observations = observations.dropna(subset=dedup_keys).select(
        *dedup_keys, VALUE, "observation_id"
    )
    return keep_last(valid_observations, dedup_keys, ["observation_id"])


def build_versions(
    daily_values: DataFrame, keys: Sequence[str], value_col: str = VALUE
) -> DataFrame:
    """Build SCD2 versions from one value per key and day, each valid until the value changes."""
    window = _window_by_day(keys)
    changes = daily_values.withColumn("_changed", _changed(value_col, window)).where(
        "_changed"
    )
    end_date = end_date_from_next_start(F.lead(OBSERVED_DATE_COL).over(window))
    return cast_bounds_to_string(
        changes.select(
            *keys,
            value_col,
            F.col(OBSERVED_DATE_COL).alias(START_COL),
            end_date.alias(END_COL),
        )
    )


def build_versions_with_stats(
    daily_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build versions like ``build_versions``, adding ``observed_days`` and ``last_seen_dt``."""
    window = _window_by_day(keys)
    flagged = daily_values.withColumns(
        {
            "_changed": _changed(VALUE, window),
            END_COL: end_date_from_next_start(F.lead(OBSERVED_DATE_COL).over(window)),
        }
    )
    start_date = F.max(F.when(F.col("_changed"), F.col(OBSERVED_DATE_COL))).over(window)
    versions = (
        flagged.withColumn(START_COL, start_date)
        .groupBy(*keys, VALUE, START_COL)
        .agg(
            F.max(END_COL).alias(END_COL),
            F.count("*").alias("observed_days"),
            F.max(OBSERVED_DATE_COL).alias("last_seen_dt"),
        )
    )
    return cast_bounds_to_string(versions)


def apply_changes(
    open_versions: DataFrame, daily_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply newer values to the open versions (one per key) and return the resulting versions.

    A changed value closes the current version on the previous day and opens a new one.
    Late-arriving values are ignored.
    """
    current = open_versions.select(
        *keys,
        VALUE,
        as_date(START_COL).alias(OBSERVED_DATE_COL),
        F.lit(True).alias("_stored"),
    )
    current_start_date = F.max(F.when(F.col("_stored"), F.col(OBSERVED_DATE_COL))).over(
        Window.partitionBy(*keys)
    )
    applicable_values = (
        union_all(
            [current, daily_values.select(*keys, VALUE, OBSERVED_DATE_COL)],
            fill_missing=True,
        )
        .withColumn("_since", current_start_date)
        .where(f"_stored OR _since IS NULL OR {OBSERVED_DATE_COL} > _since")
    )
    return build_versions(applicable_values, keys)


def late_changes(
    open_versions: DataFrame, daily_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values dated on or before the start of their key's open version.

    The history does not retain repeated values, so applying these requires a rebuild from all
    observations.
    """
    joined = daily_values.join(
        _with_merge_join_hint(open_versions.select(*keys, START_COL)), list(keys)
    )
    return joined.where(F.col(OBSERVED_DATE_COL) <= as_date(START_COL)).drop(START_COL)


def find_unapplied_values(
    daily_values: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values that have no matching version in effect on their observation date."""
    observed = daily_values.alias("seen")
    existing = _with_merge_join_hint(versions).alias("known")
    join_conditions = [
        F.col(f"seen.{name}").eqNullSafe(F.col(f"known.{name}"))
        for name in (*keys, VALUE)
    ]
    return observed.join(
        existing,
        [
            *join_conditions,
            F.col(OBSERVED_DATE_COL).between(as_date(START_COL), as_date(END_COL)),
        ],
        "left_anti",
    )


def rebuild_since(
    recent_versions: DataFrame, daily_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rebuild ``recent_versions``, which end no earlier than the day before ``since``.

    The ``since`` column holds each key's first date to rebuild, and ``daily_values`` holds all its
    values from that date on. Of the earlier history, only the version in effect on the previous
    day is needed.
    """
    prior_versions = recent_versions.withColumn(
        OBSERVED_DATE_COL, as_date(START_COL)
    ).where(F.col(OBSERVED_DATE_COL) < F.col("since"))
    combined = union_all(
        df.select(*keys, VALUE, OBSERVED_DATE_COL)
        for df in (prior_versions, daily_values)
    )
    return build_versions(combined, keys)


def build_wide_versions(
    observations: DataFrame, attribute_names: Sequence[str]
) -> DataFrame:
    """Build a wide history per ``id``, with one column per attribute and one version per change."""
    attribute = F.col("attribute_name")
    observation = F.struct("observation_id", VALUE)
    pivoted = (
        observations.where(attribute.isin(*attribute_names))
        .dropna(subset=["id", OBSERVED_DATE_COL])
        .groupBy("id", OBSERVED_DATE_COL)
        .agg(
            *(
                F.max(F.when(attribute == name, observation)).alias(name)
                for name in attribute_names
            )
        )
    )
    window = _window_by_day(["id"])
    forward_filled_cols = [
        F.last(quoted(name), True).over(window)[VALUE].alias(name)
        for name in attribute_names
    ]
    states = pivoted.select(
        "id", OBSERVED_DATE_COL, F.struct(*forward_filled_cols).alias("state")
    )
    return build_versions(states, ["id"], "state").select(
        "id", START_COL, END_COL, "state.*"
    )


def _with_merge_join_hint(versions: DataFrame) -> DataFrame:
    """Add a sort-merge join hint.

    History files compress so well that Spark would otherwise broadcast millions of rows.
    """
    return versions.hint("merge")


def _window_by_day(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(OBSERVED_DATE_COL)


def _changed(value_col: str, window: WindowSpec) -> Column:
    """Flag each key's first day, even if its value is null, and every day the value changes."""
    return F.isnull(F.lag(OBSERVED_DATE_COL).over(window)) | is_distinct_from(
        value_col, F.lag(value_col).over(window)
    )
