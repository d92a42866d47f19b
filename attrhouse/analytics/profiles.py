"""Point-in-time client profiles that combine several feeds into wide, typed rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import quoted
from attrhouse.functions.dates import as_date
from attrhouse.operators.asof import CHANGE_DATE_COLUMN, as_of_join
from attrhouse.operators.feeds import deduplicate_feed
from attrhouse.operators.intervals import END_COL, START_COL, build_version_changes
from attrhouse.operators.skew import HotKeys
from attrhouse.sources.registry import DAILY, Feed


def build_state_changes(feed: Feed, date_alias: str) -> DataFrame:
    """Build a table of client state changes from a feed.

    The state struct holds the deduplicated row's date, named ``date_alias``, and its business
    columns. A monthly snapshot is effective until the next one, and a daily version is effective
    within its validity interval.
    """
    source = feed.source
    state_col = f"state_{source.source_id}"
    value_cols = [quoted(column) for column in source.columns]
    state = F.struct(F.col(source.period).alias(date_alias), *value_cols).alias(
        state_col
    )
    if source.cadence != DAILY:
        return deduplicate_feed(feed).select(
            "id", as_date(source.period).alias(CHANGE_DATE_COLUMN), state
        )
    changes = build_version_changes(
        deduplicate_feed(feed).select("id", START_COL, END_COL, state),
        ["id"],
        "version",
    )
    return changes.select("id", CHANGE_DATE_COLUMN, f"version.{state_col}")


def join_states_as_of(
    df: DataFrame,
    as_of_date: Column,
    changes: Sequence[DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each row to its client's state columns as of ``as_of_date``, or nulls if unmatched."""
    joined = as_of_join(df, as_of_date, ["id"], *changes, hot=hot_keys)
    state_cols = joined.columns[len(df.columns) :]
    return joined.select(
        *map(quoted, df.columns), *(f"{state}.*" for state in state_cols)
    )


def get_profiles_as_of(requests: DataFrame, feeds: Mapping[str, Feed]) -> DataFrame:
    """Return the client's attributes for each distinct request, as of its ``as_of_dt``.

    Each key of ``feeds`` names the output column for the date of the matched feed row.
    Nulls in that row are not forward-filled from older rows.
    """
    distinct_requests = requests.select("request_id", "id", "as_of_dt").distinct()
    changes = [
        build_state_changes(feed, date_alias) for date_alias, feed in feeds.items()
    ]
    return join_states_as_of(
        distinct_requests, F.col("as_of_dt"), changes, HotKeys(requests, ["id"])
    )


def build_monthly_snapshots(feeds: Mapping[str, Feed]) -> DataFrame:
    """Full outer join monthly feeds into one row per client and ``report_dt``.

    Each key of ``feeds`` names the flag column that indicates whether the feed has a matching row.
    """
    snapshots = [
        deduplicate_feed(feed).select(
            "id",
            "report_dt",
            F.lit(True).alias(flag_col),
            *map(quoted, feed.source.columns),
        )
        for flag_col, feed in feeds.items()
    ]
    # Deduplicated feeds are already partitioned by the join keys, so the join adds no shuffle.
    joined = reduce(
        lambda left, right: left.join(right, ["id", "report_dt"], "full"), snapshots
    )
    return joined.fillna(False, list(feeds))


def build_monthly_mart(
    monthly_feeds: Mapping[str, Feed], daily_feed: Feed
) -> DataFrame:
    """Join ``build_monthly_snapshots`` rows to the daily version effective on their ``report_dt``."""
    joined = join_states_as_of(
        build_monthly_snapshots(monthly_feeds),
        as_date("report_dt"),
        [build_state_changes(daily_feed, "_version_start")],
    )
    value_cols = [
        quoted(name)
        for feed in (daily_feed, *monthly_feeds.values())
        for name in feed.source.columns
    ]
    has_daily = F.isnotnull("_version_start").alias("has_daily")
    return joined.select("id", "report_dt", has_daily, *monthly_feeds, *value_cols)
