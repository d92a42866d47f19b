"""Validation, deduplication and profiling of feed rows.

A row is *valid* if it has an id and a parseable period. Valid rows are deduplicated by client and
period, keeping the latest delivery. This leaves at most one row per client per day, so downstream
windows and joins by client are bounded by the number of days, even for heavily skewed ids such as
pooled accounts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions.columns import is_distinct_from, quoted
from attrhouse.functions.dates import parse_date
from attrhouse.operators.frames import inline_table, keep_last, union_all
from attrhouse.operators.skew import with_last_value, with_previous_value
from attrhouse.sources.registry import DAILY, Feed, Source

_SAMPLING_BUCKETS = 1_000_000


def reject_reason(source: Source) -> Column:
    """Return the reject reason: ``null_id``, ``null_period``, ``bad_period``, or null if valid."""
    reason = F.when(F.isnull("id"), "null_id").when(
        F.isnull(source.period), "null_period"
    )
    for name in source.period_columns:
        reason = reason.when(
            F.isnotnull(name) & F.isnull(parse_date(name)), "bad_period"
        )
    return reason


def get_valid_rows(feed: Feed) -> DataFrame:
    """Return the rows with a non-null id and valid period dates."""
    return feed.rows.where(F.isnull(reject_reason(feed.source)))


def get_rejected_rows(feed: Feed) -> DataFrame:
    """Return the invalid rows with all their columns and a ``reject_reason``."""
    validated_df = feed.rows.withColumn("reject_reason", reject_reason(feed.source))
    return validated_df.where("reject_reason IS NOT NULL")


def precedence_order(source: Source) -> list[Column]:
    """Return the sort columns that rank duplicates of a key, with higher values taking precedence.

    Later slices take precedence, so an open version supersedes a closed one with the same start.
    Ties within a slice are broken by arrival order. The source's update timestamp is ignored.
    """
    arrival_seq = F.col("arrival_seq")
    return (
        [source.slice_value(), arrival_seq]
        if source.cadence == DAILY
        else [arrival_seq]
    )


def deduplicate_feed(feed: Feed) -> DataFrame:
    """Return the latest valid row for each client and period.

    Deduplicating wide rows before they are unpivoted into facts shuffles each row only once.
    """
    return keep_last(
        get_valid_rows(feed), ["id", feed.source.period], precedence_order(feed.source)
    )


def superseded(feed: Feed) -> DataFrame:
    """Return dropped duplicates, flagging those that differ from or are newer than the kept row."""
    source = feed.source
    keys = ["id", source.period]
    metadata_cols = ["arrival_seq", "row_update_dtime"]
    valid_df = get_valid_rows(feed).select(
        "id", *source.period_columns, *metadata_cols, _business_values(source)
    )
    is_newer = F.col("row_update_dtime") > F.col("last.row_update_dtime")
    return (
        with_last_value(
            valid_df, keys, precedence_order(source), F.struct(*metadata_cols, "values")
        )
        .where("arrival_seq != last.arrival_seq")
        .select(
            source.tag(),
            "arrival_seq",
            "id",
            F.col("last.arrival_seq").alias("winner_seq"),
            is_distinct_from("values", "last.values").alias("values_differ"),
            F.coalesce(is_newer, F.lit(False)).alias("newer_than_winner"),
        )
    )


def misleading_hashes(feed: Feed) -> DataFrame:
    """Return redelivered rows where either the row hash or the values changed, but not both.

    ``stale_hash`` means only the values changed; ``needless_change`` means only the hash changed.
    """
    source = feed.source
    keys = ["id", source.period]
    hashed_df = feed.rows.dropna(subset=[*keys, "row_hash_val"]).select(
        *keys, "arrival_seq", "row_hash_val", _business_values(source)
    )
    delivery = F.struct("arrival_seq", "row_hash_val", "values")
    hash_changed = is_distinct_from("row_hash_val", "previous.row_hash_val")
    return (
        with_previous_value(hashed_df, keys, "arrival_seq", delivery)
        .where(
            F.isnotnull("previous")
            & (hash_changed != is_distinct_from("values", "previous.values"))
        )
        .select(
            source.tag(),
            "arrival_seq",
            "id",
            F.col("previous.arrival_seq").alias("previous_seq"),
            F.when(hash_changed, "needless_change")
            .otherwise("stale_hash")
            .alias("problem"),
        )
    )


def count_rows_per_slice(
    feeds: Sequence[Feed], expected_slices: Sequence[tuple[int, str]] = ()
) -> DataFrame:
    """Return ``row_count`` and ``last_seq`` per ``source_id`` and ``slice_value``.

    Invalid rows are counted. The (source id, slice value) pairs in ``expected_slices`` are included
    even if they have no rows.
    """
    dfs = [
        feed.rows.select(
            feed.source.tag(),
            feed.source.slice_value().alias("slice_value"),
            "arrival_seq",
            F.lit(True).alias("is_row"),
        )
        for feed in feeds
    ]
    if expected_slices:
        spark = feeds[0].rows.sparkSession
        dfs.append(
            inline_table(spark, expected_slices, "source_id BIGINT, slice_value STRING")
        )
    by_slice = union_all(dfs, fill_missing=True).groupBy("source_id", "slice_value")
    return by_slice.agg(
        F.count("is_row").alias("row_count"), F.max("arrival_seq").alias("last_seq")
    )


def summarize_slices(feed: Feed) -> DataFrame:
    """Return row, column and distinct client counts and the ``arrival_seq`` range per slice."""
    source = feed.source
    by_slice = feed.rows.groupBy(
        F.lit(source.name).alias("source_name"),
        source.slice_value().alias("slice_value"),
    )
    return by_slice.agg(
        F.count("*").alias("row_count"),
        F.lit(len(feed.rows.columns)).alias("column_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )


def preview_slices(feed: Feed, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each slice by arrival order, with ``slice_value`` added."""
    arrival_window = Window.partitionBy("slice_value").orderBy("arrival_seq")
    return (
        feed.rows.withColumn("slice_value", feed.source.slice_value())
        .withColumn("_place", F.row_number().over(arrival_window))
        .where(F.col("_place") <= limit)
        .drop("_place")
    )


def sample_clients(feed: Feed, fraction: float) -> Feed:
    """Keep all rows for a fraction of clients, hashing the id so all feeds sample consistently."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_BUCKETS))
    return feed.where(F.isnotnull("id") & (bucket < fraction * _SAMPLING_BUCKETS))


def count_rows_per_client(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per non-null ``id``, with one count column named after each table."""
    ids_df = union_all(
        df.selectExpr("id", f"{index} AS origin")
        for index, df in enumerate(tables.values())
    )
    counts = [
        F.count_if(F.col("origin") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return ids_df.where("id IS NOT NULL").groupBy("id").agg(*counts)


def _business_values(source: Source) -> Column:
    return F.struct(*map(quoted, source.columns)).alias("values")
