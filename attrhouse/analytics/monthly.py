"""Time series and rankings over deduplicated monthly feeds.

Window functions run on wide rows before unpivoting, so one pass covers all attributes.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from attrhouse.functions.columns import is_distinct_from, quoted
from attrhouse.functions.dates import as_date
from attrhouse.functions.values import AMOUNT_TYPE
from attrhouse.operators.eav import explode_attributes, cast_values_to_string
from attrhouse.operators.feeds import get_valid_rows, deduplicate_feed
from attrhouse.operators.frames import union_all
from attrhouse.operators.sizing import repartition_by_input_size
from attrhouse.sources.registry import Feed

# Number of Arrow batches a task processes at a time when prefiltering top-N candidates.
BATCHES_PER_CHUNK = 16


def unpivot_amounts(feeds: Sequence[Feed], top_n: int | None = None) -> DataFrame:
    """Unpivot amounts to ``id``, ``report_dt``, ``attribute_name`` and ``amount``, keeping nulls.

    If ``top_n`` is set, rows that rank in the top N for none of the amounts may be dropped.
    """

    def unpivot_feed(feed: Feed) -> DataFrame:
        columns = feed.source.amount_columns
        values = F.array(*map(quoted, columns)).cast(f"array<{AMOUNT_TYPE}>")
        df = (
            deduplicate_feed(feed)
            if top_n is None
            else _prefilter_top_candidates(deduplicate_feed(feed), columns, top_n)
        )
        return explode_attributes(df, ["id", "report_dt"], columns, values, "amount")

    return union_all(unpivot_feed(feed) for feed in feeds)


def value_changes(feed: Feed) -> DataFrame:
    """Return each value that differs from the client's previous snapshot, regardless of its age.

    ``change_kind`` is ``filled`` (from null), ``cleared`` (to null) or ``changed``.
    """
    snapshots = deduplicate_feed(feed)
    columns = feed.source.columns
    lagged = snapshots.withColumn(
        "new_value", F.array(*cast_values_to_string(columns))
    ).withColumns(
        {
            "previous_dt": F.lag("report_dt").over(_client_month_window()),
            "old_value": F.lag("new_value").over(_client_month_window()),
        }
    )
    id_cols = ["id", "report_dt", "previous_dt"]
    pairs = F.arrays_zip("old_value", "new_value")
    change_kind = (
        F.when(F.isnull("old_value"), "filled")
        .when(F.isnull("new_value"), "cleared")
        .otherwise("changed")
    )
    return (
        explode_attributes(
            lagged.where("previous_dt IS NOT NULL"), id_cols, columns, pairs, "pair"
        )
        .select("id", "attribute_name", "report_dt", "previous_dt", "pair.*")
        .where(is_distinct_from("old_value", "new_value"))
        .withColumn("change_kind", change_kind)
    )


def carry_forward(feed: Feed) -> DataFrame:
    """Forward-fill nulls and missing reporting dates with the client's last non-null value.

    A client's series covers the feed's reporting dates from the client's first snapshot to its
    last. ``value_dt`` is the date of the snapshot that supplied the value.
    """
    snapshots = deduplicate_feed(feed)
    columns = feed.source.columns
    window = _client_month_window()
    value_dt = F.col("report_dt").alias("value_dt")
    last_known = [
        F.last(
            F.when(text.isNotNull(), F.struct(text.alias("attribute_value"), value_dt)),
            True,
        )
        for text in cast_values_to_string(columns)
    ]
    filled = snapshots.select(
        "id",
        "report_dt",
        F.lead("report_dt").over(window).alias("next_dt"),
        F.array(*(value.over(window) for value in last_known)).alias("known"),
    )

    # The calendar is one array of reporting dates, so its size is independent of the client count.
    dates = get_valid_rows(feed).select("report_dt").distinct()
    calendar = dates.agg(F.sort_array(F.collect_list("report_dt"))).scalar()
    start = F.array_position("calendar", F.col("report_dt"))
    length = F.coalesce(
        F.array_position("calendar", F.col("next_dt")) - start, F.lit(1)
    )
    fill_dates = F.slice("calendar", start.cast("int"), length.cast("int"))
    dense = filled.withColumn("calendar", calendar).withColumn(
        "report_dt", F.explode(fill_dates)
    )
    series = explode_attributes(
        dense, ["id", "report_dt"], columns, F.col("known"), "value"
    )
    return series.select("id", "attribute_name", "report_dt", "value.*")


def compute_rolling_amount_stats(feed: Feed, window_months: int) -> DataFrame:
    """Compute the rolling count, sum, min and max of each amount over trailing calendar months.

    A snapshot's window is its month to date plus the previous ``window_months - 1`` months. Each
    snapshot is replicated to every month whose window includes it, and running aggregates are
    computed per target month.
    """
    columns = feed.source.amount_columns
    month = F.trunc(as_date("report_dt"), "month")
    snapshots = deduplicate_feed(feed).select("id", "report_dt", *map(quoted, columns))
    replicated = (
        repartition_by_input_size(snapshots, ["id"], copies=window_months)
        .withColumn("_months_on", F.explode(F.lit(list(range(window_months)))))
        .withColumn("_span", F.add_months(month, F.col("_months_on")))
    )
    window = Window.partitionBy("id", "_span").orderBy("report_dt")
    agg_funcs = {
        "value_count": F.count,
        "sum_amt": F.sum,
        "min_amt": F.min,
        "max_amt": F.max,
    }
    stats = [
        F.struct(
            *(func(name).over(window).alias(alias) for alias, func in agg_funcs.items())
        )
        for name in map(quoted, columns)
    ]
    rolling = replicated.withColumn("_totals", F.array(*stats)).where("_months_on = 0")
    series = explode_attributes(
        rolling, ["id", "report_dt"], columns, F.col("_totals"), "totals"
    )
    return series.select("id", "attribute_name", "report_dt", "totals.*")


def get_top_clients(feeds: Sequence[Feed], top_n: int) -> DataFrame:
    """Return the top N clients for each amount and date, breaking ties by ascending id.

    Each task prefilters its rows before the shuffle, so no group is shuffled in full.
    """
    window = Window.partitionBy("attribute_name", "report_dt").orderBy(
        F.desc("amount"), "id"
    )
    rank = F.row_number().over(window).alias("place")
    amounts = unpivot_amounts(feeds, top_n).where("amount IS NOT NULL")
    ranked = amounts.select("attribute_name", "report_dt", rank, "id", "amount")
    return ranked.where(F.col("place") <= top_n)


def _prefilter_top_candidates(
    df: DataFrame, columns: Sequence[str], top_n: int
) -> DataFrame:
    """Keep the wide rows that rank in their chunk's top N for any amount on their date.

    A chunk is a few Arrow batches from one task. A row outside the local top N cannot be in the
    global top N, so it need not be unpivoted and sorted. The UDF is nested so that it is pickled
    by value.
    """

    def filter_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk_batches := list(islice(batches, BATCHES_PER_CHUNK)):
            chunk = pa.Table.from_batches(chunk_batches).sort_by("id").combine_chunks()
            date_codes = pc.index_in(
                chunk["report_dt"], pc.unique(chunk["report_dt"])
            ).to_numpy()
            sorted_codes = np.sort(date_codes)
            in_top_n = (
                np.arange(len(chunk)) - sorted_codes.searchsorted(sorted_codes) < top_n
            )
            is_candidate = np.zeros(len(chunk), bool)
            for name in columns:
                # Both sorts are stable, so tied amounts stay ordered by id.
                desc_idx = pc.array_sort_indices(
                    chunk[name], order="descending"
                ).to_numpy()
                is_candidate[
                    desc_idx[date_codes[desc_idx].argsort(kind="stable")][in_top_n]
                ] = True
            yield from chunk.filter(is_candidate).to_batches()

    rounded_cols = [
        F.col(quoted(name)).cast(AMOUNT_TYPE).alias(name) for name in columns
    ]
    wide = df.select("id", "report_dt", *rounded_cols)
    return wide.mapInArrow(filter_top_n, wide.schema)


def _client_month_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("report_dt")
