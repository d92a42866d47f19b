"""Exact statistics on monthly attributes, for detecting data quality issues in deliveries."""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.analytics.monthly import unpivot_amounts
from attrhouse.analytics.profiles import build_monthly_snapshots
from attrhouse.functions.columns import quoted
from attrhouse.functions.values import as_text, signed_log
from attrhouse.operators.eav import explode_attributes
from attrhouse.operators.feeds import deduplicate_feed
from attrhouse.operators.frames import inline_table
from attrhouse.session import materialize
from attrhouse.sources.registry import Feed

# PSI bins: null, negative, zero, then one bin per number of digits before the decimal point.
_NULL_BIN = -2
_NEGATIVE_BIN = -1
_ZERO_BIN = 0
_MAX_DIGITS = 16
_MIN_BIN_FRACTION = 0.0001


class _ClippingBounds(NamedTuple):
    """Log-scale bounds of an amount column after ``passes`` iterations of sigma clipping."""

    attribute_name: str
    passes: int = 0
    floor: float = -math.inf
    ceiling: float = math.inf


def profile(feed: Feed) -> DataFrame:
    """Return the row, null and distinct counts and the min and max per attribute and date.

    Values are unpivoted into one column per data type so that numbers and dates keep their native
    ordering. Only the final min and max are cast to strings.
    """
    columns = feed.source.columns
    dtypes = {name: feed.rows.schema[name].dataType for name in columns}
    type_cols = {
        dtype: f"slot_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def to_typed_struct(name: str) -> Column:
        fields = dict.fromkeys(type_cols.values(), F.lit(None))
        fields[type_cols[dtypes[name]]] = F.col(quoted(name))
        return F.struct(*(value.alias(col) for col, value in fields.items()))

    def aggregate_as_text(agg_func: Callable[[str], Column]) -> Column:
        return F.coalesce(*(as_text(agg_func(col)) for col in type_cols.values()))

    structs = F.array(*map(to_typed_struct, columns))
    values = explode_attributes(
        deduplicate_feed(feed), ["report_dt"], columns, structs, "value"
    )
    group_cols = ["attribute_name", "report_dt"]
    value_counts = (
        values.select(*group_cols, "value.*")
        .groupBy(*group_cols, *type_cols.values())
        .count()
    )
    is_null = F.expr(" AND ".join(f"{col} IS NULL" for col in type_cols.values()))
    return value_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        aggregate_as_text(F.min).alias("min_value"),
        aggregate_as_text(F.max).alias("max_value"),
    )


def compute_psi_drift(feeds: Sequence[Feed]) -> DataFrame:
    """Compute each amount's population stability index (PSI) between consecutive feed dates.

    Amounts are binned by order of magnitude to expose unit errors and columns that become null.
    """
    amount, bin_number = F.col("amount"), F.col("bin")
    binned = unpivot_amounts(feeds).withColumn(
        "bin",
        F.when(amount.isNull(), _NULL_BIN)
        .when(amount < 0, _NEGATIVE_BIN)
        .when(amount == 0, _ZERO_BIN)
        .otherwise(F.length(amount.cast("bigint").cast("string"))),
    )
    group_cols = ["attribute_name", "report_dt"]
    histograms = (
        binned.groupBy(*group_cols, "bin")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_number, "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
    )
    bin_fractions = F.transform(
        F.sequence(F.lit(_NULL_BIN), F.lit(_MAX_DIGITS)),
        lambda bin_id: F.greatest(
            F.col("counts")[bin_id] / F.col("total"), F.lit(_MIN_BIN_FRACTION)
        ),
    )
    window = Window.partitionBy("attribute_name").orderBy("report_dt")
    lagged = histograms.withColumn("shares", bin_fractions).withColumns(
        {
            "previous_dt": F.lag("report_dt").over(window),
            "before": F.lag("shares").over(window),
        }
    )
    terms = F.zip_with(
        "shares", "before", lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return lagged.where("previous_dt IS NOT NULL").select(
        *group_cols, "previous_dt", psi.alias("stability_index")
    )


def compute_correlations(feeds: Sequence[Feed]) -> DataFrame:
    """Compute pairwise Pearson correlations between amount columns on a signed log scale.

    Each pair uses the client-months in which both amounts are non-null. The correlation is null if
    either amount is constant over those rows.
    """
    columns = sorted(name for feed in feeds for name in feed.source.amount_columns)
    pairs = list(combinations(columns, 2))
    snapshots = build_monthly_snapshots(
        {f"_in_{feed.source.source_id}": feed for feed in feeds}
    )
    scaled = snapshots.select(
        *(signed_log(quoted(name)).alias(name) for name in columns)
    )
    stack_args = ", ".join(
        f"{i}, {quoted(a)}, {quoted(b)}" for i, (a, b) in enumerate(pairs)
    )
    # Stacked rows are aggregated map-side, so each task shuffles only one row per pair.
    correlations = (
        scaled.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (entry, x, y)")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("entry")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                F.expr("min(x) < max(x) AND min(y) < max(y)"),
                F.try_divide(
                    F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
                ),
            ).alias("correlation"),
        )
    )
    all_pairs = inline_table(
        snapshots.sparkSession,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "entry INT, attribute_a STRING, attribute_b STRING",
    )
    return (
        all_pairs.join(correlations, "entry", "left")
        .drop("entry")
        .fillna({"pair_count": 0})
    )


def compute_sigma_clipped_ranges(
    feeds: Sequence[Feed], num_stddevs: float
) -> DataFrame:
    """Compute the range of each amount's positive values after iterative sigma clipping.

    Values whose logarithm is more than ``num_stddevs`` standard deviations from the mean are
    dropped until convergence. The remaining values always form an interval, so each iteration is a
    single filtered scan that returns one row per unconverged amount column. ``rounds`` counts the
    iterations that dropped values.
    """
    positive = unpivot_amounts(feeds).where("amount > 0")
    values = materialize(
        positive.select("attribute_name", "amount", F.log("amount").alias("log"))
    )
    bounds = {
        name: _ClippingBounds(name)
        for feed in feeds
        for name in feed.source.amount_columns
    }
    unconverged = list(bounds.values())
    while unconverged:
        inliers = (
            _flag_within_bounds(values, unconverged)
            .where("is_kept")
            .groupBy("attribute_name", "rounds")
        )
        stats = inliers.agg(
            F.avg("log"), F.stddev_pop("log"), F.min("log"), F.max("log")
        ).collect()
        unconverged = []
        for name, passes, mean, stddev, min_log, max_log in stats:
            margin = num_stddevs * stddev
            lower = max(min_log, mean - margin)
            upper = min(max_log, mean + margin)
            if min_log < max_log and (lower, upper) != (min_log, max_log):
                bounds[name] = _ClippingBounds(name, passes + 1, lower, upper)
                unconverged.append(bounds[name])

    inlier_amount = F.when(F.col("is_kept"), F.col("amount"))
    return (
        _flag_within_bounds(values, bounds.values())
        .groupBy("attribute_name", "rounds")
        .agg(
            F.count_if("is_kept").alias("kept_count"),
            F.count_if(~F.col("is_kept")).alias("dropped_count"),
            F.min(inlier_amount).alias("low_amt"),
            F.max(inlier_amount).alias("high_amt"),
        )
    )


def _flag_within_bounds(df: DataFrame, bounds: Iterable[_ClippingBounds]) -> DataFrame:
    """Inner join to ``bounds`` (one row per amount column) and flag inliers with ``is_kept``."""
    schema = "attribute_name STRING, rounds INT, floor DOUBLE, ceiling DOUBLE"
    bounds_df = inline_table(df.sparkSession, bounds, schema)
    joined = df.join(F.broadcast(bounds_df), "attribute_name")
    return joined.withColumn("is_kept", F.expr("log BETWEEN floor AND ceiling"))
